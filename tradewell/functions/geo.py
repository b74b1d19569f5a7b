"""Country and province reference values and free-text location matching."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Countries whose everyday names differ from those of the Java runtime, or which orders name most:
# ISO alpha-2, ISO alpha-3, English name, Chinese name.
COUNTRIES = [
    ("US", "USA", "United States", "美国"),
    ("CA", "CAN", "Canada", "加拿大"),
    ("MX", "MEX", "Mexico", "墨西哥"),
    ("BR", "BRA", "Brazil", "巴西"),
    ("AR", "ARG", "Argentina", "阿根廷"),
    ("CL", "CHL", "Chile", "智利"),
    ("CO", "COL", "Colombia", "哥伦比亚"),
    ("PE", "PER", "Peru", "秘鲁"),
    ("PA", "PAN", "Panama", "巴拿马"),
    ("PR", "PRI", "Puerto Rico", "波多黎各"),
    ("GB", "GBR", "United Kingdom", "英国"),
    ("DE", "DEU", "Germany", "德国"),
    ("FR", "FRA", "France", "法国"),
    ("IT", "ITA", "Italy", "意大利"),
    ("ES", "ESP", "Spain", "西班牙"),
    ("NL", "NLD", "Netherlands", "荷兰"),
    ("BE", "BEL", "Belgium", "比利时"),
    ("PL", "POL", "Poland", "波兰"),
    ("SE", "SWE", "Sweden", "瑞典"),
    ("CH", "CHE", "Switzerland", "瑞士"),
    ("AT", "AUT", "Austria", "奥地利"),
    ("PT", "PRT", "Portugal", "葡萄牙"),
    ("IE", "IRL", "Ireland", "爱尔兰"),
    ("RU", "RUS", "Russia", "俄罗斯"),
    ("UA", "UKR", "Ukraine", "乌克兰"),
    ("TR", "TUR", "Turkey", "土耳其"),
    ("CN", "CHN", "China", "中国"),
    ("HK", "HKG", "Hong Kong", "香港"),
    ("TW", "TWN", "Taiwan", "台湾"),
    ("JP", "JPN", "Japan", "日本"),
    ("KR", "KOR", "South Korea", "韩国"),
    ("SG", "SGP", "Singapore", "新加坡"),
    ("MY", "MYS", "Malaysia", "马来西亚"),
    ("TH", "THA", "Thailand", "泰国"),
    ("VN", "VNM", "Vietnam", "越南"),
    ("PH", "PHL", "Philippines", "菲律宾"),
    ("ID", "IDN", "Indonesia", "印度尼西亚"),
    ("IN", "IND", "India", "印度"),
    ("AE", "ARE", "United Arab Emirates", "阿联酋"),
    ("SA", "SAU", "Saudi Arabia", "沙特阿拉伯"),
    ("QA", "QAT", "Qatar", "卡塔尔"),
    ("KW", "KWT", "Kuwait", "科威特"),
    ("IL", "ISR", "Israel", "以色列"),
    ("AU", "AUS", "Australia", "澳大利亚"),
    ("NZ", "NZL", "New Zealand", "新西兰"),
    ("ZA", "ZAF", "South Africa", "南非"),
    ("EG", "EGY", "Egypt", "埃及"),
    ("NG", "NGA", "Nigeria", "尼日利亚"),
]

# The United Nations' regions and sub-regions with their countries (M49).
UN_REGIONS = {
    ("Africa", "Northern Africa"): "DZ EG EH LY MA SD TN",
    ("Africa", "Sub-Saharan Africa"): "AO BF BI BJ BW CD CF CG CI CM CV DJ ER ET GA GH GM GN GQ GW IO KE KM LR LS MG ML MR MU MW MZ "
                                      "NA NE NG RE RW SC SH SL SN SO SS ST SZ TD TF TG TZ UG YT ZA ZM ZW",
    ("Americas", "Latin America and the Caribbean"): "AG AI AR AW BB BL BO BQ BR BS BV BZ CL CO CR CU CW DM DO EC FK GD GF GP GS GT GY HN "
                                                     "HT JM KN KY LC MF MQ MS MX NI PA PE PR PY SR SV SX TC TT UY VC VE VG VI",
    ("Americas", "Northern America"): "BM CA GL PM US",
    ("Antarctica", "Antarctica"): "AQ",
    ("Asia", "Central Asia"): "KG KZ TJ TM UZ",
    ("Asia", "Eastern Asia"): "CN HK JP KP KR MN MO TW",
    ("Asia", "South-eastern Asia"): "BN ID KH LA MM MY PH SG TH TL VN",
    ("Asia", "Southern Asia"): "AF BD BT IN IR LK MV NP PK",
    ("Asia", "Western Asia"): "AE AM AZ BH CY GE IL IQ JO KW LB OM PS QA SA SY TR YE",
    ("Europe", "Eastern Europe"): "BG BY CZ HU MD PL RO RU SK UA",
    ("Europe", "Northern Europe"): "AX DK EE FI FO GB GG IE IM IS JE LT LV NO SE SJ",
    ("Europe", "Southern Europe"): "AD AL BA ES GI GR HR IT ME MK MT PT RS SI SM VA",
    ("Europe", "Western Europe"): "AT BE CH DE FR LI LU MC NL",
    ("Oceania", "Australia and New Zealand"): "AU CC CX HM NF NZ",
    ("Oceania", "Melanesia"): "FJ NC PG SB VU",
    ("Oceania", "Micronesia"): "FM GU KI MH MP NR PW UM",
    ("Oceania", "Polynesia"): "AS CK NU PF PN TK TO TV WF WS",
}
# World Bank regions by UN sub-region, and the countries that the Bank counts elsewhere.
BANK_REGIONS = {
    "Northern Africa": "Middle East & North Africa", "Sub-Saharan Africa": "Sub-Saharan Africa",
    "Latin America and the Caribbean": "Latin America & Caribbean", "Northern America": "North America",
    "Central Asia": "Europe & Central Asia", "Eastern Asia": "East Asia & Pacific", "South-eastern Asia": "East Asia & Pacific",
    "Southern Asia": "South Asia", "Western Asia": "Middle East & North Africa", "Eastern Europe": "Europe & Central Asia",
    "Northern Europe": "Europe & Central Asia", "Southern Europe": "Europe & Central Asia", "Western Europe": "Europe & Central Asia",
    "Australia and New Zealand": "East Asia & Pacific", "Melanesia": "East Asia & Pacific", "Micronesia": "East Asia & Pacific",
    "Polynesia": "East Asia & Pacific", "Antarctica": "Not classified",
}
BANK_REGION_EXCEPTIONS = {
    "Europe & Central Asia": "AM AZ CY GE GL TR", "Middle East & North Africa": "DJ IR MT", "Sub-Saharan Africa": "SD",
}
# World Bank income groups of fiscal year 2025; all other countries have a high income.
INCOME_GROUPS = {
    "Low income": "AF BF BI CD CF ER ET GM GW KP LR MG ML MW MZ NE RW SD SL SO SS SY TD TG UG YE",
    "Lower middle income": "AO BD BJ BO BT CG CI CM CV DJ EG FM GH GN HN HT IN JO KE KG KH KI KM LA LB LK LS MA MM MR NG NI NP PG PH PK "
                           "PS SB SN ST SZ TJ TL TN TZ UZ VN VU WS ZM ZW",
    "Upper middle income": "AL AM AR AZ BA BR BW BY BZ CN CO CR CU DM DO DZ EC FJ GA GD GE GQ GT ID IQ IR JM KZ LC LY MD ME MH MK MN MU "
                           "MV MX MY NA PE PY RS SR SV TH TM TO TR TV UA VC ZA",
    "Not classified": "AI AQ AX BL BQ BV CC CK CX EH FK GF GG GP GS HM IO JE MQ MS NF NU PM PN RE SH SJ TF TK UM VA VE WF YT",
}
# Members of the European Union, the OECD, ASEAN and the Gulf Cooperation Council.
BLOCS = {
    "is_eu": "AT BE BG CY CZ DE DK EE ES FI FR GR HR HU IE IT LT LU LV MT NL PL PT RO SE SI SK",
    "is_oecd": "AT AU BE CA CH CL CO CR CZ DE DK EE ES FI FR GB GR HU IE IL IS IT JP KR LT LU LV MX NL NO NZ PL PT SE SI SK TR US",
    "is_asean": "BN ID KH LA MM MY PH SG TH TL VN",
    "is_gcc": "AE BH KW OM QA SA",
}
COUNTRY_SCHEMA = ("cntry_cd string, iso_alpha3_cd string, cntry_nm_en string, cntry_nm string, un_rgn string, "
                  "un_sub_rgn string, wb_rgn string, wb_income_grp string, is_eu bigint, is_oecd bigint, "
                  "is_asean bigint, is_gcc bigint")

# Hand-kept aliases (normalised key -> alpha-2) for names the other keys miss.
COUNTRY_ALIASES = [("UNITEDSTATES", "US"), ("UNITEDKINGDOM", "GB"), ("USAPUERTORICO", "PR"),
                   ("巴利阿里群岛", "ES")]

# Chinese provinces and province-level regions (short names).  Matching also accepts the
# name with its administrative suffix.
PROVINCES = ["北京", "上海", "天津", "重庆", "广东", "浙江", "江苏", "山东", "河南", "河北", "四川", "湖北",
             "湖南", "福建", "安徽", "江西", "辽宁", "吉林", "黑龙江", "山西", "陕西", "广西", "云南", "贵州",
             "甘肃", "内蒙古", "新疆", "西藏", "宁夏", "青海", "海南", "香港", "澳门", "台湾"]
MUNICIPALITIES = ["北京", "上海", "天津", "重庆"]
AUTONOMOUS = {"广西": "广西壮族自治区", "内蒙古": "内蒙古自治区", "新疆": "新疆维吾尔自治区",
              "西藏": "西藏自治区", "宁夏": "宁夏回族自治区"}

# A settlement or district at the end of a detail text, after the operator's name if any.
PLACE_PATTERN = r"(?:^|\s)([\u4E00-\u9FA5]{2,}(?:市|区|县|州|盟|旗|镇|乡|岛|府))\s*$"
# Location texts that name no place.
RESERVED_LOCATIONS = ["IANA", "保留地址", "本机地址", "局域网", "未知", "共享地址"]


def _group_of(groups: dict, code: str, default=None):
    """The group whose list of codes holds ``code``."""
    return next((group for group, codes in groups.items() if code in codes.split()), default)


def country_groups(code: str) -> tuple:
    """UN region and sub-region, World Bank region and income group, and the 0/1 membership of each bloc."""
    region, sub_region = _group_of(UN_REGIONS, code, (None, None))
    bank = _group_of(BANK_REGION_EXCEPTIONS, code, BANK_REGIONS.get(sub_region))
    return region, sub_region, bank, _group_of(INCOME_GROUPS, code, "High income"), *[int(code in members.split()) for members in BLOCS.values()]


@lru_cache(maxsize=1)
def all_countries() -> list[tuple]:
    """Every ISO 3166 country with its names, regions, income group and blocs.

    Codes and names that ``COUNTRIES`` lacks come from the Java runtime that Spark runs on.
    """
    util = SparkSession.active()._jvm.java.util
    names = {c[0]: c for c in COUNTRIES}
    for code in util.Locale.getISOCountries():
        if code not in names:
            country = util.Locale.Builder().setRegion(code).build()
            names[code] = (code, country.getISO3Country(), *[country.getDisplayCountry(language) for language in (
                util.Locale.ENGLISH, util.Locale.SIMPLIFIED_CHINESE)])
    return [(*name, *country_groups(code)) for code, name in names.items()]


def province_keys() -> list[tuple[str, str]]:
    """(text to look for, province) pairs, longest text first."""
    pairs = []
    for p in PROVINCES:
        pairs.append((p, p))
        if p in MUNICIPALITIES:
            pairs.append((p + "市", p))
        elif p in AUTONOMOUS:
            pairs.append((AUTONOMOUS[p], p))
        elif p not in ("香港", "澳门", "台湾"):
            pairs.append((p + "省", p))
    return sorted(pairs, key=lambda kv: (-len(kv[0]), kv[0]))


def country_name_keys() -> list[tuple[str, str]]:
    """(Chinese country name, alpha-2) pairs, longest name first."""
    return sorted([(c[3], c[0]) for c in all_countries()], key=lambda kv: (-len(kv[0]), kv[0]))


def _pairs_literal(pairs: list[tuple[str, str]]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).alias("v")) for k, v in pairs])


def longest_contained(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """The first (so longest) pair whose key occurs in ``text``, as struct(k, v); NULL if none."""
    return F.get(F.filter(_pairs_literal(pairs), lambda x: F.instr(text, x["k"]) > 0), 0)


def country_match_key(text: Column) -> Column:
    """Normalised key of free-text country: alphanumerics only, upper case, leading THE
    dropped; the trimmed text when nothing alphanumeric is left."""
    key = F.regexp_replace(F.upper(F.regexp_replace(F.trim(text), "[^A-Za-z0-9]", "")), "^THE", "")
    return F.when(key == "", F.trim(text)).otherwise(key)
