"""Text cleaning and personal-data masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of CJK unified ideographs U+4E00..U+9FA5.
HAN_RUN = "[一-龥]+"

UNKNOWN = "未知"


def first_han_run(col: Column) -> Column:
    """First maximal run of Chinese characters, NULL when there is none."""
    return F.nullif(F.regexp_extract(col, HAN_RUN, 0), F.lit(""))


def strip(col: Column | str) -> Column:
    """Text without white space around it, tabs and line ends included."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse every run of white space to one space; NULL stays NULL."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def is_blank(col: Column) -> Column:
    """NULL, or nothing but white space."""
    return col.isNull() | (strip(col) == "")


# Contact-detail patterns, applied in this order: e-mail, international phone, long number.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
INTL_PHONE_PATTERN = r"\+[0-9][0-9() .-]{6,}[0-9]"
LONG_NUMBER_PATTERN = r"([0-9][ .()-]?){9,14}[0-9]"

# A personal name: capitalised words, with particles and initials between them.
_LATIN_NAME = r"\p{Lu}[\p{L}.'’-]*(?:\s+(?:d[eiu]|la|van|von|al|bin|\p{Lu}[\p{L}.'’-]*))*"
_HAN_NAME = r"\p{IsHan}{1,4}(?:·\p{IsHan}{1,6})*"
_HAN_ROLE = r"(?:[收寄取联签]\p{IsHan}{0,2}人|客户|姓名|本人)"

# Masking rules, as (pattern, replacement), applied in this order: contact details; who handed
# over or took a parcel; labelled names; labelled addresses; house numbers with a street.
MASK_RULES: list[tuple[str, str]] = [
    (EMAIL_PATTERN, "[EMAIL]"),
    (INTL_PHONE_PATTERN, "[PHONE]"),
    (LONG_NUMBER_PATTERN, "[PHONE]"),
    (r"\b((?i:(?:accept|claim|collect|pick|receiv|sign)ed(?:\s+(?:for|up))?\s+by)\s+(?i:mrs?\.?\s+|ms\.?\s+|dr\.?\s+)?)" + _LATIN_NAME, "$1[NAME]"),
    (r"\b((?i:name|customer|contact|addressee|consignee|receiver|recipient|sender)\s*[:：=]\s*)[\p{L}][\p{L} .'’-]*", "$1[NAME]"),
    (r"(" + _HAN_ROLE + r"\s*[:：=]\s*)" + _HAN_NAME, "$1[NAME]"),
    (r"\b((?i:address|addr|ship\s+to)\s*[:：=]\s*)[^;；。\n]+", "$1[ADDRESS]"),
    (r"(\p{IsHan}{0,2}(?:地址|住址)\s*[:：=]\s*)[^;；。，\n]+", "$1[ADDRESS]"),
    (r"\b\d+[A-Za-z]?,?\s+(?:[\p{L}\d.'’-]+\s+){1,5}?(?i:square|street|avenue|terrace|road|lane|drive|place|close|way|boulevard"
     r"|court|st|ave|rd|ln|dr|pl|blvd)\b\.?", "[ADDRESS]"),
    (r"\p{IsHan}{2,20}[路街道巷弄里村][\p{IsHan}A-Za-z\d-]{0,12}?[\d零一二三四五六七八九十百]+号(?:[\p{IsHan}\d-]{0,8}[室楼栋])?", "[ADDRESS]"),
]


def mask_pii(col: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """Collapse white space, then apply the masking rules in order.

    Each rule is one ``regexp_replace``; the fold stays a single JVM expression
    inside whole-stage code generation.
    """
    out = collapse_spaces(col)
    for pattern, replacement in (MASK_RULES if rules is None else rules):
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return out


def matches(col: Column, pattern: str) -> Column:
    """True when ``col`` contains a match of ``pattern``; NULL text never matches."""
    return F.coalesce(col.rlike(pattern), F.lit(False))
