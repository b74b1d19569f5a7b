"""Status code labels and other fixed decodes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-line (goods) status code to label; any other code, and NULL, read '未知状态'.
LINE_STATUS = {
    -1: "待支付", 0: "待接单", 2: "待补款", 5: "已发货", 6: "分开发货", 8: "已签收", 9: "已到货",
    10: "已入库", 11: "作废", 12: "销毁", 14: "待确认", 16: "退货等待中", 17: "换货等待中",
    18: "退货处理中", 19: "换货处理中", 20: "退货完成", 22: "已订购", 24: "取消订购",
    25: "异常订单", 26: "退货等待退款", 27: "换货等待卖家发货", 28: "出库中", 29: "出库打包完毕",
    30: "寄送海外", 31: "已收到货", 33: "风控审核", 34: "已撤单", 35: "冻结列表", 36: "预定补款",
    37: "等待出库", 38: "退款审核中", 39: "拒签商品", 40: "拒签完成", 41: "异常未入", 42: "异常已入",
    50: "强制完成", 23: "处理中", -2: "支付中", 45: "已签收待处理", 46: "巴拿马待生成",
    47: "巴拿马待支付", 21: "换货作废", 49: "放弃商品", 51: "等待卖家同意退货", 53: "退包作废",
    52: "等待卖家同意换货", 54: "1688待生成", 55: "1688待支付", 56: "采购待生成", 57: "采购待支付",
    58: "仓库处理中",
}
LINE_STATUS_DEFAULT = "未知状态"

# Native order status; NULL stays NULL, other codes read '未知'.
ORDER_STATUS = {0: "待付款", 1: "待接单", 2: "处理中", 3: "转单中", 4: "取消订购", 5: "邮费补款",
                6: "风控中", 7: "撤单退款", 8: "支付中", 9: "已完成"}
# Parcel status; NULL stays NULL, other codes read '未知'.
PARCEL_STATUS = {0: "待处理", 1: "处理中", 2: "出库中", 3: "已出库", 4: "已打包", 5: "已称重",
                 6: "已打印运单号", 7: "已验证", 8: "已交接", 9: "已发货", 20: "确认收货"}
# Parcel payment status.
PARCEL_PAY_STATUS = {0: "待付款", 1: "处理中", 2: "已支付", 3: "已通知", 4: "已退款", 5: "失败", 6: "已取消"}
# Parcel bag status.
BAG_STATUS = {0: "正常包裹", 1: "国内退包", 2: "国外退包", 3: "取消包裹", 4: "包裹待补款"}
# Who pays a parcel's import tax, and under whose registration; other codes read '未知'.
TAX_TYPE = {0: "收件人缴税", 1: "平台GST/VAT", 2: "个人GST/VAT", 3: "平台IOSS", 4: "个人IOSS", 5: "公司GST/VAT",
            6: "物流商GST/VAT", 7: "物流商IOSS", 8: "免税"}
PLATFORM_IOSS = 3
UNKNOWN = "未知"

# Abnormal-line tests of the GMV rule.
ABNORMAL_LINE_STATUS = ([11, 12] + list(range(16, 22)) + list(range(24, 28)) + [33, 34, 35]
                        + list(range(38, 43)) + list(range(49, 54)))
ABNORMAL_ORDER_STATUS = [4, 6, 7]
ABNORMAL_DS_STATUS = [9, 10, 11]
ABNORMAL_PAY_STATUS = [4, 5, 6]
ABNORMAL_BAG_STATUS = [1, 2, 3]


def decode(col: Column, mapping: dict, default: str | None = None, keep_null: bool = True) -> Column:
    """Code to label through a literal map.

    ``keep_null``: a NULL code gives NULL; otherwise NULL gets ``default`` too.
    Unknown codes get ``default``.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    label = F.coalesce(F.try_element_at(lookup, col), F.lit(default))
    return F.when(col.isNull(), F.lit(None if keep_null else default)).otherwise(label)


def to_flag(col: Column, truthy=("1", "true", "y", "yes")) -> Column:
    """0/1 from text, numbers or booleans; anything outside ``truthy`` is 0."""
    return F.when(F.lower(F.trim(col.cast("string"))).isin(*truthy), 1).otherwise(0).cast("long")


def to_code(col: Column) -> Column:
    """Integer status text to a number; non-integer text becomes -1."""
    return F.coalesce(F.trim(col.cast("string")).try_cast("long"), F.lit(-1).cast("long"))


def size_class(count: Column) -> Column:
    """Route size class by waybill volume."""
    return (F.when(count >= 100, "HIGH").when(count >= 30, "MEDIUM")
            .when(count >= 10, "LOW").otherwise("SPARSE"))
