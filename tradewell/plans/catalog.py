"""Product catalogue: category tree and recent sales statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewell.plans.inputs import Sources, resolve_bizdate
from tradewell.plans.orders import current_order_lines_from, order_snapshot_from
from tradewell.functions.text import first_han_run
from tradewell.operators.joins import exclude, overlay
from tradewell.plans.publish import publish_table
from tradewell.sources.tables import day_start

ROOT_PARENTS = (0, 999999999)
STOCK_IN_LABELS = ["仓库已入库", "系统入库"]


def flatten_hierarchy(nodes: DataFrame, depth: int = 4) -> DataFrame:
    """One row per node reachable from a root within ``depth`` levels, with its
    ancestors from the root down.

    Each level is one equi-join of the nodes to the previous level's frontier, so the
    work is ``depth - 1`` joins; orphans, NULL parents and deeper nodes never join.
    """
    base = nodes.select("cid", "parent_id", "cn_name", "hs_code")
    level = base.where(F.col("parent_id").isin(*ROOT_PARENTS)).select(
        "cid", "hs_code", F.lit(1).alias("lvl"), F.array("cid").alias("path"), F.array("cn_name").alias("names"))
    levels = [level]
    for d in range(2, depth + 1):
        prev = level.select(F.col("cid").alias("_pid"), F.col("path").alias("_path"), F.col("names").alias("_names"))
        level = base.join(prev, base["parent_id"] == prev["_pid"]).select(
            "cid", "hs_code", F.lit(d).alias("lvl"), F.concat("_path", F.array("cid")).alias("path"),
            F.concat("_names", F.array("cn_name")).alias("names"))
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def category_dim_from(category: DataFrame, depth: int = 4) -> DataFrame:
    flat = flatten_hierarchy(category, depth)
    parents = category.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("_p")).distinct()
    out = flat.join(parents, flat["cid"] == parents["_p"], "left")

    def at(arr: str, i: int):
        return F.when(F.size(arr) >= i, F.element_at(arr, i)).otherwise(F.element_at(arr, -1))

    return out.select(
        F.col("cid").alias("ctgy_id"), F.col("lvl").cast("long").alias("ctgy_lvl"),
        *[at("path", i).cast("long").alias(f"lvl{i}_ctgy_id") for i in range(1, depth + 1)],
        *[at("names", i).alias(f"lvl{i}_ctgy_nm") for i in range(1, depth + 1)],
        F.when(F.col("_p").isNull(), 1).otherwise(0).cast("long").alias("is_leaf"), "hs_code")


def build_category_dim(spark: SparkSession, src_dir: str) -> DataFrame:
    """The category tree flattened to one row per node with four ancestor levels."""
    return category_dim_from(Sources(spark, src_dir).category)


def product_id() -> F.Column:
    """``productId`` of the line's JSON field when present and non-blank, else ``goods_id``."""
    pid = F.get_json_object(F.col("extend_field"), "$.productId")
    return F.when(pid.isNotNull() & (F.trim(pid) != ""), pid).otherwise(F.col("goods_id"))


def eligible_sales_lines(src: Sources, bizdate: str, days: int = 180) -> DataFrame:
    """Paid, stocked-in lines created in the ``days`` days up to ``bizdate``."""
    lines = current_order_lines_from(src.ord_line, bizdate).where(
        (F.col("create_time") >= day_start(bizdate, -days)) & (F.col("create_time") < day_start(bizdate, 1))
        & F.col("goods_status").isNotNull() & ~F.col("goods_status").isin(34, 38))
    paid = order_snapshot_from(src.ord_header, bizdate).where(F.col("pay_time").isNotNull()).select("order_no")
    stocked = (src.ord_op.where((F.col("create_time") < day_start(bizdate, 1))
                                & first_han_run(F.col("op_type")).isin(*STOCK_IN_LABELS))
               .select(F.col("item_id").alias("item_no")).distinct())
    return lines.join(paid, "order_no", "left_semi").join(stocked, "item_no", "left_semi")


def trending_product_stats(spark: SparkSession, src_dir: str, bizdate: str | None = None) -> DataFrame:
    """Per product: paid, stocked-in lines and unit-price range over 180 days."""
    src = Sources(spark, src_dir)
    lines = eligible_sales_lines(src, resolve_bizdate(src, bizdate))
    return lines.groupBy(product_id().alias("product_id")).agg(
        F.count(F.lit(1)).alias("line_cnt"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"))


def build_trending_product_pool(spark: SparkSession, src_dir: str, bizdate: str | None = None, table_dir: str | None = None,
                                blocked: DataFrame | None = None, curated: DataFrame | None = None) -> DataFrame:
    """Pool of recently sold products with a trend score; rewrites the whole pool table.

    The trend score compares the last 30 days' line rate with the 180-day rate; price range,
    quantity, buyers and a representative name and category come with it.  ``blocked`` lists what
    to leave out: ``pattern``s of product ids or names as in SQL's LIKE.  A row of ``curated``
    (``product_id`` and any of ``item_nm``, ``ctgy_id``, ``min_price``, ``max_price``) replaces
    these four of its product as a whole, NULLs included.
    """
    src = Sources(spark, src_dir)
    day = resolve_bizdate(src, bizdate)
    lines = eligible_sales_lines(src, day).withColumn("product_id", product_id())
    recent = F.col("create_time") >= day_start(day, -30)
    pool = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_cnt_180d"), F.count_if(recent).alias("line_cnt_30d"),
        F.sum("nums").alias("qty_180d"), F.countDistinct("order_no").alias("order_cnt_180d"),
        F.min("unit_price").cast("decimal(18,4)").alias("min_price"),
        F.max("unit_price").cast("decimal(18,4)").alias("max_price"),
        F.max(F.struct("create_time", "goods_name", "category_id", "goods_id")).alias("_last"))
    score = F.round(F.col("line_cnt_30d") * 6.0 / F.col("line_cnt_180d"), 4)
    out = pool.select("product_id", F.col("_last.goods_id").alias("goods_id"),
                      F.col("_last.goods_name").alias("item_nm"), F.col("_last.category_id").alias("ctgy_id"),
                      "line_cnt_180d", "line_cnt_30d", "qty_180d", "order_cnt_180d", "min_price", "max_price",
                      score.alias("trend_score"), F.col("_last.create_time").alias("last_sold_time"),
                      F.lit(day).alias("as_of_ds"))
    if blocked is not None:
        out = exclude(out, blocked, ["product_id", "item_nm"])
    columns = out.columns
    replaced = ("item_nm", "ctgy_id", "min_price", "max_price")
    own = [c for c in columns if c not in ("product_id", *replaced)]
    if curated is not None:
        out = overlay(out, curated, "product_id", own, "is_curated")
    else:
        out = out.withColumn("is_curated", F.lit(0).cast("long"))
    return publish_table(out.select(*columns, "is_curated"), "trending_product_pool", table_dir)
