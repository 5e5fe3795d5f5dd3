"""What customers do before they buy: the pages they view and the products they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.plans.common import HORIZON, RECENCY_ANCHOR, TRAIN_CUTOFF
from propensia.session import Scratch
from propensia.sources.extracts import PRODUCT_LOGS, read_extract

PRODUCTS = tuple(PRODUCT_LOGS)


def page_buyer_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages future wealth-management buyers view: buyer rate of each page, and against all visitors.

    Visits are reduced to one row per customer and page, and only these meet the buyers, so a page or a
    customer with very many visits is spread over tasks.
    """
    visits = read_extract(spark, base_dir, "web_visits").where(F.col("visitdate").between(RECENCY_ANCHOR, TRAIN_CUTOFF))
    seen = visits.select("cust_no", F.substring_index("page", "?", 1).alias("path")).distinct()
    buyers = (read_extract(spark, base_dir, "wm_txn").where(F.col("txn_dt").between(TRAIN_CUTOFF + 1, TRAIN_CUTOFF + HORIZON))
              .select("cust_no").distinct().withColumn("_buyer", F.lit(1)))
    marked = Scratch(spark, "pages").keep(seen.join(buyers, "cust_no", "left"))
    everyone = marked.groupBy("cust_no").agg(F.max("_buyer").alias("_buyer")).agg(F.try_divide(F.count("_buyer"), F.count("*")).alias("share"))
    share = everyone.first()["share"] or None       # of buyers among all visitors
    rate = F.col("buyers") / F.col("visitors")
    return (marked.groupBy("path").agg(F.count("*").alias("visitors"), F.count("_buyer").alias("buyers"))
            .select("path", "visitors", "buyers", rate.alias("buyer_rate"), (rate / F.lit(share).cast("double")).alias("lift")))


PAGE_BUYER_LIFT_SQL = f"""
WITH seen AS (SELECT DISTINCT cust_no, split_part(page, '?', 1) AS path FROM web_visits
              WHERE visitdate BETWEEN {RECENCY_ANCHOR} AND {TRAIN_CUTOFF}),
marked AS (SELECT *, cust_no IN (SELECT cust_no FROM wm_txn
                                 WHERE txn_dt BETWEEN {TRAIN_CUTOFF + 1} AND {TRAIN_CUTOFF + HORIZON}) AS buyer FROM seen),
everyone AS (SELECT count(DISTINCT CASE WHEN buyer THEN cust_no END) / count(DISTINCT cust_no) AS share FROM marked)
SELECT path, count(*) AS visitors, count_if(buyer) AS buyers, count_if(buyer) / count(*) AS buyer_rate,
       count_if(buyer) / count(*) / nullif((SELECT share FROM everyone), 0) AS lift
FROM marked GROUP BY path
"""


def cross_sell_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of products, how many customers active in the first take up the second in the next 30 days.

    Each customer becomes two bit masks, of the products held and taken up, in one shuffle; all pairs are
    then counted in a single aggregate over these.
    """
    day = F.col("txn_dt")
    parts = []
    for bit, product in enumerate(PRODUCTS):
        log = read_extract(spark, base_dir, PRODUCT_LOGS[product][0]).where(day.between(RECENCY_ANCHOR, TRAIN_CUTOFF + HORIZON))
        parts.append(log.select("cust_no", F.when(day <= TRAIN_CUTOFF, 1 << bit).otherwise(0).alias("held"),
                                F.when(day > TRAIN_CUTOFF, 1 << bit).otherwise(0).alias("taken")))
    masks = reduce(DataFrame.unionByName, parts).groupBy("cust_no").agg(F.bit_or("held").alias("held"), F.bit_or("taken").alias("taken"))

    def has(mask: str, bit: int):
        return F.col(mask).bitwiseAND(1 << bit) != 0

    cells = [F.struct(F.lit(a).alias("held_product"), F.lit(b).alias("next_product"), F.count_if(has("held", i)).alias("customers"),
                      F.count_if(has("held", i) & has("taken", k)).alias("buyers"))
             for i, a in enumerate(PRODUCTS) for k, b in enumerate(PRODUCTS)]
    return (masks.agg(F.array(*cells).alias("cells")).select(F.explode("cells").alias("c")).select("c.*")
            .withColumn("rate", F.try_divide("buyers", "customers")))


CROSS_SELL_MATRIX_SQL = f"""
WITH trades AS ({" UNION ALL ".join(f"SELECT '{p}' AS product, cust_no, txn_dt FROM {PRODUCT_LOGS[p][0]}" for p in PRODUCTS)}),
held AS (SELECT DISTINCT product, cust_no FROM trades WHERE txn_dt BETWEEN {RECENCY_ANCHOR} AND {TRAIN_CUTOFF}),
taken AS (SELECT DISTINCT product, cust_no FROM trades WHERE txn_dt BETWEEN {TRAIN_CUTOFF + 1} AND {TRAIN_CUTOFF + HORIZON}),
products AS (SELECT unnest({list(PRODUCTS)}) AS product)
SELECT a.product AS held_product, b.product AS next_product, count(h.cust_no) AS customers, count(t.cust_no) AS buyers,
       count(t.cust_no) / nullif(count(h.cust_no), 0) AS rate
FROM products a CROSS JOIN products b LEFT JOIN held h ON h.product = a.product
LEFT JOIN taken t ON t.product = b.product AND t.cust_no = h.cust_no
GROUP BY 1, 2
"""
