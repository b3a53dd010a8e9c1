"""Buying habits: what is bought by the same customers, and which customers come back."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeroom.functions.expressions import MONEY_SUM
from storeroom.store import Store

BLOCK = 200  # products of one buyer that a task pairs with as many others
TASK_PAIRS = 2_000_000  # pairs that one task makes and counts in memory


def pair_tasks(bought: DataFrame) -> int:
    """Tasks over which the pairs of products with a common buyer are spread."""
    n = F.col("count")
    pairs = bought.groupBy("customer_id").count().agg(
        F.sum((n * (n - 1) / 2).cast("double"))).first()[0]
    return max(1, math.ceil((pairs or 0) / TASK_PAIRS))


def also_bought(store: Store, most: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product, the ``most`` others that it shares the most buyers with.

    Every order counts, whatever its status, and repeated orders by one customer count once.
    Ties go to the lower product_id.  A buyer's products are cut into blocks of about ``block``,
    and pairs of blocks are spread over all tasks, so a buyer of very many products fills none.
    The number of tasks follows the number of pairs, which is many times that of the orders.
    """
    bought = (store.orders.where("customer_id is not null")
              .join(store.products.select("product_id"), "product_id", "left_semi")
              .select("customer_id", "product_id").distinct())
    blocks = bought.groupBy("customer_id").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 0")
    own = bought.join(blocks, "customer_id").withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = own.select("customer_id", F.col("product_id").alias("a"), "block",
                       every.alias("other"))
    second = own.select("customer_id", F.col("product_id").alias("b"),
                        F.col("block").alias("other"), every.alias("block"))
    blocked = ["customer_id", "block", "other"]
    tasks = pair_tasks(bought)
    pairs = (first.repartition(tasks, *blocked)
             .join(second.repartition(tasks, *blocked), blocked).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_buyers")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("p"),
        "shared_buyers").select("p.*", "shared_buyers")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    return (both.withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= most)
            .select("product_id", "position", "other_product_id", "shared_buyers"))


ALSO_BOUGHT_SQL = """
WITH buys AS (SELECT DISTINCT customer_id, product_id FROM shop_orders
              WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products))
SELECT product_id, CAST(position AS INTEGER) AS position, other_product_id, shared_buyers FROM (
    SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_buyers,
           row_number() OVER (PARTITION BY x.product_id ORDER BY count(*) DESC, y.product_id)
               AS position
    FROM buys x JOIN buys y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
    GROUP BY x.product_id, y.product_id)
WHERE position <= 5
"""


def customer_cohorts(store: Store) -> DataFrame:
    """How many of each month's new customers order again in later months, and what they spend.

    A cohort are the customers whose earliest order falls into one month, whatever its status.
    Orders are first added up per customer and month, so everything later works on fewer rows.
    """
    monthly = (store.orders.where("customer_id is not null")
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("total_amount").alias("spent")))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int")
    active = monthly.groupBy("cohort", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_later", "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue")


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date
           FROM shop_orders WHERE customer_id IS NOT NULL),
size AS (SELECT strftime(first_date, '%Y-%m') AS cohort_month,
                count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', first_date, order_date) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM o JOIN size ON cohort_month = strftime(first_date, '%Y-%m')
GROUP BY cohort_month, months_later
"""
