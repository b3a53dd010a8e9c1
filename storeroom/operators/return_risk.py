"""How likely new orders are to be returned, learned from older ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import ts_lit
from storeroom.store import Store

SETTLED = timedelta(days=45)  # after that, hardly any return request comes in
LEARNED = timedelta(days=180)  # span of the orders that the model is fitted to
PRIOR = 50  # orders that an average return rate counts for

FEATURES = ("product_rate", "category_rate", "customer_rate", "amount", "no_amount", "no_product",
            "no_customer", "weekend")


def _with_rates(orders: DataFrame, past: DataFrame) -> DataFrame:
    """Add return rates of the order's product, category and customer among ``past`` orders.

    Rates of few orders are drawn towards the average, which also stands in for unknown ones.
    """
    average = past.agg(F.coalesce(F.avg("returned"), F.lit(0.0)).alias("average"))
    orders = orders.crossJoin(F.broadcast(average))  # one row
    for key in ("product", "category", "customer"):
        column = key if key == "category" else f"{key}_id"
        counts = past.where(F.col(column).isNotNull()).groupBy(column).agg(
            F.sum("returned").alias("_returned"), F.count(F.lit(1)).alias("_orders"))
        rate = ((F.coalesce("_returned", F.lit(0)) + PRIOR * F.col("average"))
                / (F.coalesce("_orders", F.lit(0)) + PRIOR))
        orders = (orders.join(counts, column, "left").withColumn(f"{key}_rate", rate)
                  .drop("_returned", "_orders"))
    return orders


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def order_return_risk(store: Store, as_of: datetime) -> DataFrame:
    """order_id and return_probability of every order placed from ``as_of`` on.

    A logistic regression is fitted to the newest orders whose time for returns was over at
    ``as_of``, on rates taken from orders before those.  It only sees what is known when an order
    is placed, and return requests made before ``as_of``.  A logistic regression with an intercept
    predicts the average of what it was fitted to, so the scores add up to the returns expected.
    """
    returned = (store["return_requests"].where(F.col("created_at") < ts_lit(as_of))
                .select("order_id").distinct().withColumn("_returned", F.lit(1)))
    categories = store.products.select("product_id", F.lower(F.trim("category")).alias("category"))
    orders = store.orders.select("order_id", "customer_id", "product_id", "total_amount",
                                 "order_date").join(categories, "product_id", "left")
    orders = orders.withColumns({
        "amount": F.log1p(F.greatest(F.coalesce("total_amount", F.lit(0)), F.lit(0)).cast("double")),
        "no_amount": _flag(F.col("total_amount").isNull()),
        "no_product": _flag(F.col("product_id").isNull()),
        "no_customer": _flag(F.col("customer_id").isNull()),
        "weekend": _flag(F.dayofweek("order_date").isin(1, 7))})
    settled = (orders.where(F.col("order_date") < ts_lit(as_of - SETTLED))
               .join(returned, "order_id", "left")
               .withColumn("returned", F.coalesce("_returned", F.lit(0)).cast("double"))
               .drop("_returned"))
    start = ts_lit(as_of - SETTLED - LEARNED)
    examples = _with_rates(settled.where(F.col("order_date") >= start),
                           settled.where(F.col("order_date") < start)).checkpoint()
    new = _with_rates(orders.where(F.col("order_date") >= ts_lit(as_of)), settled)
    if examples.select("returned").distinct().count() < 2:
        # Nothing tells returned orders from others, so the average has to do.
        return new.select("order_id", F.col("average").alias("return_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=0.01, maxIter=50)]).fit(examples)
    return model.transform(new).select(
        "order_id", vector_to_array("probability")[1].alias("return_probability"))
