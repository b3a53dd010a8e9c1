"""Stock of a product under demands that may not fit, for products with any number of events.

Whether a demand is met depends on every event before it, so a product's events have to be replayed
in order.  A product with many events is cut into parts of consecutive events, and the parts are
replayed at the same time, each from an assumed opening stock.  A part whose assumption differs from
the closing stock of the part before it is replayed again.  Once no part does, every opening stock
is right, as the first one is.  Unmet demand keeps a hot product's stock low whatever it began with,
so most parts close right in the first round; and no task ever holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 200_000


def _replay(order: str, closing_only: bool, key: tuple,
            batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay one part, streamed in order, with nothing but the running stock in memory."""
    stock, last = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        if stock is None:
            stock = int(pdf["opening"].iloc[0])
        places = pdf[order].to_numpy()
        if (last is not None and places[0] <= last) or (places[1:] <= places[:-1]).any():
            raise RuntimeError("stock events arrived out of order")
        last = places[-1]
        accepted, before, after = [], [], []
        for need, always in zip(pdf["need"], pdf["always"], strict=True):
            before.append(stock)
            fits = bool(always) or (not pd.isna(need) and need <= stock)
            if fits:
                stock -= int(need)
            accepted.append(fits)
            after.append(stock)
        if not closing_only:
            yield pd.DataFrame({order: pdf[order], "accepted": accepted, "stock_before": before,
                                "stock_after": after})
    if closing_only and stock is not None:
        yield pd.DataFrame([(*key, stock)])


def _run(events: DataFrame, openings: DataFrame, keys: list[str], order: str,
         closing_only: bool) -> DataFrame:
    # Hash partitions sorted this way already satisfy the grouping, so rows stream in order.
    rows = (events.join(openings.select(*keys, "opening"), keys).repartition(*keys)
            .sortWithinPartitions(*keys, order))
    types = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    schema = (", ".join(f"{k} {types[k]}" for k in keys) + ", closing long" if closing_only else
              f"{order} {types[order]}, accepted boolean, stock_before int, stock_after int")

    def replay(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _replay(order, closing_only, key, batches)

    return rows.groupBy(*keys).applyInPandas(replay, schema)


def replay_stock(events: DataFrame, keys: Sequence[str], order: str,
                 part_rows: int = PART_ROWS) -> DataFrame:
    """``order``, accepted, stock_before and stock_after of every event.

    ``events`` have the ``keys`` of one stock, the unique ``order`` and the ``rank`` of the event
    within its stock, the ``start`` stock before the first event, and the units they ``need``.
    Stock falls by them if they fit, or in any case where ``always`` is true; NULL never fits.
    """
    keys = [*keys, "_part"]
    events = events.select(*keys[:-1], order, "need", "always", "start",
                           F.floor((F.col("rank") - 1) / part_rows).alias("_part"))
    parts = Window.partitionBy(*keys[:-1]).orderBy("_part")
    openings = (events.groupBy(*keys).agg(F.first("start").cast("long").alias("opening"))
                .withColumn("again", F.count("*").over(Window.partitionBy(*keys[:-1])) > 1)
                .withColumn("closing", F.lit(None).cast("long")).checkpoint())
    while not openings.where("again").isEmpty():
        found = _run(events, openings.where("again"), keys, order, closing_only=True)
        closed = (openings.drop("again")
                  .join(found.withColumnRenamed("closing", "_new"), keys, "left")
                  .withColumn("closing", F.coalesce("_new", "closing")))
        before = F.coalesce(F.lag("closing").over(parts), F.col("opening"))
        openings = (closed.withColumn("_before", before)
                    .select(*keys, F.col("_before").alias("opening"),
                            (F.col("_before") != F.col("opening")).alias("again"), "closing")
                    .checkpoint())
    return _run(events, openings, keys, order, closing_only=False)
