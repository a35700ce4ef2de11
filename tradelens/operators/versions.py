"""Versioned rows: the latest version per key, consecutive versions, activity sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.workspace import shared_folder


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that is greatest by the order columns, unchanged.

    Partial results are taken before the shuffle (max_by over a struct of the row), so a hot
    key sends one row per task. Each side sorts its rows by key, since a struct cannot be kept
    in a hash aggregate. Order columns that are NULL lose to any value.
    """
    rank = F.struct(*[F.struct(c.isNotNull().alias("p"), c.alias("v")) for c in order])
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[quoted(c) for c in others])
    return (df.groupBy(*[quoted(k) for k in keys])
            .agg(F.max_by(row, rank).alias("__row"))
            .select(*[quoted(k) for k in keys], *[F.col("__row")[c].alias(c) for c in others]))


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add prefix+column holding each column's value in the previous row of the same key."""
    w = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(*order)
    return df.withColumns({prefix + c: F.lag(quoted(c)).over(w) for c in columns})


def sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int,
             distinct_col: str | None = None) -> DataFrame:
    """Split each key's rows into sessions separated by gaps longer than gap_seconds.

    Returns (key, session_start, session_end, n_rows[, n_distinct]). Rows with NULL key or
    time are ignored; equal times never split a session.

    The ordering work runs on the distinct (key, time) pairs, whose number per key is
    bounded by the clock's resolution rather than by the data volume, so a key holding a
    large share of all rows does not turn into one huge sort. Rows are then joined back on
    (key, time), which spreads even a hot key, and counted with partial aggregation.
    """
    k, t = quoted(key), quoted(time_col)
    rows = df.where(k.isNotNull() & t.isNotNull())
    stamps = rows.groupBy(k.alias("__k"), t.alias("__t")).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("__k").orderBy("__t")
    gap = F.unix_timestamp("__t") - F.unix_timestamp(F.lag("__t").over(w))
    starts = stamps.withColumn("__start", F.when(gap.isNull() | (gap > gap_seconds), F.col("__t")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = starts.withColumn("session_start", F.max("__start").over(running))
    aggs = [F.max("__t").alias("session_end"), F.sum("__n").alias("n_rows")]
    result = marked.groupBy(F.col("__k").alias(key), "session_start").agg(*aggs)
    if distinct_col is None:
        return result
    keyed = rows.select(k.alias("__k"), t.alias("__t"), quoted(distinct_col).alias("__d"))
    distinct = (keyed.join(marked.select("__k", "__t", "session_start"), ["__k", "__t"])
                .groupBy(F.col("__k").alias(key), "session_start")
                .agg(F.count_distinct("__d").alias("n_distinct")))
    return result.join(distinct, [key, "session_start"])


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       buckets: int) -> DataFrame:
    """Add out_col: the largest value_col among rows with a smaller order_col (NULL if none).

    A global running maximum cannot be a window without a partition key, which would put
    every row in one task. Rows are range-partitioned on order_col into buckets instead;
    each bucket takes its local running maximum, and the maxima of all earlier buckets
    come from a table with one row per bucket. order_col values must be unique.

    Range bounds are sampled, so two evaluations of the same range repartition can draw
    different bounds. The bucketed rows are therefore checkpointed into the shared folder
    once, and both the local maxima and the per-bucket maxima read that one copy.
    """
    shared_folder(df.sparkSession)
    o, v = quoted(order_col), quoted(value_col)
    ranged = (df.repartitionByRange(buckets, o).withColumn("__bucket", F.spark_partition_id())
              .checkpoint())
    local_w = (Window.partitionBy("__bucket").orderBy(o)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__local", F.max(v).over(local_w))
    per_bucket = ranged.groupBy("__bucket").agg(F.max(v).alias("__bucket_max"))
    earlier_w = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("__bucket", F.max("__bucket_max").over(earlier_w).alias("__carried"))
    joined = local.join(F.broadcast(carried), "__bucket")
    return joined.withColumn(out_col, F.greatest("__local", "__carried")).drop(
        "__bucket", "__local", "__carried")
