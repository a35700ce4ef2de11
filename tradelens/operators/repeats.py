"""Tell rows that surely have no copy from the rest, without moving whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted

# Marks for hashes that several rows have. Their number is fixed, so every task can hold them all.
MARKS = 1 << 25


def part_repeated(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(single, others): the rows that surely share their values in columns with no other row, and the rest.

    Only hashes of the values are shuffled, to find those that occur more than once. Each of them sets one
    of MARKS bits, and a row whose bit is not set has no copy. Rows with copies are all among the others,
    together with some single rows that meet a set bit by chance, so the others still need an exact
    comparison. df is read three times; it must give the same rows each time.
    """
    values = F.xxhash64(*[quoted(c) for c in columns or df.columns])
    mark = F.pmod(values, F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    repeated = df.select(values.alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = (repeated.select(F.pmod("hash", F.lit(MARKS)).alias("mark")).groupBy(F.shiftright("mark", 6).alias("__word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("__bits")))
    shared = (word == F.col("__word")) & (F.getbit("__bits", bit) == 1)
    return df.join(F.broadcast(marks), shared, "left_anti"), df.join(F.broadcast(marks), shared, "left_semi")
