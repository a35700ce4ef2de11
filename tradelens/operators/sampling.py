"""Repeatable stratified sampling without sorting a whole stratum in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted

# Sub-groups each stratum is split into for the first, partial selection.
SAMPLE_SALT_BUCKETS = 64


def stratified_sample(df: DataFrame, stratum_col: str, id_col: str, k: int, seed: int,
                      salt_buckets: int = SAMPLE_SALT_BUCKETS) -> DataFrame:
    """Exactly min(k, size) rows per stratum (NULL a stratum), all ids equally likely.

    Each id gets a seeded 64-bit hash; a stratum keeps its k smallest, which is a uniform
    choice of k ids and the same for the same seed and input. A large stratum is first cut
    into salt_buckets sub-groups by the hash; each keeps its own k smallest, and only those
    candidates (at most k * salt_buckets per stratum) meet in the final ranking, so no task
    ever sorts a whole stratum.
    """
    h = F.xxhash64(F.lit(seed), quoted(id_col))
    keyed = df.withColumn("__h", h).withColumn("__salt", F.pmod(F.col("__h"), F.lit(salt_buckets)))
    s = quoted(stratum_col)
    order = [F.col("__h"), quoted(id_col)]
    local = Window.partitionBy(s, F.col("__salt")).orderBy(*order)
    candidates = keyed.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(s).orderBy(*order)
    picked = candidates.withColumn("__r", F.row_number().over(final)).where(F.col("__r") <= k)
    return picked.drop("__h", "__salt", "__r")
