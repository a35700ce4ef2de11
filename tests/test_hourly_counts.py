"""Hourly counts of a batch with very many hours. All rows are made up."""

import glob

from pyspark.sql import functions as F

from tradelens.streaming import listings as streams


def test_hours_share_files(spark, scratch):
    rows = spark.range(600).select("id", F.concat(F.lit("u"), (F.col("id") % 450).cast("string")).alias("url"), F.lit("shop").alias("domain"),
                                   F.lit("animal product").alias("label"),
                                   F.date_format(F.timestamp_seconds(1_700_000_000 + 3600 * (F.col("id") % 300)), "yyyy-MM-dd HH:mm:ss").alias("retrieved"))
    rows.coalesce(1).write.parquet(f"{scratch}/listings.parquet")
    counts = streams.stream_hourly_domain_counts(spark, scratch, out=f"{scratch}/out").collect()
    assert len(counts) == 300 and {(r.n_rows, r.n_urls, r.n_animal) for r in counts} == {(2, 2, 2)}
    assert len(glob.glob(f"{scratch}/out/facts/**/*.parquet", recursive=True)) <= 16
