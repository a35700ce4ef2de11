"""Alerts of a seller with very many adverts in a week. All rows are made up."""

import time

from pyspark.sql import functions as F

from tradelens.streaming import listings as streams


def test_alerts_of_a_busy_seller_take_one_pass(spark):
    stamps = spark.range(120_000).select(F.lit("s").alias("seller"), F.timestamp_seconds("id").alias("ts"), F.lit(1).cast("bigint").alias("n"))
    began = time.monotonic()
    found = streams.alert_candidates(stamps, threshold=100_000).collect()
    assert [(r.alert_time.timestamp(), r.n_in_window) for r in found] == [(99_999, 100_000)]
    assert streams.alert_candidates(stamps, threshold=11, window_seconds=10).count() == 0
    assert time.monotonic() - began < 15
