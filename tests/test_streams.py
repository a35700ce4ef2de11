"""Streams give the results of a batch job, also when they stop, start again, replay a batch, and meet known adverts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tradelens.operators.clean import sanitize_columns
from tradelens.operators.tagging import extract_first_term
from tradelens.operators.versions import latest_per_key
from tradelens.functions.columns import utc_time
from tradelens.plans import stages
from tradelens.streaming import listings as streams


def land(rows, folder, name):
    """Put rows into the growing table as one file."""
    rows.coalesce(1).write.parquet(f"{folder}/parts/{name}")
    part = next(f for f in os.listdir(f"{folder}/parts/{name}") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/listings.parquet", exist_ok=True)
    shutil.copy(f"{folder}/parts/{name}/{part}", f"{folder}/listings.parquet/{name}.parquet")


def ingested(spark, rows, dictionary):
    return rows.withColumn("retrieved_ts", utc_time(F.col("retrieved"))).dropDuplicates(["id"])


def current(spark, rows, dictionary):
    return latest_per_key(rows, ["url"], [utc_time(F.col("retrieved")), F.col("id")]).select(*rows.columns)


def tagged(spark, rows, dictionary):
    return (extract_first_term(rows.dropDuplicates(["id"]), "title", dictionary, "gbif_common_name")
            .select("id", "url", "retrieved", "domain", "seller", "gbif_common_name"))


def first_seen(spark, rows, dictionary):
    found = extract_first_term(rows.where(F.col("label_product").isin("a real animal", "an animal body part")), "title", dictionary, "tag")
    seen = found.select(F.lower("tag").alias("species"), utc_time(F.col("retrieved")).alias("first_seen"), "id", "url", "domain", "seller").dropna(
        subset=["species", "first_seen"])
    return seen.groupBy("species").agg(F.min(F.struct("first_seen", "id", "url", "domain", "seller")).alias("b")).select("species", "b.*")


@pytest.mark.parametrize("stream, batch", [("stream_ingest_listings", ingested), ("stream_current_listings", current),
                                           ("stream_tag_listings", tagged), ("stream_species_first_seen", first_seen)])
def test_a_restarted_stream_gives_the_batch_result(spark, scratch, sf001, stream, batch):
    os.symlink(f"{sf001}/common_names.parquet", f"{scratch}/common_names.parquet")
    for table in ("taxonomy", "taxon_uses"):
        os.symlink(f"{sf001}/{table}.parquet", f"{scratch}/{table}.parquet")
    rows, out, run = stages.source(spark, sf001, "listings"), scratch + "/out", getattr(streams, stream)
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    dictionary = stages.term_dictionary(spark, sf001)
    land(rows.where(part == 2), scratch, "a")
    run(spark, scratch, out=out)
    land(rows.where(part == 1), scratch, "b")
    run(spark, scratch, out=out)
    # As after a crash between a batch's output and its commit: the batch is played again.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    os.path.exists(f"{commits}/.{last}.crc") and os.remove(f"{commits}/.{last}.crc")
    land(rows.where((part == 0) | (F.col("id") % 5 == 0)), scratch, "c")  # a fifth of the ids is known
    got = run(spark, scratch, out=out)
    want = batch(spark, sanitize_columns(rows), dictionary)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_merged_batches_hold_every_row_once(spark, scratch):
    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    assert streams.read_merged(spark, scratch + "/t", total, "k int, n bigint").count() == 0
    for b in range(9):
        batch = spark.createDataFrame([(b % 2, 10 ** b), (b % 2, 10 ** b)], "k int, n bigint")
        for _ in range(1 + b % 3):  # some batches are played again
            streams.write_merged(batch, scratch + "/t", b, total)
        got = dict(map(tuple, streams.read_merged(spark, scratch + "/t", total).collect()))
        assert got == {k: sum(2 * 10 ** i for i in range(k, b + 1, 2)) for k in {i % 2 for i in range(b + 1)}}
    assert [len(streams._holders(0, n)) for n in (1, 7, 8, 1000, 1024)] == [1, 3, 1, 6, 1]
