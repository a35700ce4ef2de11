"""Names matched by spelling, adverts placed in the taxonomy, released adverts, and files with differing columns."""

import os
import random
import subprocess
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import tradelens
from tradelens.operators.combine import attach_lookup
from tradelens.plans import release, species, stages
from tradelens.sources.files import read_reconciled


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_adverts_are_placed_at_the_lowest_shared_taxon(spark, tables):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    ranks = ("kingdom", "phylum", "class", "order", "family", "genus", "species")
    taxonomy = [r.asDict() for r in stages.source(spark, data_dir, "taxonomy").collect()]
    belongs, labels = defaultdict(set), defaultdict(set)
    for t in taxonomy:
        for level, rank in enumerate(ranks):
            if t["id_" + rank] is not None:
                labels[level, t["id_" + rank]].add(t[rank])
                if t["id_species"] is not None:
                    belongs[t["id_species"]].add((level, -t["id_" + rank]))
    names = defaultdict(set)
    for r in stages.english_common_names(spark, data_dir).collect():
        if r.gbif_common_name is not None and r.gbif_id in belongs:
            names[r.gbif_common_name.lower()].add(r.gbif_id)
    got = species.advert_taxon_placement(spark, data_dir).collect()
    adverts = stages.tagged_species(spark, data_dir).where("species is not null").select("id", "species").collect()
    assert sorted((r.id, r.species_name) for r in got) == sorted(map(tuple, adverts))
    for r in got:
        found = names.get(r.species_name, set())
        shared = set.intersection(*[belongs[c] for c in found]) if found else set()
        want = (None, None, None)
        if shared:
            level, key = max(shared)
            want = ranks[level], -key, min((x for x in labels[level, -key] if x is not None), default=None)
        assert (r.n_candidates, r.taxon_rank, r.taxon_id, r.taxon_name) == (len(found), *want)


@pytest.fixture()
def all_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_frequent_key_is_dealt_out(spark, all_partitions):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") > 500, "rare").alias("key"))
    lookup = spark.createDataFrame([("hot", 1), ("unused", 2)], "key string, value int")
    joined = attach_lookup(rows, lookup.hint("shuffle_hash"), "key", "id")
    assert joined.count() == 1000 and joined.where("value = 1").count() == 900 and joined.columns == ["key", "id", "value"]
    assert joined.where("value = 1").select(F.spark_partition_id()).distinct().count() > 1


SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tradelens.plans.release import public_release
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.dir", sys.argv[2] + "/events").config("spark.eventLog.compress", "false").config("spark.sql.maxMetadataStringLength", "100000")
         .config("spark.checkpoint.dir", sys.argv[2] + "/shared").config("spark.local.dir", sys.argv[2] + "/local").getOrCreate())
public_release(spark, sys.argv[1], secret=sys.stdin.read()).explain(True)
spark.stop()
"""


def test_the_secret_is_in_no_written_file(sf001, scratch):
    secret = "made-up-secret-for-this-test"
    os.makedirs(scratch + "/events")
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf001, scratch], input=secret, text=True, capture_output=True,
                          env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(tradelens.__file__))}, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    inner, outer = (bytes(b ^ x for b in secret.encode().ljust(64, b"\0")) for x in (0x36, 0x5C))
    texts, n_files = [done.stdout.encode(), done.stderr.encode()], 0
    for folder, _, names in os.walk(scratch):
        for name in names:
            n_files += 1
            with open(f"{folder}/{name}", "rb") as file:
                texts.append(file.read())
    assert n_files > 10 and any(b"SparkListenerSQLExecutionStart" in t for t in texts)
    for form in (secret.encode(), secret.encode().hex().encode(), inner, outer):
        assert not any(form in t for t in texts)


def test_released_adverts_link_sellers_and_nothing_else(spark, sf001, scratch):
    cleaned = {r.id: r for r in stages.clean_listings(spark, sf001).collect()}
    one, two, other = (release.public_release(spark, sf001, s, f"{scratch}/{i}").collect() for i, s in enumerate(["a", "a", "b"]))
    assert sorted(one) == sorted(two) and {r.id for r in one} == set(cleaned)
    assert not {r.seller_code for r in one if r.seller_code} & {r.seller_code for r in other}
    codes = defaultdict(set)
    for r in one:
        source = cleaned[r.id]
        codes[(source.seller or "").strip().lower() or None].add(r.seller_code)
        assert (r.domain, r.country, r.label_product, r.price_usd) == (source.domain, source.country, source.label_product, source.price_usd)
        assert str(r.month) == (str(source.retrieved)[:8] + "01" if source.retrieved else "None")
    assert codes.pop(None) == {None} and all(len(c) == 1 for c in codes.values()) and len(set.union(*codes.values())) == len(codes)
    with open(next(f"{scratch}/0/{f}" for f in os.listdir(scratch + "/0") if f.endswith(".csv"))) as file:
        assert "seller_code" in file.readline()


def test_files_with_differing_columns_are_one_table(spark, scratch):
    tables = {"a": ("id int, Name string, x float", [(1, "a", 0.5)]), "b": ("extra string, name string, id bigint", [("e", "b", 1 << 40)]),
              "c": ("x double, id smallint", [(0.1, 3)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
    for order in ("abc", "cab"):
        got = read_reconciled(spark, *[f"{scratch}/{name}" for name in order])
        assert got.dtypes == [("id", "bigint"), ("Name", "string"), ("x", "double"), ("extra", "string")]
        assert sorted(map(tuple, got.collect())) == [(1, "a", 0.5, None), (3, None, 0.1, None), (1 << 40, "b", None, "e")]
    spark.createDataFrame([("7",)], "ID string").write.parquet(f"{scratch}/d")
    with pytest.raises(ValueError, match=r"column id has conflicting types: int in .*/a; .*string in .*/d"):
        read_reconciled(spark, *[f"{scratch}/{name}" for name in "abd"])
