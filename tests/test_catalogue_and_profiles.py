"""Catalogue, profile and curation jobs checked against plain Python over the collected input rows."""

import glob
import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tradelens.functions.columns import utc_time
from tradelens.plans import catalogue, profiles, species, stages, timeline
from tradelens.sources.files import read_csv, read_parquet


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)



def test_unified_dataset_stacks_both_sides_and_reads_back(spark, data_dir, scratch):
    got = stages.unified_dataset(spark, data_dir, out=f"{scratch}/unified")
    want = []
    for side in (stages.build_catalogue(spark, data_dir), stages.tag_listings(spark, data_dir)):
        want += [tuple(r.asDict().get(c) for c in got.columns) for r in side.collect()]
    assert Counter(map(repr, map(tuple, got.collect()))) == Counter(map(repr, want))
    assert rows_of(read_csv(spark, f"{scratch}/unified/csv", got.schema)) == rows_of(got)
    lines = [json.loads(x) for f in glob.glob(f"{scratch}/unified/json/*.json") for x in open(f, encoding="utf-8")]
    assert len(lines) == len(want) and all(v is not None for line in lines for v in line.values())


def test_cross_referenced_uses_match_nested_loops(spark, data_dir):
    names = defaultdict(list)
    for r in stages.english_common_names(spark, data_dir).collect():
        names[r.gbif_id].append(r.gbif_common_name)
    entries = Counter()
    for r in stages.build_catalogue(spark, data_dir).collect():
        if None not in tuple(r):
            entries[r.standardized_use_id, r.standardized_use_type] += 1
    want = Counter()
    for r in stages.source(spark, data_dir, "taxon_uses").collect():
        if None not in tuple(r):
            for name in names[r.gbif_id]:
                if name is not None:
                    want[r.db, r.db_taxa_name, name, r.standardized_use_id] += entries[r.standardized_use_id, r.standardized_use_type]
    got = (catalogue.cross_reference_uses(spark, data_dir)
           .groupBy("db", "db_taxa_name", "gbif_common_name", "standardized_use_id").count().collect())
    assert {tuple(r)[:4]: r["count"] for r in got} == {k: n for k, n in want.items() if n}


def test_profile_of_numbers_and_text(spark):
    made = [(1, 2.0, " 10 "), (3, float("nan"), "1e1"), (None, 4.0, "ten"), (5, None, "-.5"), (7, 0.0001, None), (9, 1.0, ""), (9, 1.0, "\t7")]
    table = spark.createDataFrame(made, "n bigint, x double, t string")
    got = {r.column_name: r for r in profiles.profile_summary(table).collect()}
    assert (got["n"]["count"], got["n"]["min"], got["n"]["max"], got["n"]["q50"]) == (6, "1", "9", 5.0)
    assert got["n"]["mean"] == pytest.approx(34 / 6)
    assert (got["x"]["min"], got["x"]["max"]) == ("0.0001", "NaN") and math.isnan(got["x"]["mean"])
    numbers = [10.0, 10.0, -0.5, 7.0]
    assert got["t"]["count"] == 6 and got["t"]["mean"] == pytest.approx(statistics.mean(numbers))
    assert got["t"]["stddev"] == pytest.approx(statistics.stdev(numbers)) and got["t"]["q25"] is None


def test_profiles_of_source_tables(spark, data_dir):
    both = {(r.table_name, r.column_name): r for r in profiles.compare_profiles(spark, data_dir).collect()}
    counts = {(r.table_name, r.column_name): r for r in profiles.column_profile_counts(spark, data_dir).collect()}
    for table in profiles.SOURCE_TABLES:
        rows = stages.source(spark, data_dir, table)
        cells = rows.collect()
        for i, (name, kind) in enumerate(rows.dtypes):
            values = [r[i] for r in cells if r[i] is not None]
            assert tuple(counts[table, name])[2:] == (i + 1, kind, len(values))
            if table in ("listings", "taxa_names"):
                assert both[table, name]["count"] == len(values)
                if kind == "string" and values:
                    assert (both[table, name]["min"], both[table, name]["max"]) == (min(values), max(values))


def test_match_measures_correlate_with_adverts(spark, data_dir):
    names = defaultdict(set)
    for r in stages.english_common_names(spark, data_dir).collect():
        if r.gbif_common_name is not None:
            names[r.gbif_common_name.lower()].add(r.gbif_id)
    prices = defaultdict(list)
    for r in stages.tag_listings(spark, data_dir).collect():
        for key in names.get(r.gbif_common_name.lower(), ()) if r.gbif_common_name is not None else ():
            prices[key].append(r.price_usd)
    confidence = defaultdict(list)
    for r in stages.source(spark, data_dir, "taxa_names").collect():
        if r.gbif_id is not None and r.confidence is not None:
            confidence[r.gbif_id].append(r.confidence)
    pairs = [(statistics.mean(v), len(prices[k])) for k, v in confidence.items() if k in prices]
    got = {(r.left_column, r.right_column): r for r in profiles.cross_correlation(spark, data_dir).collect()}
    r = got["confidence", "n_listings"]
    assert r.n == len(pairs)
    if len({a for a, _ in pairs}) > 1 and len({b for _, b in pairs}) > 1:
        assert r.pearson == pytest.approx(statistics.correlation(*zip(*pairs)))


def test_taxa_count_each_advert_once(spark, data_dir):
    keys, taxa = defaultdict(set), defaultdict(set)
    for r in stages.english_common_names(spark, data_dir).collect():
        if r.gbif_common_name is not None:
            keys[r.gbif_common_name.lower()].add(r.gbif_id)
    for r in stages.source(spark, data_dir, "taxonomy").collect():
        taxa[r.id_species] |= {(rank, r["id_" + rank]) for rank in species.RANKS if r["id_" + rank] is not None}
    want = defaultdict(set)
    for r in species.species_adverts(spark, data_dir).collect():
        for taxon in set().union(*(taxa[k] for k in keys[r.species] if k is not None)):
            want[taxon].add(r.id)
    got = species.taxon_rank_rollup(spark, data_dir).collect()
    assert {(r["rank"], r.taxon_id): r.n_adverts for r in got} == {k: len(v) for k, v in want.items()}


def test_archive_by_day_keeps_every_distinct_row(spark, data_dir, scratch):
    distinct = stages.distinct_listings(spark, data_dir)
    want = Counter()
    for r in distinct.select(utc_time(F.col("retrieved")).alias("ts")).collect():
        want[r.ts and r.ts.date()] += 1
    for _ in range(2):  # writing the same crawl again changes nothing
        got = timeline.daily_partitioned_archive(spark, data_dir, out=f"{scratch}/archive").collect()
        assert {r.day: r.n_rows for r in got} == want
    assert rows_of(read_parquet(spark, f"{scratch}/archive").select(distinct.columns)) == rows_of(distinct)


def test_lookup_survives_its_csv_delivery(spark, data_dir):
    assert rows_of(catalogue.lookup_csv_ingest(spark, data_dir)) == rows_of(stages.source(spark, data_dir, "taxon_uses"))
