"""Stored results and streams while crawl files arrive, repeat and are interrupted, on made-up adverts."""

import os

import pytest
from pyspark.sql.types import StructType
from tradelens.operators.graph import bipartite_components
from tradelens.operators.tagging import extract_first_term
from tradelens.plans import catalogue, stages
from tradelens.sources.files import read_csv, write_csv
from tradelens.streaming import listings as streams

SCHEMA = ("id bigint, url string, title string, domain string, retrieved string, label string, label_product string, "
          "price_usd double, seller string")


def adverts(first, day, n=12, seller="s"):
    return [(first + i, f"u{first + i}", "red fox", "m", f"2023-09-{day:02d} 10:{i:02d}:00", "animal product", "a real animal", 1.0 * i, seller)
            for i in range(n)]


def land(spark, folder, name, rows):
    path = f"{folder}/listings.parquet/{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts/{name}")
    part = next(f for f in os.listdir(f"{folder}/parts/{name}") if f.endswith(".parquet"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(f"{folder}/parts/{name}/{part}", "rb") as source, open(f"{path}.parquet", "wb") as target:
        target.write(source.read())


@pytest.mark.parametrize("mode", ["reuse", "overwrite"])
def test_stored_stages_follow_new_files(spark, scratch, mode):
    land(spark, scratch, "a", adverts(0, 1))
    assert stages.clean_listings(spark, scratch, mode=mode).count() == 12
    assert stages.listing_current_state(spark, scratch).count() == 12
    land(spark, scratch, "b", adverts(100, 2))
    assert stages.clean_listings(spark, scratch, mode=mode).count() == 24
    assert stages.listing_current_state(spark, scratch).count() == 24


def current(spark, folder, **kw):
    return sorted(map(tuple, stages.listing_current_state(spark, folder, **kw).collect()))


def test_current_adverts_do_not_depend_on_the_order_of_crawl_files(spark, scratch):
    again = [(500 + i, *row[1:4], f"2023-09-0{3 if i % 2 else 1} 09:00:00", *row[5:]) for i, row in enumerate(adverts(0, 2))]
    unread = [(900, "u0", "no time", "m", None, None, None, None, None), (901, "u77", "no time", "m", "soon", None, None, None, None)]
    batches, results = {"a": adverts(0, 2), "b": again, "c": unread}, []
    for order in ("abc", "cba", "bacab"):
        folder = f"{scratch}/{order}"
        for step, name in enumerate(order):
            land(spark, folder, f"{step}", batches[name])
            got = current(spark, folder)
        results.append(got)
        assert current(spark, folder) == current(spark, folder, mode="overwrite") == got
    assert results[0] == results[1] == results[2]
    assert [r[1] for r in results[0] if r[0] in ("u0", "u1", "u77")] == [0, 501, 901]
    land(spark, folder, "0", adverts(300, 5))  # replaces a file that was merged before
    assert {r[0] for r in current(spark, folder)} >= {"u300", "u0", "u77"}


def test_a_lookup_with_a_bad_integer_fails_also_without_ansi_mode(spark, scratch):
    header = "db,db_taxa_name,db_taxa_name_clean,gbif_id,standardized_use_id,standardized_use_type,main_category,subcategory"
    with open(f"{scratch}/uses.csv", "w") as file:
        file.write(f"{header}\na,b,b,12x,1,u,m,s\na,c,c,7,1,u,m,s\n")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", setting)
            with pytest.raises(Exception, match="gbif_id is not a number: 12x"):
                catalogue.ingest_use_csv(spark, f"{scratch}/uses.csv", f"{scratch}/strict{setting}")
            kept = catalogue.ingest_use_csv(spark, f"{scratch}/uses.csv", f"{scratch}/kept{setting}", keep_bad=True)
            assert sorted((r.db_taxa_name, r.gbif_id) for r in kept.collect()) == [("b", None), ("c", 7)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_seller_alerts_do_not_depend_on_arrival_order(spark, scratch):
    early, late = adverts(0, 1), adverts(100, 3) + adverts(200, 20, n=30)
    results = []
    for k, order in enumerate(((early, late), (late, early))):
        folder, out = f"{scratch}/{k}", f"{scratch}/out{k}"
        for j, rows in enumerate(order):
            land(spark, folder, str(j), rows)
            got = streams.stream_seller_alerts(spark, folder, out=out).collect()
        results.append(got)
        log = streams.read_batches(spark, f"{out}/alerts")
        assert log.count() == log.select("seller").distinct().count() == 1
    assert results[0] == results[1] and str(results[0][0].alert_time).startswith("2023-09-03 10:07")


def test_streams_restart_after_an_interrupted_first_batch(spark, scratch):
    land(spark, scratch, "a", adverts(0, 1))
    out = f"{scratch}/out"
    os.makedirs(f"{out}/facts/batch_id=0/_temporary")
    os.makedirs(f"{out}/alerts/batch_id=0/_temporary")
    assert [r.n_rows for r in streams.stream_hourly_domain_counts(spark, scratch, out=out).collect()] == [12]
    land(spark, scratch, "b", adverts(6, 1))  # half of these ids are known
    assert [r.n_rows for r in streams.stream_hourly_domain_counts(spark, scratch, out=out).collect()] == [18]
    dictionary = spark.createDataFrame([("fox",)], "term string")
    streams.species_first_seen_stream(spark, f"{scratch}/listings.parquet", dictionary, f"{scratch}/species")
    assert streams.read_batches(spark, f"{scratch}/species/alerts").count() == 1


def test_long_chains_form_one_component(spark):
    chain = spark.createDataFrame([(f"n{i + d:04d}", i) for i in range(250) for d in (0, 1)], "node string, via bigint")
    assert {r.component for r in bipartite_components(chain, "node", "via").collect()} == {"n0000"}


def test_letters_outside_the_basic_plane_are_word_characters(spark):
    titles = spark.createDataFrame([("𠮷fox",), ("𝐅fox",), ("😀fox",), ("a 𠮷 fox",), ("",)], "title string")
    found = extract_first_term(titles, "title", spark.createDataFrame([("fox",)], "term string"), "tag")
    assert {r.title for r in found.where("tag is not null").collect()} == {"😀fox", "a 𠮷 fox"}


def test_texts_like_the_null_marker_are_kept(spark, scratch):
    texts = [(t,) for t in (None, "", "N", "\\", "\\N", "\\\\N", "\\\\\\N", "\\N\n", "a\\N", "\\Na")]
    write_csv(spark.createDataFrame(texts, "t string"), scratch + "/csv")
    for back in (read_csv(spark, scratch + "/csv"), read_csv(spark, scratch + "/csv", StructType().add("t", "string"))):
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(texts, key=repr)
