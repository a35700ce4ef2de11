"""Results that are kept up to date crawl by crawl equal those of a single run over all crawls."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tradelens.operators.deliveries import DeliveryStore, content_digest
from tradelens.plans import refresh, stages

STAGES = ("ingest_listings", "distinct_listings", "listing_current_state", "clean_listings", "tag_listings")


def crawls(spark, data_dir):
    rows = stages.source(spark, data_dir, "listings")
    names = sorted((r[0] for r in rows.select("production_data").distinct().collect()), key=lambda n: (n is None, n))
    return {n: rows.where(F.col("production_data").eqNullSafe(F.lit(n).cast("string"))) for n in names}


def sizes(store):
    return sorted(tuple(r) for r in refresh.crawl_sizes(store).collect())


@pytest.mark.parametrize("tables, backwards", [("odd", False), ("sf0.001", True)])
def test_stages_equal_a_single_run_in_any_order(spark, scratch, tables, backwards):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    store, dictionary = DeliveryStore(spark, scratch), stages.term_dictionary(spark, data_dir)
    parts = list(crawls(spark, data_dir).items())
    for name, rows in parts[::-1] if backwards else parts:
        assert refresh.add_crawl(store, name, rows, dictionary)
    for stage in STAGES:
        want = getattr(stages, stage)(spark, data_dir)
        assert rows_of(refresh.read_stage(store, stage).select(*want.columns)) == rows_of(want), stage
    before, files = sizes(store), sorted(os.listdir(f"{scratch}/deliveries"))
    name, rows = parts[0]
    assert not refresh.add_crawl(store, name, rows.repartition(5), dictionary)
    assert sizes(store) == before and sorted(os.listdir(f"{scratch}/deliveries")) == files


def test_a_changed_delivery_takes_the_place_of_the_old_one(spark, scratch, sf001):
    store, dictionary = DeliveryStore(spark, scratch), stages.term_dictionary(spark, sf001)
    first, second = list(crawls(spark, sf001).items())[:2]
    refresh.add_crawl(store, *first, dictionary)
    refresh.add_crawl(store, *second, dictionary)
    assert refresh.add_crawl(store, first[0], first[1].limit(7), dictionary)
    assert refresh.read_stage(store, "ingest_listings").count() == 7 + second[1].count()
    store.keep_only([second[0]])
    assert [r[2] for r in sizes(store)] == [second[1].count()]


def test_a_delivery_reads_only_its_own_rows(spark, scratch, sf001):
    """The rows of the first crawl are unreadable by the time the second one arrives."""
    store, dictionary = DeliveryStore(spark, scratch + "/store"), stages.term_dictionary(spark, sf001)
    for number, (name, rows) in enumerate(list(crawls(spark, sf001).items())[:2]):
        rows.coalesce(1).write.parquet(f"{scratch}/crawl{number}")
        refresh.add_crawl(store, name, spark.read.parquet(f"{scratch}/crawl{number}"), dictionary)
        for stored in (f"{scratch}/crawl{number}", *[f"{e.folder}/{s}" for e in store.entries().values() for s in STAGES]):
            for part in os.listdir(stored) if number == 0 else ():
                if part.endswith(".parquet"):
                    with open(f"{stored}/{part}", "r+b") as file:
                        file.write(b"\0" * 40)  # damaged on purpose: a reader of this file fails
    assert len(store.entries()) == 2 and store.read("sizes").count() == 2
    with pytest.raises(Exception):
        store.read("ingest_listings").collect()


def test_sizes_after_each_crawl(spark, sf001):
    got = [r.asDict() for r in refresh.crawl_refresh(spark, sf001).orderBy("delivery_no").collect()]
    again = [r.asDict() for r in refresh.crawl_refresh(spark, sf001).orderBy("delivery_no").collect()]
    assert got == again and [r["delivery_no"] for r in got] == list(range(1, len(got) + 1))
    so_far = None
    for (name, rows), row in zip(crawls(spark, sf001).items(), got):
        so_far = rows if so_far is None else so_far.union(rows)
        distinct = so_far.distinct().toPandas()
        cleaned = distinct[distinct.label_product.isin(["a real animal", "an animal body part"])]
        assert (row["production_data"], row["n_new"], row["n_ingested"]) == (name, rows.count(), so_far.count())
        assert (row["n_distinct"], row["n_current"], row["n_cleaned"]) == (len(distinct), distinct.url.nunique(), len(cleaned))
        assert math.isclose(row["mean_price"], distinct.price_usd.mean())
    assert got[-1]["n_tagged"] == stages.tag_listings(spark, sf001).where("gbif_common_name is not null").count()


def test_digests_tell_contents_apart(spark):
    def digest(*rows):
        return content_digest(spark.createDataFrame(rows, "a string, b string"))

    assert digest(("x", None), ("y", "z")) == digest(("y", "z"), ("x", None))
    assert len({digest(("x", None)), digest((None, "x")), digest(("x", None), ("x", None)), digest(("x", ""))}) == 4


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_profiles_stay_within_their_error(spark, tables):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    values = [(n, r.toPandas()) for n, r in crawls(spark, data_dir).items()]
    got = refresh.batch_profile_drift(spark, data_dir).collect()
    assert len(got) == len(values) * 5 * 3
    for r in got:
        name, now = values[r.delivery_no - 1]
        assert r.production_data == name
        now = np.sort(now[r.column_name].dropna())
        before = np.sort(np.concatenate([np.zeros(0), *[v[r.column_name].dropna() for _, v in values[:r.delivery_no - 1]]]))
        assert (r.n, r.n_before) == (len(now), len(before))
        for data, value in ((now, r.value), (before, r.value_before)):
            if not len(data):
                assert value is None
                continue
            rank = math.ceil(r.probability * len(data))
            low, high = np.searchsorted(data, value, "left") + 1, np.searchsorted(data, value, "right")
            assert low <= high and max(low - rank, rank - high, 0) <= 0.01 * len(data)
        if len(now) and len(before):
            assert abs(r.share_before - (before <= r.value).mean()) <= 0.01
        else:
            assert r.share_before is None


def test_sampled_sellers_show_the_correlation_of_all(spark, scratch):
    rng = np.random.default_rng(5)
    sizes_ = rng.integers(1, 9, (3000, 2))
    sizes_[:, 1] = np.where(rng.random(3000) < 0.7, sizes_[:, 0], sizes_[:, 1])
    rows, number = [], 0
    for seller, counts in enumerate(sizes_.tolist()):
        for batch, n in enumerate(counts):
            for _ in range(n if seller % 7 or batch else 0):  # some sellers are in one batch only
                rows.append((number, f" S{seller} ", f"b{batch}", float(n) * (1 + seller % 3), "a toy" if seller % 2 else "A real animal"))
                number += 1
    table = spark.createDataFrame(rows, "id bigint, seller string, production_data string, price_usd double, label_product string")
    found = {}
    for size in (400, 1_000_000):
        store = DeliveryStore(spark, f"{scratch}/{size}")
        for batch in ("b1", "b0"):
            refresh.add_seller_sample(store, batch, table.where(F.col("production_data") == batch), size)
        found[size] = {(r.left_trait, r.right_trait): r for r in refresh.trait_correlation(store).collect()}
        assert len(found[size]) == 9 and {(r.left_batch, r.right_batch) for r in found[size].values()} == {("b0", "b1")}
    both = np.array([c for s, c in enumerate(sizes_) if s % 7])
    exact = found[1_000_000][("adverts", "adverts")]
    assert exact.n_sellers == len(both) and math.isclose(exact.pearson, np.corrcoef(np.log(both.T))[0, 1])
    apart = [abs(found[400][k].pearson - found[1_000_000][k].pearson) for k in found[400]]
    assert 100 < found[400][("adverts", "adverts")].n_sellers <= 400 and sum(a <= 0.1 for a in apart) >= 8
