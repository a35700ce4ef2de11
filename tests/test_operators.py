"""Operators checked against brute-force Python over small made-up inputs."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import walk_with_restart
from tradelens.functions.columns import utc_day, utc_hour, utc_time
from tradelens.operators.clean import dedup_rows, fill_missing, impute_mean, select_numeric, with_constants
from tradelens.operators.combine import join_suffixed, union_by_name
from tradelens.operators.graph import bipartite_components, closeness_to_seeds
from tradelens.operators.profile import approx_quantiles, correlation_matrix, profile_missing
from tradelens.operators.sampling import stratified_sample
from tradelens.operators.versions import latest_per_key, previous_in_sequence, running_max_before, sessions

NAN = float("nan")


def test_impute_mean_skips_nan_and_keeps_types(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (None, NAN, "b"), (4, None, None), (2, 4.0, "c")],
                               "i int, d double, s string")
    out = {r["s"]: r for r in impute_mean(df, ["i", "d"]).collect()}
    assert out["b"]["i"] == 2 and out["b"]["d"] == 3.0
    assert out[None]["d"] == 3.0
    assert impute_mean(df, ["i", "d"]).columns == df.columns


def test_dedup_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, NAN, None), (1, NAN, None), (1, 1.0, None)], "a int, b double, c string")
    assert dedup_rows(df).count() == 2


def test_fill_missing_only_null_and_nan(spark):
    df = spark.createDataFrame([(None, NAN, ""), ("x", 0.0, "None")], "a string, b double, c string")
    got = sorted(fill_missing(df, {"a": "u", "b": -1, "c": "z"}).collect(), key=repr)
    assert got == sorted([("u", -1.0, ""), ("x", 0.0, "None")], key=repr)


def test_select_numeric_narrow_types(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4.0, "s")], "a long, b int, c double, d float, e string")
    assert select_numeric(df).columns == ["b", "c"]


def test_missing_profile_rules(spark):
    df = spark.createDataFrame([("Nonesuch", NAN, 1), ("NONE", 1.0, None), ("", None, 2), ("NaN", 2.0, 3)],
                               "s string, d double, i int")
    got = {r["column_name"]: r["missing"] for r in profile_missing(df).collect()}
    assert got == {"s": 3, "d": 2, "i": 1}


def test_correlation_matches_numpy(spark):
    rng = random.Random(1)
    rows = [(x, 2 * x + rng.random(), rng.random()) for x in (rng.random() for _ in range(200))]
    rows += [(None, 1.0, 1.0), (NAN, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["left_column"], r["right_column"]): r for r in correlation_matrix(df).collect()}
    arr = np.array(rows[:200])
    assert got[("a", "b")]["n"] == 200
    assert math.isclose(got[("a", "b")]["pearson"], np.corrcoef(arr[:, 0], arr[:, 1])[0, 1], rel_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert correlation_matrix(const).collect()[0]["pearson"] is None


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (NAN,)], "v double")
    for r in approx_quantiles(df, ["v"]).collect():
        rank = values.index(r["value"]) + 1
        assert abs(rank - math.ceil(r["probability"] * 1000)) <= 10


def test_latest_per_key(spark):
    df = spark.createDataFrame([("u", 1, "2023-01-01"), ("u", 2, None), ("u", 3, "2023-01-01"), ("v", 4, None)],
                               "url string, id long, t string")
    got = {r["url"]: r["id"] for r in latest_per_key(df, ["url"], [F.col("t"), F.col("id")]).collect()}
    assert got == {"u": 3, "v": 4}


def test_previous_rows_stay_within_their_key(spark):
    df = with_constants(spark.createDataFrame([("a", 2, "y"), ("a", 1, None), ("b", 3, "z"), ("a", 5, "x")], "k string, t int, v string"), {"c": 7})
    got = previous_in_sequence(df, ["k"], [F.col("t")], ["v", "t"]).select("k", "t", "prev_v", "prev_t", "c").collect()
    assert {tuple(r) for r in got} == {("a", 1, None, None, 7), ("a", 2, None, 1, 7), ("a", 5, "y", 2, 7), ("b", 3, None, None, 7)}


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2023, 9, 1)
    rows = [(rng.choice("abc"), base + timedelta(seconds=rng.randrange(0, 20 * 86400)), f"u{rng.randrange(30)}")
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t timestamp, u string")
    got = sorted((r["k"], r["session_start"], r["session_end"], r["n_rows"], r["n_distinct"])
                 for r in sessions(df, "k", "t", 86400, "u").collect())
    want = []
    for k in "abc":
        ts = sorted((t, u) for kk, t, u in rows if kk == k)
        cur = [ts[0]]
        for prev, nxt in zip(ts, ts[1:]):
            if (nxt[0] - prev[0]).total_seconds() > 86400:
                want.append((k, cur[0][0], cur[-1][0], len(cur), len({u for _, u in cur})))
                cur = []
            cur.append(nxt)
        want.append((k, cur[0][0], cur[-1][0], len(cur), len({u for _, u in cur})))
    assert got == sorted(want)


def test_running_max_before(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(1000) if rng.random() > 0.1 else None) for i in rng.sample(range(10000), 500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["m"] for r in running_max_before(df, "id", "v", "m", 7).collect()}
    ordered = sorted(rows)
    best = None
    for i, v in ordered:
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_stratified_sample_sizes_and_repeatability(spark):
    rows = [(i, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, s string")
    a = stratified_sample(df, "s", "id", 50, seed=9)
    counts = {r["s"]: r["count"] for r in a.groupBy("s").count().collect()}
    sizes = {"big": 2700, "small": 150, None: 150}
    assert counts == {k: min(50, n) for k, n in sizes.items()}
    b = stratified_sample(df, "s", "id", 50, seed=9)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(60)}", f"v{rng.randrange(40)}") for _ in range(80)]
    got = {r["node"]: r["component"] for r in
           bipartite_components(spark.createDataFrame(edges, "node string, via string"), "node", "via").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        by_via.setdefault(v, []).append(n)
    for ns in by_via.values():
        for n in ns[1:]:
            parent[find(n)] = find(ns[0])
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(n), set()).add(n)
    for members in groups.values():
        for n in members:
            assert got[n] == min(members)


def test_closeness_solves_the_walk(spark):
    rng = random.Random(7)
    edges = [(f"n{rng.randint(0, 60)}", f"v{rng.randint(0, 80)}") for _ in range(120)]
    edges += [(f"n{i}", "hot") for i in range(0, 40)] + edges[:20]
    chain = [(f"c{i + d}", f"w{i}") for i in range(30) for d in (0, 1)]
    apart = [("x1", "y1"), ("x2", "y1"), ("own", "only")]
    seeds = ["n1", "n2", "n2", "c0", "own", "without edges", None]
    got = closeness_to_seeds(spark.createDataFrame(edges + chain + apart + [(None, "hot"), ("n1", None)], "node string, via string"),
                             spark.createDataFrame([(s,) for s in seeds], "node string"), "node", "via").collect()
    want = walk_with_restart(set(edges + chain + apart), set(seeds) - {None})
    assert {r.node: r.hops for r in got} == {n: hops for n, (_, hops) in want.items()} and len(got) == len(want)
    assert want["c30"][1] == 30 and all(abs(r.score - want[r.node][0]) <= 1e-9 for r in got)


def test_closeness_without_seeds_or_edges(spark):
    edges, seeds = spark.createDataFrame([("a", "v")], "node string, via string"), spark.createDataFrame([("b",)], "node string")
    assert closeness_to_seeds(edges, seeds.limit(0), "node", "via").collect() == []
    alone = closeness_to_seeds(edges.limit(0), seeds, "node", "via").first()
    assert (alone.node, alone.hops) == ("b", 0) and abs(alone.score - 0.15) < 1e-9


def test_union_and_suffixed_join(spark):
    a = spark.createDataFrame([(1, "x")], "k long, s string")
    b = spark.createDataFrame([("2", 3.0)], "k string, f double")
    u = union_by_name(a, b)
    assert u.columns == ["k", "s", "f"] and u.count() == 2
    j = join_suffixed(a, spark.createDataFrame([(1, "y")], "k long, s string"), ["k"])
    assert j.columns == ["k", "s", "s_right"]


def test_decimal_text_parses_back_and_avoids_exponents(spark):
    from tradelens.functions.columns import decimal_text

    vals = [0.0006, 6e-10, -1.25e-5, 1e7, 12345678.9, 0.5, 895660.0, 0.0, 9.999e-4]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for x, text in df.select("x", decimal_text(F.col("x"))).collect():
        assert "E" not in text
        assert float(text) == x


def test_group_medians_match_numpy(spark):
    from tradelens.operators.profile import group_medians

    rng = random.Random(7)
    rows = [("hot", float(rng.randint(1, 50))) for _ in range(501)]
    rows += [("even", float(v)) for v in (4, 1, 3, 2)]
    rows += [("one", 9.5), ("with_null", None), ("with_null", 2.0), ("with_null", 3.0)]
    rows += [(None, 1.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = (float(np.median(vals)), len(vals))
    # One bucket, the default, and more buckets than the hot group has distinct values.
    for buckets in (1, None, 64):
        got = {r["g"]: (r["median"], r["n"])
               for r in group_medians(df, "g", "v", "median", "n", buckets=buckets).collect()}
        assert got == want, buckets


@pytest.fixture()
def far_away(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_crawl_times_are_utc_in_any_session(spark, far_away):
    rows = spark.createDataFrame([("2023-11-05 01:30:00",), ("2023-09-03 23:59:59",), ("soon",), (None,)], "t string")
    time = utc_time(F.col("t"))
    got = rows.select(F.unix_seconds(time), utc_day(time).cast("string"), F.unix_seconds(utc_hour(time))).collect()
    assert [tuple(r) for r in got] == [(1699147800, "2023-11-05", 1699146000), (1693785599, "2023-09-03", 1693782000), (None,) * 3, (None,) * 3]
