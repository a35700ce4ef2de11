"""Comparison helpers for tests."""

import math
from collections import defaultdict
from datetime import date, datetime

TABLES = ("listings", "taxonomy", "common_names", "taxon_uses", "taxa_names", "listing_prices", "exchange_rates")


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql):
    res = con.execute(sql)
    return sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)


def assert_same_rows(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert a == b, f"{label}: first difference\n got  {a}\n want {b}"


def walk_with_restart(edges, seeds, damping=0.85):
    """{node: (score, hops)} of closeness to seeds, by repeating the walk until nothing moves."""
    near = defaultdict(set)
    for node, via in edges:
        near["node", node].add(("via", via))
        near["via", via].add(("node", node))
    start = {("node", s): (1 - damping) / len(seeds) for s in seeds}
    hops, front = {s: 0 for s in start}, list(start)
    while front:
        reached = {b: hops[a] + 1 for a in front for b in near[a] if b not in hops}
        hops.update(reached)
        front = list(reached)
    score = dict(start)
    for _ in range(250):
        moved = defaultdict(float, start)
        for a, value in score.items():
            for b in near[a]:
                moved[b] += damping * value / len(near[a])
        score = moved
    return {name: (score[kind, name], h // 2) for (kind, name), h in hops.items() if kind == "node"}
