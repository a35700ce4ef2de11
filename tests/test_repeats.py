"""Rows without a copy are told apart by hashes and stay where they are."""

from tradelens.operators.clean import dedup_rows
from tradelens.operators.repeats import part_repeated

ROWS = [(i, f"title {i}", float(i)) for i in range(200)]
COPIED = [(1000, None, float("nan")), (1001, "", 0.0), (1002, "x", None)]


def test_rows_with_copies_are_all_among_the_others(spark):
    df = spark.createDataFrame(ROWS + COPIED + COPIED + [(1001, "", -0.0)], "id long, title string, price double")
    single, others = part_repeated(df)
    assert {r.id for r in single.collect()} <= {r[0] for r in ROWS}
    assert single.count() + others.count() == df.count()
    assert sorted(r.id for r in others.collect() if r.id >= 1000) == [1000, 1000, 1001, 1001, 1001, 1002, 1002]
    by_title = df.select("price", "title", "id").limit(200)
    assert part_repeated(by_title.unionByName(by_title), ["title"])[0].count() == 0


def test_dropping_copies_leaves_other_rows_in_their_order(spark):
    df = spark.createDataFrame(ROWS + COPIED + COPIED, "id long, title string, price double").coalesce(1)
    kept = [r.id for r in dedup_rows(df).collect()]
    assert kept[:200] == list(range(200))
    assert sorted(kept) == [*range(200), 1000, 1001, 1002]
