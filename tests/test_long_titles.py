"""Ranking sellers by shared titles neither stores nor moves the titles themselves."""

from pathlib import Path

from tradelens.operators.graph import closeness_to_seeds
from tradelens.workspace import shared_folder


def stored_bytes(spark) -> int:
    shared_folder(spark)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(p.stat().st_size for p in Path(folder).rglob("*") if p.is_file())


def test_titles_are_not_stored_with_the_links(spark):
    edges = spark.sql("select * from values ('a', 1), ('b', 1), ('b', 2), ('c', 2), ('d', null) as t(s, n)").selectExpr("s", "concat(repeat('long title ', 200000), n) as t")
    before = stored_bytes(spark)
    near = closeness_to_seeds(edges, spark.createDataFrame([("a",)], "s string"), "s", "t")
    assert {r.s: r.hops for r in near.collect()} == {"a": 0, "b": 1, "c": 2}
    assert stored_bytes(spark) - before < 2_000_000
