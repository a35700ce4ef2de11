"""A title that names species is stored once, with all of them."""

import hashlib
import re

from pyspark.sql import functions as F

from tradelens.operators.tagging import attach_first_term, find_term_mentions, first_of_mentions, mentions_by_text, text_digest


def test_a_title_is_stored_once_with_all_its_names(spark):
    titles = spark.createDataFrame([("a red fox, a Fox and a tiger",), ("a red fox, a Fox and a tiger",), ("a chair",), (None,)], "title string")
    terms = spark.createDataFrame([("fox",), ("red fox",), ("red",), ("tiger",)], "term string")
    found = mentions_by_text(titles, "title", terms)
    assert [[tuple(m) for m in r.mentions] for r in found.collect()] == [
        [(3, "red", "red"), (3, "red fox", "red fox"), (7, "fox", "fox"), (14, "fox", "Fox"), (24, "tiger", "tiger")]]
    assert find_term_mentions(titles, "title", terms).count() == 5
    assert [first_of_mentions(found, "text", "t", tie).first().t for tie in ("dictionary", "longest")] == ["red", "red fox"]


def test_names_are_gathered_in_the_task_that_has_the_title(spark):
    titles = spark.range(1).selectExpr("concat('a red fox ', id) as title")
    found = mentions_by_text(titles, "title", spark.sql("select explode(array('fox', 'red fox')) as term"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan
    assert not re.search(r"hashpartitioning\(key#\d+, \d+\), ENSURE_REQUIREMENTS", plan)
    assert [m.matched for m in found.first().mentions] == ["red fox", "fox"]


def test_rows_and_names_meet_by_a_short_digest(spark):
    titles = spark.createDataFrame([("a red fox",), ("a red fox",), ("a chair",), (None,)], "title string")
    assert bytes(titles.select(text_digest(F.col("title"))).first()[0]) == hashlib.md5(b"a red fox").digest()
    first = spark.createDataFrame([("a red fox", "fox")], "title string, name string")
    tagged = attach_first_term(titles, "title", first, "name", "tag")
    assert "unhex(md5(" in tagged._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, (r.tag for r in tagged.collect()))) == ["None", "None", "fox", "fox"]
