"""The join-based tagger agrees with a regular-expression scan of every title."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tradelens.operators.tagging import extract_first_term, find_term_mentions, first_mentions
from tradelens.plans import stages


def regex_first(terms, text, longest=False):
    """Leftmost whole-word, case-insensitive literal match; ties by code point (or length)."""
    if text is None or not terms:
        return None
    ordered = sorted(terms, key=lambda t: (-len(t), t)) if longest else sorted(terms)
    pattern = re.compile(r"\b(?:" + "|".join(re.escape(t) for t in ordered) + r")\b", re.IGNORECASE)
    m = pattern.search(text)
    return m.group(0) if m else None


def regex_all(terms, text):
    """Every (start, term, matched) with a boundary on both sides, overlaps included."""
    out = set()
    for t in terms:
        p = re.compile(r"\b" + re.escape(t) + r"\b", re.IGNORECASE)
        pos = 0
        while True:
            m = p.search(text, pos)
            if not m:
                break
            out.add((m.start() + 1, t, m.group(0)))
            pos = m.start() + 1
    return out


# Made-up dictionary and titles exercising punctuation, case, nesting and Unicode.
TERMS = ["fox", "red fox", "Red Fox", "red", "mt. fensindra fox", "astdra's toad", "(big) cat",
         "caméléon", "ours brun", "fox-", "tiger", "tig", "a.b", "zebra 2", "snake "]
TITLES = [
    "Red fox skull", "RED FOX!", "a red-fox pelt", "foxes and fox", "Mt. Fensindra Fox shells",
    "astdra's toad oil", "the (big) cat toy", "(big) cat at start", "caméléon tacheté", "CAMÉLÉON",
    "ours brun tapis", "fox-cub", "fox--cub", "tiger tig tiger", "axb a.b", "zebra 2 horn", "snake skin",
    "snake", "", "None", "red\tfox", "firefox red", "_fox fox_ fox", "🦊 fox 🦊", "日本 fox 日本",
    "x" * 3000 + " red fox " + "y" * 3000,
]


@pytest.fixture(scope="module")
def small(spark):
    d = spark.createDataFrame([(t,) for t in TERMS], "term string")
    rows = [(i, t) for i, t in enumerate(TITLES)] + [(len(TITLES), None), (len(TITLES) + 1, "Red fox skull")]
    texts = spark.createDataFrame(rows, "id long, title string")
    return d, texts


def test_first_term_matches_regex_on_made_up_titles(spark, small):
    d, texts = small
    got = {r["id"]: r["tag"] for r in extract_first_term(texts, "title", d, "tag").collect()}
    for i, title in [(r["id"], r["title"]) for r in texts.collect()]:
        assert got[i] == regex_first(TERMS, title), title


def test_longest_tie_matches_regex(spark, small):
    d, texts = small
    first = {r["title"]: r["f"] for r in first_mentions(texts, "title", d, "f", tie="longest").collect()}
    for title in TITLES:
        assert first.get(title) == regex_first(TERMS, title, longest=True), title


def test_all_mentions_match_regex(spark, small):
    d, texts = small
    got = {}
    for r in find_term_mentions(texts, "title", d).collect():
        got.setdefault(r["text"], set()).add((r["start"], r["term"], r["matched"]))
    for title in set(TITLES):
        assert got.get(title, set()) == regex_all(TERMS, title), title


def test_empty_dictionary_tags_nothing(spark, small):
    _, texts = small
    empty = spark.createDataFrame([], "term string")
    tagged = extract_first_term(texts, "title", empty, "tag")
    assert tagged.count() == texts.count()
    assert tagged.where("tag IS NOT NULL").count() == 0


def test_tagged_adverts_match_regex_on_every_clean_title(spark, sf001):
    terms = [r["term"] for r in stages.term_dictionary(spark, sf001).collect()]
    tagged = stages.tag_listings(spark, sf001)
    cleaned = stages.clean_listings(spark, sf001)
    assert tagged.count() == cleaned.count()
    for r in tagged.select("title", "gbif_common_name").distinct().collect():
        assert r["gbif_common_name"] == regex_first(terms, r["title"]), r["title"]


def cooccurrence_brute_force(mentions, cleaned):
    """Pairs of species per title, counted over every cleaned advert by plain Python."""
    sets = {}
    for title, matched in mentions:
        sets.setdefault(title, set()).add(matched.lower())
    out = {}
    for title, seller in cleaned:
        s = sorted(sets.get(title, ()))
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                rec = out.setdefault((a, b), [0, set(), set()])
                rec[0] += 1
                rec[1].add(title)
                if seller is not None:
                    rec[2].add(seller)
    return sorted((a, b, n, len(t), len(s)) for (a, b), (n, t, s) in out.items())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_species_cooccurrence_matches_brute_force(spark, which, request):
    from tradelens.plans import species

    data_dir = request.getfixturevalue(which)
    mentions = [(r.title, r.matched) for r in
                species.title_species_mentions(spark, data_dir).select("title", "matched").collect()]
    cleaned = [(r.title, r.seller) for r in
               stages.clean_listings(spark, data_dir).where("title IS NOT NULL").select("title", "seller").collect()]
    want = cooccurrence_brute_force(mentions, cleaned)
    got = sorted(tuple(r) for r in species.species_cooccurrence(spark, data_dir).collect())
    assert got == want


def test_work_grows_in_proportion_to_title_length(spark):
    """Made-up titles full of names: twice the text takes about twice the time, and positions stay right."""
    dictionary = spark.createDataFrame([("red fox",), ("fox",), ("tiger",)], "term string")
    times = []
    for n in (4_000, 4_000, 16_000):
        titles = spark.createDataFrame([("a red fox, " * n + "tiger",)], "title string")
        began = time.monotonic()
        got = find_term_mentions(titles, "title", dictionary).groupBy("term").agg(F.count("*").alias("n"), F.max("start").alias("last")).collect()
        times.append(time.monotonic() - began)
        assert {r.term: (r.n, r.last) for r in got} == {"red fox": (n, 11 * n - 8), "fox": (n, 11 * n - 4), "tiger": (1, 11 * n + 1)}
    assert times[2] < 8 * times[1] + 2
