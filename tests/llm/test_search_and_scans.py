"""License scans, whitening and lexical search against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, sentence
from tradelens.llm import lexical_search, licenses, whitening

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def save(spark, scratch, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_license_phrases_are_found_wherever_they_stand(spark, scratch):
    bits = ["under the", "MIT License", "mit", "license", "Apache License, Version 2.0", "apache", "version 2", "CC BY-NC", "cc", "by", "nc", "é", "\n",
            "K", ".", "under\tthe (MIT)  license!", "unlicense", "all rights reserved", "GNU GPL v3", "ſ"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(800)] + [None, "", "x" * 100_000, "under the mit license " * 20_000]
    made = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "doc_id bigint, text string, mentions string")
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = []
    for i, text in enumerate(texts):
        w = words(text)
        places = [(k, label) for phrase, label in phrases.items() for n in [len(phrase.split())] for k in range(len(w) - n + 1)
                  if w[k] == phrase.split()[0] and w[k:k + n] == phrase.split()]
        starts = [p[0] for p in places]
        expected.append((i, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))))
    got = licenses.document_licenses(spark, save(spark, scratch, documents=made)).orderBy("doc_id").collect()
    assert [tuple(r[:6]) for r in got] == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert licenses.license_mentions(made.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("Released under the MIT License.", {"mit"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc", "cc-by-nc-sa"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("See the Mozilla Public License v2.0. All rights reserved.", {"mpl-2", "all-rights-reserved"}),
    ("Creative Commons Attribution-ShareAlike", {"cc-by-sa"}),
    ("GNU Lesser General Public License version 2.1 or the Unlicense", {"lgpl-2.1", "unlicense"}),
    ("mit dem Apache um 2 Uhr, under the terms of the licence", set())])
def test_the_widest_wording_names_the_license(spark, text, labels):
    found = licenses.license_mentions(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert {m.label for m in found.mentions} == labels


def test_every_name_has_its_keyword():
    for rule in licenses.RULES:
        needed, last = rule.pattern, None
        while needed != last:  # without what is optional
            needed, last = re.sub(r"\(\?:[^()]*\)\?", "", needed), needed
        assert re.search(rf"(?<![a-z0-9]){rule.keyword}", needed), rule


def whitening_by_hand(x, k):
    centred = x - x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return centred @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1][:k] / values.sum()


def test_embeddings_are_whitened(spark, scratch):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((900, 40)) * np.linspace(3, 0.5, 40)).astype(np.float32)
    odd = [(5000, None, 1), (5001, [float("nan")] * 40, 1), (5002, [1.0, None], 1), (5003, [], 1), (5004, [float("inf")] * 40, 1), (5005, [1.0], 1)]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(good)] + odd + [(0, good[0].tolist(), 1)],
                                  "vec_id bigint, embedding array<float>, component int").repartition(4)
    x = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(np.int64) + 1_000_000
    white, explained = whitening_by_hand(x, 32)
    got = whitening.whitened_embeddings(spark, save(spark, scratch, embeddings=table)).toPandas()
    assert len(got) == 901 * 32 and set(got.n) == {901} and set(got.component) == set(range(1, 33)) and got.identity_error.max() < 1e-10
    apart = ((901 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for c in range(32):
        part = got[got.component == c + 1].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        values = part.whitened.to_numpy()
        assert part.deviation.tolist() == apart[:900].tolist()
        assert np.abs(values * np.sign(values[0] * white[0, c]) - white[:900, c]).max() < 1e-8
        assert abs(part.explained.iloc[0] / explained[c] - 1) < 1e-10


@pytest.mark.parametrize("rank, n", [(3, 200), (0, 5), (0, 1), (0, 0), (2, 3)])
def test_only_directions_with_variance_are_components(spark, rank, n):
    rng = np.random.default_rng(1)
    x = (rng.integers(-9, 9, (n, rank)) @ rng.integers(-5, 5, (rank, 12)) + 7).tolist() if rank else [[7] * 12] * n
    model = whitening.fit(spark.createDataFrame(list(enumerate(x)), "vec_id bigint, x array<bigint>"))
    assert len(model.components) == rank and whitening.transform(model).count() == n * rank
    if rank:
        assert whitening.identity_error(model) < 1e-9 and abs(model.explained.sum() - 1) < 1e-9


def test_equal_variances_are_all_found(spark):
    x = [[int(s * 100 * (i == j)) for j in range(6)] for i in range(6) for s in (1, -1)]
    model = whitening.fit(spark.createDataFrame(list(enumerate(x)), "vec_id bigint, x array<bigint>"), components=4)
    assert np.allclose(model.explained, 1 / 6) and whitening.identity_error(model) < 1e-10


def ranking_by_hand(rows, items, best):
    counts = [(r[0], Counter(words(r[1]))) for r in rows]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        terms = {t for i, text in items if i == item for t in words(text)}
        scored = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:best], 1)]
    return out


@pytest.mark.parametrize("best, block_terms, bucket", [(50, 1_000_000, 2048), (5, 60, 7)])
def test_search_ranks_as_brute_force(spark, docs, rows, monkeypatch, best, block_terms, bucket):
    rng = random.Random(8)
    monkeypatch.setattr(lexical_search, "ROUND_BITS", (3, 1, 0))
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    items = [(i, sentence(rng, rng.choice(["en", "de"]), 20) + " " + " ".join(words(rows[i * 3][1])[:9]).upper()) for i in range(12)]
    items += [(20, None), (21, "?!"), (None, "the"), (3, "the ing"), (22, "nowhere_to_be_found_zzz"), (23, rows[7][1])]
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, score int")
    got = lexical_search.search(docs, table, best, block_terms=block_terms)
    assert sorted(map(tuple, got.collect())) == sorted(ranking_by_hand(rows, items, best), key=lambda r: r[:2])
    assert lexical_search.search(docs.limit(0), table).count() == 0 and lexical_search.search(docs, table.limit(0)).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(sentence(random.Random(1), "de", 400).split()).encode()
    whole = lexical_search.term_counts(text)
    monkeypatch.setattr(lexical_search, "PART_BYTES", 10)
    assert lexical_search.term_counts(text) == whole == Counter(t.encode() for t in words(text.decode()))
