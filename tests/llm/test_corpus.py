"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents, sentence
from tradelens.llm import (decontaminate, language, line_dedup, neighbours, packing, personal_data, secrets, simhash,
                           token_counts, warc)
from tradelens.llm.automaton import Automaton

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlaps_match_brute_force(spark, docs, no_docs, rows):
    long = words(rows[87][1])
    items = [(1, " ".join(long[100:130]).upper()), (2, " ".join(long[120:160])), (3, " ".join(words(rows[7][1])[:4])), (4, None), (5, " ! "),
             (None, rows[9][1]), (2, " ".join(words(rows[11][1])[:10])), (6, "no such words anywhere in these rows at all I hope")]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n and item is not None else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    expected = []
    for row in rows:
        w, hit, found = words(row[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        expected.append((row[0], len(w), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.benchmark_overlaps(docs, table).drop("key").collect()
    assert ordered(got) == ordered(expected)
    assert sum(e[2] > 0 for e in expected) >= 3
    clean = decontaminate.remove_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(e[2] == 0 for e in expected)
    assert decontaminate.benchmark_overlaps(no_docs, table).count() == 0
    assert decontaminate.benchmark_overlaps(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_languages_are_recognised_in_held_out_texts(spark, no_docs, docs, rows):
    rng = random.Random(9)
    made = spark.createDataFrame([(i, sentence(rng, lang, 30), lang) for i in range(200) for lang in ("en", "de")],
                                 "doc_id bigint, text string, lang string")
    model = language.train(made.where("doc_id % 5 > 0"))
    held = language.identify(made.where("doc_id % 5 = 0"), model)
    assert held.where("lang = lang_pred and score between 0.5 and 1").count() >= 0.98 * held.count()
    scored = language.identify(docs, model)
    assert scored.count() == len(rows)
    assert {tuple(r) for r in scored.where("text is null or text in ('', '12 345 !!')").select("lang_pred", "score").collect()} == {("und", 0.0)}
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 0 and kept.count() == scored.where("lang_pred != 'und'").count()
    assert language.keep_identified(no_docs).count() == 0
    assert language.Scorer(model).word("zzz").shape == (2,)
    signs = spark.createDataFrame([(1, "½ ② ³", "en"), (2, "½ the ② ³", "en")], "doc_id bigint, text string, lang string")
    assert [r.lang_pred for r in language.identify(signs, model).orderBy("doc_id").collect()] == ["und", "en"]
    assert [r.doc_id for r in language.keep_identified(signs.withColumn("lang", F.lit(None).cast("string"))).collect()] == [2]
    unlabelled = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.columns == docs.columns
    assert ordered(unlabelled.select("doc_id", "text").collect()) == ordered(r[:2] for r in rows if any(map(str.isalpha, r[1] or "")))


def test_shared_lines_are_cut_from_the_later_document(spark, docs, no_docs, rows):
    a, b = "one two three four five six", "seven eight nine ten eleven"
    made = spark.createDataFrame([(1, f"{a}\n{b}\nalpha\n{a}"), (2, f"new start of this text\n{a}\n{b}\n\nalpha"), (3, f"{b}\n{a}"), (4, "alpha\nbeta"),
                                  (5, f"{a}\nown\n{a}\n{a}"), (None, a), (None, None), (4, "alpha\nbeta")], "doc_id bigint, text string")
    got = {(r.doc_id, r.text): (r.n_lines, r.n_removed) for r in line_dedup.remove_shared_lines(made).collect()}
    assert got == {(1, f"{a}\n{b}\nalpha\n{a}"): (4, 0), (2, "new start of this text\n"): (4, 3), (4, "alpha\nbeta"): (2, 0),
                   (3, ""): (2, 2), (5, f"own\n{a}"): (4, 2), (None, ""): (1, 1), (None, None): (0, 0)}
    kept = line_dedup.keep_own_lines(docs)
    assert kept.columns == docs.columns and kept.where("text is null").count() == sum(r[1] is None for r in rows)
    assert line_dedup.keep_own_lines(no_docs).count() == 0
    rng = random.Random(1)
    for _ in range(50):  # the alignment is a longest rising subsequence
        pairs = list(enumerate(rng.sample(range(12), 12)))
        best = [1] * 12
        for i in range(12):
            best[i] += max([best[j] for j in range(i) if pairs[j][1] < pairs[i][1]], default=0)
        found = [pairs[i][1] for i in line_dedup.aligned(pairs)]
        assert found == sorted(found) and len(found) == max(best)


def test_a_copy_is_cut_whole_when_others_have_its_lines_in_another_order(spark):
    lines = [f"line {i} of the common passage" for i in range(9)]
    copied = "\n".join([*lines, "ten words", "and three more", "own to both"])
    made = spark.createDataFrame([(1, "\n".join([lines[5], "between", lines[2], "own to both", "and three more"])), (2, copied), (3, "new\n" + copied)],
                                 "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_shared_lines(made).collect()}
    assert got[3] == ("new", 12)


def test_passages_are_cut_in_any_order(spark):
    parts = ["\n".join(f"{name} {i}" for i in range(30)) for name in ("first", "second", "third")]
    made = spark.createDataFrame([(1, "\n".join(parts)), (2, "\n".join(["own", *parts[::-1]]))], "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_shared_lines(made).collect()}
    assert got[2] == ("own", 90)


@pytest.mark.parametrize("most_frequent", [1, 10_000])
def test_no_passage_of_an_earlier_document_is_left(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(line_dedup, "MOST_FREQUENT", most_frequent)
    rng = random.Random(12)
    lines = [" ".join(f"w{i}x{k}" for k in range(rng.choice([1, 1, 2, 3, 6]))) for i in range(12)]
    texts = [rng.sample(lines, rng.randrange(1, 12)) for _ in range(150)]
    made = spark.createDataFrame([(i, "\n\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(made.repartition(5)).collect()}
    earlier = set()
    for i, text in enumerate(texts):
        passages = [tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len(" ".join(text[a:b]).split()) >= 5]
        left = [line for line in got[i].text.split("\n") if line]
        gone = set(text) - set(left)
        assert gone >= {line for p in passages if p in earlier for line in p} and gone <= {line for t in texts[:i] for line in t}
        assert (got[i].n_lines, got[i].n_removed) == (len(text), len(gone)) and left == [line for line in text if line not in gone]
        earlier.update(passages)


def test_pages_survive_an_archive(spark, scratch):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"),
             (5, "u", "again"), (None, "n", "alone"), (None, "n", "<p>é</p>"), (7, "v", "x" * 300_000)]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id bigint, url string, html string, digest string")
    warc.write_archives(table, scratch + "/archive", file_bytes=40_000)
    assert len([f for f in os.listdir(scratch + "/archive") if f.endswith(".gz")]) > 1
    records = warc.read_archives(spark, scratch + "/archive")
    captures = warc.assemble_captures(records).collect()
    assert records.count() == 3 * len(pages) and len(captures) == len(pages)
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    for c in captures:
        assert c.request.record_type == "request" and len(c.metadata) == 1
        assert (c.response.record_type == "revisit") == (c.response.payload is None)
    expected = []
    for page, _, html in pages:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        first = largest[html or ""]
        revisit = first >= 0 and first != page
        expected.append((page, digest, first if revisit else None, None if revisit else (html or "").encode()))
    got = [(c.response.page_id, c.response.payload_digest, c.response.refers_to,
            None if c.response.payload is None else bytes(c.response.payload)) for c in captures]
    assert ordered(got) == ordered(expected)
    warc.write_archives(table.limit(0), scratch + "/none")
    assert warc.assemble_captures(warc.read_archives(spark, scratch + "/none")).count() == 0


def slow_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 4]).encode(), 42) for i in range(max(1, len(parts) - 3))] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs, no_docs, rows):
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(docs).select("doc_id", "print", "component").collect()
    assert ordered((r[0], r[1] % (1 << 64), r[2]) for r in got) == ordered((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_filters_keep_the_columns_of_documents(spark, rows):
    names = ("score", "lang_pred", "n_lines", "n_removed", "kept", "shared", "shared_key", "dirty_key", "row", "own1")
    made = spark.createDataFrame([(*r[:3], *[f"{r[0]} {name}" for name in names]) for r in rows if r[0] is not None],
                                 "doc_id bigint, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    items = spark.createDataFrame([(1, rows[7][1])], "item_id bigint, text string")
    for kept in (language.keep_identified(made), line_dedup.keep_own_lines(made), simhash.keep_one_of_each(made),
                 decontaminate.remove_contaminated(made, items)):
        found = kept.collect()
        assert kept.columns == made.columns and len(found) > 50
        assert all(r[3:] == tuple(f"{r.doc_id} {name}" for name in names) for r in found)


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(6)
    texts = [sentence(rng, "en", 40) for _ in range(6)]
    ids = [None, None, None, 1, 1, 2]
    made = spark.createDataFrame([*zip(ids, texts), (None, texts[0]), (3, texts[3]), (None, texts[5])], "doc_id bigint, text string")
    assert ordered(simhash.keep_one_of_each(made).collect()) == ordered(zip(ids, texts))


@pytest.mark.parametrize("chunk", [20_000, 40])
def test_close_fingerprints_are_connected(spark, chunk):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = centres[rng.integers(0, 6, 500)]  # six crowded neighbourhoods
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64))
    values = np.unique(np.concatenate([centres, near]))

    def groups(pairs):
        root = {int(v): int(v) for v in values}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
        return root

    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 4, 1))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print bigint")
    links = [(r[0] % (1 << 64), r[1] % (1 << 64)) for r in simhash.fingerprint_links(table, chunk=chunk).collect()]
    assert groups(links) == groups(zip(values[i].tolist(), values[j].tolist()))


def luhn(digits):
    return sum(x - 9 * (x > 9) for x in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))) % 10 == 0


def test_personal_data_keeps_every_strict_match(spark, no_docs):
    # Made-up fragments that resemble personal data.
    bits = ["a", "@", "b.c", "x@y.com", ".", "1", "192.168.1.", "7", "+1 (743) 555-3824", " ", "-", "4111 1111 1111 1111", "é", "😀", "_", "+", "345",
            "255.", "999.1.1.1", "\n", "000", "%"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(bits, k=rng.randrange(16))) for _ in range(1500)] + ["9" * 50_000, "a" * 50_000 + "@", "1 " * 40_000, None]
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)}
    expected = [(i, sorted((k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, t or "")
                           if ok(m[0], re.sub("[^0-9]", "", m[0])))) for i, t in enumerate(texts)]
    found = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    got = [(r.doc_id, sorted((s.kind, s.start, s.end) for s in r.spans if s.base)) for r in found.collect()]
    assert sorted(got) == expected
    assert personal_data.personal_spans(no_docs).count() == 0


def test_texts_full_of_matches_take_seconds(spark):
    # Made-up addresses and a made-up credential.
    many = spark.createDataFrame([(1, "a@b.com 10.0.0.1, " * 100_000)], "doc_id bigint, text string")
    began = time.monotonic()
    found = personal_data.personal_spans(many).selectExpr("size(filter(spans, s -> s.base)) AS n", "spans[0].start AS first", "spans[199999] AS last").first()
    assert found.n == 200_000 and found.first == 0 and (found.last.start, found.last.end) == (1_799_990, 1_799_998)
    value = "token=secret: " + "x" * 1_000_000
    assert [(s["start"], s["end"]) for s in secrets.find_secrets([value, "é" + value + "\ntoken=abcdefgh"])[1]] == [(1_000_016, 1_000_030)]
    assert secrets.find_secrets(["token=" + "y" * 1_000_000])[0] == [{"kind": "assign", "start": 0, "end": 1_000_006}]
    assert time.monotonic() - began < 60


def test_unreliable_labelers_lose_weight():
    rng = random.Random(2)
    counts = defaultdict(int)
    for _ in range(4000):
        truth = rng.choice((1, -1))
        counts[tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.85, 0.5))] += 1
    patterns = [("email", votes, n) for votes, n in counts.items()]
    weights = personal_data.train_classifier(patterns, personal_data.estimate(patterns), rounds=2000)[len(personal_data.KINDS):]
    assert weights[0] > weights[3] and weights[1] > weights[3] and abs(weights[3]) < 0.3


def test_packing_covers_every_token_once(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    pieces = packing.pack_documents(docs, WORD_TOKENIZER, limit=256, window_tokens=20_000).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    unique = [r for r in rows if sum(q[0] == r[0] for q in rows) == 1]
    for row in unique:
        assert sum((ids for _, ids in sorted(texts[row[0]])), []) == tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
    assert packing.pack_documents(no_docs, WORD_TOKENIZER).count() == 0


def test_token_counts_match_the_tokenizer_and_are_kept(docs, no_docs, rows, scratch, monkeypatch):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    expected = ordered((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    cache = scratch + "/cache"
    assert ordered(token_counts.count_tokens(docs, BYTE_TOKENIZER, cache).collect()) == expected
    stored = docs.sparkSession.read.parquet(cache + "/*")
    assert stored.count() == len({r[1] or "" for r in rows})
    assert ordered(token_counts.count_tokens(docs, BYTE_TOKENIZER, cache).collect()) == expected
    assert docs.sparkSession.read.parquet(cache + "/*").count() == stored.count()
    assert token_counts.count_tokens(no_docs, BYTE_TOKENIZER, cache).count() == 0


def test_neighbours_reach_the_required_recall(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, v.tolist(), 1) for i, v in enumerate(rng.standard_normal((1500, 16)))]
    same = vectors[10][1]
    vectors += [(2000 + i, same, 1) for i in range(30)] + [(3000, None, 1), (3010, [0.0] * 16, 1), (3020, [None] * 16, 1), (3030, [float("nan")] * 16, 1),
                                                            (3040, [1.0], 1), (None, same, 1), vectors[20]]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, rank int")
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, chunk=100).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    good = {i: np.array(v) for i, v, _ in vectors if i is not None and i < 3000}
    ids = np.array(sorted(good))
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    hits = 0
    queries = ids[ids % 10 == 0]
    assert set(found) == set(queries.tolist())
    for q in queries:
        scores = units @ units[ids == q][0]
        best = [int(ids[i]) for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:5]
        hits += len(set(best) & {i for i, _ in found[q]})
        assert all(abs(s - scores[ids == i][0]) < 1e-12 for i, s in found[q])
    assert hits >= 0.9 * 5 * len(queries)
    assert [i for i, _ in found[2000]] == [10, 2001, 2002, 2003, 2004]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_clustered_vectors_are_searched_in_few_buckets():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((200, 32))
    vectors = centres[rng.integers(0, 200, 6000)] + 0.1 * rng.standard_normal((6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    width, probes = neighbours.choose_setting(vectors[:4000])
    hashing = neighbours.Tables(32, neighbours.TABLES, neighbours.HASHES, width)
    homes, visited = hashing.buckets(vectors, 1)[:, :, 0], hashing.buckets(vectors[:50], probes)
    seen = np.array([(homes[:, :, None] == v[None]).any(axis=(1, 2)) for v in visited])
    near = vectors[:50] @ vectors.T
    best = np.argsort(-near, axis=1)[:, :6]
    assert seen.mean() < 0.1 and np.take_along_axis(seen, best, axis=1).mean() >= 0.9
    assert neighbours.choose_setting(_random_units(4000, 64)) == neighbours.SETTINGS[-1]


def _random_units(n, size):
    rows = np.random.default_rng(3).standard_normal((n, size))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("size", [4, 6, 12])
def test_small_tables_give_all_neighbours(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") >= 0, chunk=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert {q: len(set(ids) - {q}) for q, ids in found.items()} == {q: min(5, size - 1) for q in range(size)}


def test_secrets_keep_every_basic_match(docs, no_docs, rows):
    # Made-up fragments that resemble credentials.
    bits = ["token", "Secret", "api_key", "=", ":", " ", '"', "abc", "deadbeef" * 4, "AKIA", "AKIAABCDEFGH1234", "é", "\n", "x" * 9,
            "0123456789abcdef", "PASSWD", "token=secret: abcdefghij", "😀", ","]
    rng = random.Random(2)
    texts = ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(4000)]
    rules = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    for text, spans in zip(texts, secrets.find_secrets(texts)):
        got = {(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in rules}
        assert got == {(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)}
    assert secrets.secret_spans(docs).count() == len(rows) and secrets.secret_spans(no_docs).count() == 0


def test_automaton_finds_longest_matches_of_all_rules():
    found = Automaton([("ab+c?", False), ("b{2,3}", True), ("x|xyz", False)]).matches([b"abbbc,BB xyz", b"", b"ab"])
    assert found == [[(0, 0, 5), (1, 1, 4), (1, 6, 8), (2, 9, 12)], [], [(0, 0, 2)]]
