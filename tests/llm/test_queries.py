"""What the corpus jobs return for whole tables, digests and orders included, on made-up rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents, sentence
from tests.llm.test_corpus import luhn, slow_fingerprint, words
from tradelens.llm import decontaminate, language, packing, personal_data, secrets, simhash, token_counts, warc

# Made-up fragments that resemble personal data and credentials.
BITS = ["x@y.com", "10.0.0.7", "4111 1111 1111 1111", "+1 743 555 3824", "token: abcdefgh12", "AKIAABCDEFGH1234", "0f" * 20, "é", "😀", ",", "\n", "a"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    found = {r[0]: r[1] for r in documents() if r[0] is not None}
    found |= {1000 + i: " ".join(rng.choices(BITS, k=rng.randrange(1, 12))) for i in range(150)}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    langs = {r[0]: r[2] for r in documents()}
    rows = [(i, t, langs.get(i), "web", len(t or ""), None, None, None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(out + "/documents.parquet")
    long = " ".join(words(texts[7])[:12])
    items = [(2, long), (10, long), (1, "no such words"), (9, " ".join(words(texts[11])[:11]))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(out + "/benchmark.parquet")
    pages = [(1, "u", "<p>é</p>"), (2, "u", "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "own")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(out + "/pages.parquet")
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_contaminated_documents(spark, folder, texts):
    items = {i: words(t) for i, t in spark.read.parquet(folder + "/benchmark.parquet").collect()}
    for r in decontaminate.benchmark_contamination(spark, folder).collect():
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for item, terms in items.items():
            n = min(10, len(terms))
            for window in {tuple(terms[i:i + n]) for i in range(len(terms) - n + 1)}:
                for i in range(len(w) - n + 1):
                    if tuple(w[i:i + n]) == window:
                        hit |= set(range(i, i + n))
                        found.add(str(item))
        assert tuple(r[1:6]) == (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def test_languages_of_all_documents(spark, folder, texts):
    got = language.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id] or ""))) and r.lang_pred in ("en", "de", "und")


def test_archived_pages(spark, folder):
    got = {r.page_id: tuple(r[1:5]) for r in warc.archived_pages(spark, folder).collect()}

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    assert got == {1: (9, digest("<p>é</p>"), "revisit", 2), 2: (9, digest("<p>é</p>"), "response", None), 3: (0, digest(""), "revisit", 4),
                   4: (0, digest(""), "response", None), 5: (3, digest("own"), "response", None)}


def test_fingerprints_and_groups(spark, folder, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_simhash_groups(spark, folder).collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in texts}


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def check_spans(rows, texts, rules, counts):
    order = {k: i for i, k in enumerate(rules)}
    for r in rows:
        text = texts[r.doc_id] or ""
        base = [(m.start(), order[k], m.end(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]
        assert [r[f"n_{k}"] for k in counts] == [sum(b[3] == k for b in base) for k in counts]
        assert r.base_sha256 == sha(listed(base))
        spans = r.spans.split(",") if r.spans else []
        assert set(listed(base).split(",")) - {""} <= set(spans) and spans == sorted(spans, key=lambda s: int(s.split(":")[1]))


def test_personal_data_of_all_documents(spark, folder, texts):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    got = personal_data.document_personal_data(spark, folder).collect()
    assert len(got) == len(texts) and sum(r.n_card for r in got) > 20
    check_spans(got, texts, rules, rules)


def test_secrets_of_all_documents(spark, folder, texts):
    rules = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    got = secrets.document_secrets(spark, folder).collect()
    assert len(got) == len(texts) and sum(r.n_hex for r in got) > 20
    check_spans(got, texts, rules, rules)


def test_spellings_beyond_the_strict_rules_are_found(spark):
    """Made-up contact details in common variants, and numbers that are none."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        name, number = sentence(rng, "en", 1), f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        rows.append((4 * i, f"please write to {name}@mail{i}.com or call +1 743 555 {rng.randrange(1000, 9999)}"))
        rows.append((4 * i + 1, f"contact mail: {name} [at] mail{i} [dot] com"))
        rows.append((4 * i + 2, f"my phone: {number} after six"))
        rows.append((4 * i + 3, f"see {name} at page {i} of the book"))
    found = {r.doc_id: len(r.spans) for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    share = [sum(found[4 * i + k] > 0 for i in range(300)) / 300 for k in range(4)]
    assert share[0] == 1 and share[1] >= 0.9 and share[2] >= 0.9 and share[3] == 0


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for start, length, crc, total in sorted(pieces[i]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[start:start + length])
            assert (start, total, crc) == (at, len(ids), zlib.crc32(part))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    for _ in range(2):  # from an empty cache, then from a full one
        for r in token_counts.document_token_counts(spark, folder).collect():
            n = len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
            assert tuple(r[1:4]) == (len((texts[r.doc_id] or "").encode()), n, n > 1024)
