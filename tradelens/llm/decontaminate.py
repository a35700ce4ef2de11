"""Benchmark decontamination by winnowed fingerprints.

Texts are sequences of lower-cased words. A span of SPAN words shared by a document and a
benchmark item always contains a fingerprint common to both: of every SPAN - GRAM + 1
consecutive word GRAM-grams the one with the smallest hash is kept, by the same rule on both
sides. The fingerprints are joined, and each hit is extended word by word to the left and
right; runs of at least SPAN equal words are contamination. An item with fewer words than
SPAN is one window of all its words.

Document fingerprints are tested against a bitmap of fixed size before they leave the scan,
so only probable hits are shuffled, however large the corpus. The join then removes the
bitmap's false positives, and the word comparison removes hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import document_key, keep, read, renamed, row_numbers, slices

SPAN = 10
GRAM = 5
FILTER_BITS = 23

_HIT = "struct<hash:bigint,pos:int,span:int,before:array<string>,after:array<string>>"
_HIT_ARROW = pa.list_(pa.struct([("hash", pa.int64()), ("pos", pa.int32()), ("span", pa.int32()),
                                 ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))

# Word bytes after lower-casing A-Z: digits, a-z and everything outside ASCII; 0 separates.
_FOLD = np.zeros(256, np.uint8)
for _b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _FOLD[_b] = _b
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of several texts: byte bounds, a hash each, and where each text's words begin."""

    def __init__(self, texts: pa.Array):
        parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
        # A separator after each text keeps words from running into the next one.
        self.data = _FOLD[np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)]
        inside = np.concatenate([[False], self.data > 0])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(self.data * _powers(_BASE, len(self.data)), dtype=np.uint64)])
        self.hashes = _mix((sums[self.ends] - sums[self.starts])
                           * _powers(_UNBASE, len(self.data))[self.starts])
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(parts)), self.counts)

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def fingerprints(self, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the grams kept by winnowing windows of `span` words."""
        n, width = len(self.hashes), span - gram + 1
        if n < span:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        grams = np.zeros(n - gram + 1, np.uint64)
        for j in range(gram):
            grams = grams * _BASE + self.hashes[j:n - gram + 1 + j]
        grams = _mix(grams + np.uint64(span))
        m = n - span + 1
        least, at = grams[:m].copy(), np.zeros(m, np.int64)
        for j in range(1, width):  # of equal hashes the last one is kept, on both sides alike
            other = grams[j:m + j]
            lower = other <= least
            least[lower] = other[lower]
            at[lower] = j
        whole = self.text_of[:m] == self.text_of[span - 1:]
        kept = np.unique((np.arange(m) + at)[whole])
        return kept, grams[kept]

    def hit(self, i: int, h: np.uint64, span: int, gram: int) -> dict:
        """A fingerprint with the words around it that any window of `span` words can reach."""
        first, last = self.bounds[self.text_of[i]], self.bounds[self.text_of[i] + 1]
        return {"hash": int(h.view(np.int64)), "pos": int(i - first), "span": span,
                "before": [self.word(j) for j in range(i - 1, max(first, i - span + gram) - 1, -1)],
                "after": [self.word(j) for j in range(i, min(last, i + span))]}


def _item_fingerprints(span: int, gram: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            ids, hits = part.column("item").to_pylist(), []
            for length in range(1, span + 1):
                # Shorter items are one window of all their words.
                wanted = words.counts >= span if length == span else words.counts == length
                if wanted.any():
                    g = gram if length == span else length
                    at, h = words.fingerprints(length, g)
                    hits += [(ids[words.text_of[i]], words.hit(i, x, length, g))
                             for i, x in zip(at, h) if wanted[words.text_of[i]]]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in hits], pa.string()),
                                              pa.array([x[1] for x in hits], _HIT_ARROW.value_type)],
                                             ["item", "hit"])
    return scan


def _document_hits(span: int, gram: int, lengths: list[int], bitmap: np.ndarray) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = row_numbers()
        for part in slices(batches, "text"):
            words = Words(part.column("text"))
            hits: list[list] = [[] for _ in range(part.num_rows)]
            for length in lengths:
                g = gram if length == span else length
                at, h = words.fingerprints(length, g)
                slot = h >> np.uint64(64 - FILTER_BITS)
                seen = (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
                for i in np.flatnonzero(seen):
                    hits[words.text_of[at[i]]].append(words.hit(at[i], h[i], length, g))
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in hits], pa.int64()), part.column("id"),
                 part.column("key"), pa.array(words.counts, pa.int64()), pa.array(hits, _HIT_ARROW)],
                ["row", "id", "key", "n_words", "hits"])
    return scan


def _equal_from_start(a: Column, b: Column) -> Column:
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _covered(runs: Column) -> Column:
    """Number of positions covered by an array of (start, end) runs."""
    state = F.aggregate(
        F.array_sort(runs), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, r: F.struct(F.greatest(s["end"], r["start"], r["end"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(s["end"], r["start"]))).alias("n")))
    return state["n"]


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """(id, key, n_words, n_hit, items): the words of each document that repeat a benchmark item.

    One row per input row. `key` is the document_key of the row; `items` are the sorted ids,
    as strings, of the items with a window of `span` words in the document. A null or empty
    text has no words. Items without an id or without words match nothing; an item id given
    to several texts covers them all. Other columns of either table are ignored. With no
    items, every document is clean.
    """
    spark = docs.sparkSession
    item_hits = keep(items.select(F.col(item_id_col).cast("string").alias("item"),
                                  F.col(item_text_col).alias("text"))
                     .where("item is not null and text is not null")
                     .mapInArrow(_item_fingerprints(span, gram), f"item string, hit {_HIT}"), "items")
    # Both reads are bounded: at most `span` lengths and 2^FILTER_BITS / 64 words of the bitmap.
    lengths = [r[0] for r in item_hits.select("hit.span").distinct().collect()]
    slot = F.shiftrightunsigned("hit.hash", 64 - FILTER_BITS)
    bits = (item_hits.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).collect())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in bits:
        bitmap[r["word"]] = r["bits"]
    scanned = keep(docs.select(F.col(id_col).alias("id"), document_key(F.col(id_col), F.col(text_col)).alias("key"),
                               F.col(text_col).alias("text"))
                   .mapInArrow(_document_hits(span, gram, sorted(lengths), bitmap.view(np.uint64)),
                               f"row bigint, id {docs.schema[id_col].dataType.simpleString()}, key string, "
                               f"n_words bigint, hits array<{_HIT}>"), "hits")
    # Items with the same words around a fingerprint are compared once.
    places = (item_hits.groupBy("hit").agg(F.collect_set("item").alias("items"))
              .select(F.col("hit.hash").alias("hash"), F.col("hit.before").alias("ibefore"),
                      F.col("hit.after").alias("iafter"), "items"))
    left, right = _equal_from_start(F.col("before"), F.col("ibefore")), _equal_from_start(F.col("after"), F.col("iafter"))
    runs = (scanned.where(F.size("hits") > 0).select("row", F.inline("hits")).join(places, "hash")
            .select("row", "pos", "span", "items", left.alias("left"), right.alias("right"))
            .where(F.col("left") + F.col("right") >= F.col("span"))
            .groupBy("row").agg(
                F.collect_set(F.struct((F.col("pos") - F.col("left")).alias("start"),
                                       (F.col("pos") + F.col("right")).alias("end"))).alias("runs"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("row", _covered(F.col("runs")).alias("n_hit"), "items"))
    return (scanned.select("row", "id", "key", "n_words").join(runs, "row", "left")
            .select(F.col("id").alias(id_col), "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no window of any benchmark item, with their own columns."""
    dirty = benchmark_overlaps(docs, items).where("n_hit > 0").select(F.col("key").alias("dirty_key")).distinct()
    own, name = renamed(docs)
    clean = own.join(dirty, document_key(F.col(name["doc_id"]), F.col(name["text"])) == F.col("dirty_key"), "left_anti")
    return clean.toDF(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat benchmark items, and which items."""
    found = benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
