"""Ranked lexical search: the best documents for each item by weighted term counts.

A document is a vector of term impacts, an item a set of terms, and a score the sum of impacts over
the item's terms. Vectors are ordered by length and cut into buckets. A bucket whose longest vector
cannot reach an item's current threshold is skipped, by Cauchy-Schwarz. Inside a bucket, each term's
largest impact bounds what a document can still gain, so the terms that cannot lift a document over
the threshold by themselves bring in no candidates. What survives is scored exactly, in integers.

A threshold is the score of the last place so far. Documents are searched in three rounds, each about 64 times
as large as the one before, and a round starts from the thresholds of the last one. So few documents
beyond the final ranking leave a task, however many tasks there are.

Items are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read, slices

BEST = 50
BLOCK_TERMS = 1_000_000
BUCKET = 2048
PART_BYTES = 1 << 22
ROUND_BITS = (12, 6, 0)
NO_ID = (1 << 63) - 1

# Words of ASCII letters and digits and of characters outside ASCII, in UTF-8 after lower-casing A-Z.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a text."""
    data, counts, start = (text or b"").lower(), Counter(), 0
    while start < len(data):  # very long texts are counted part by part, cut between terms
        gap = _GAP.search(data, start + PART_BYTES)
        end = gap.start() if gap else len(data)
        counts.update(_TERM.findall(data, start, end))
        start = end + 1
    return counts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = [(item, term) for item, text in zip(part.column("item").to_pylist(), part.column("text").to_pylist()) for term in term_counts(text)]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], part.column("item").type), pa.array([f[1] for f in found], pa.binary())],
                                         ["item", "term"])


def _vectors(vocabulary: dict[bytes, int]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, terms, counts = [], [], []
            for text in part.column("text").to_pylist():
                found = term_counts(text)
                known = [(vocabulary[t], n) for t, n in found.items() if t in vocabulary]
                sizes.append(found.total())
                terms.append([k[0] for k in known])
                counts.append([k[1] for k in known])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["id", "size", "terms", "counts"])
    return scan


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


class Bucket:
    """Documents of similar vector length, with their impacts by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.longest, self.bounds, self.terms, self.impacts = ids, float(lengths.max()), bounds, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(ids)), np.diff(bounds))[order]
        self.by_term = impacts[order]
        self.known, self.first = np.unique(terms[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))
        self.most = np.maximum.reduceat(self.by_term, self.first) if len(order) else np.zeros(0, np.int64)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score at least `least` (at least 1) for a sorted array of terms."""
        at = np.searchsorted(self.known, query)
        at = at[at < len(self.known)] if len(self.known) else at[:0]
        at = at[np.isin(self.known[at], query)]
        at = np.unique(at)
        at = at[np.argsort(self.most[at], kind="stable")]
        reach = np.cumsum(self.most[at])
        minor = int(np.searchsorted(reach, least))  # these terms together stay below `least`
        if minor == len(at):
            return at[:0]
        places = _ranges(self.first[at[minor:]], self.last[at[minor:]])
        gained = np.bincount(self.docs[places], self.by_term[places], len(self.ids))
        rest = reach[minor - 1] if minor else 0
        return np.flatnonzero((gained > 0) & (gained + rest >= least))

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; `wanted` marks the terms of the query."""
        starts, ends = self.bounds[docs], self.bounds[docs + 1]
        places = _ranges(starts, ends)
        gains = np.where(wanted[self.terms[places]], self.impacts[places], 0)
        return np.add.reduceat(gains, np.concatenate([[0], np.cumsum(ends - starts)[:-1]]))


def _buckets(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Bucket]:
    """The documents of a batch in buckets, the longest vectors first."""
    sizes = batch.column("size").to_numpy()
    terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
    bounds = np.concatenate([[0], np.cumsum(np.diff(batch.column("terms").offsets.to_numpy()))])
    norm = np.array([20 * (50 + 50 * int(s) * n_docs // n_terms) for s in sizes], np.int64)
    impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + np.repeat(norm, np.diff(bounds))))
    squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
    lengths = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 0)) + 1e-6 * np.sqrt(squares[-1])
    ids = batch.column("id").fill_null(NO_ID).to_numpy().astype(np.int64)
    some = np.flatnonzero(np.diff(bounds) > 0)
    order = some[np.argsort(-lengths[some], kind="stable")]
    for i in range(0, len(order), BUCKET):
        docs = order[i:i + BUCKET]
        places = _ranges(bounds[docs], bounds[docs + 1])
        yield Bucket(ids[docs], lengths[docs], np.concatenate([[0], np.cumsum(bounds[docs + 1] - bounds[docs])]), terms[places], impacts[places])


def _searcher(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, least: list[int], best: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = list(least)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        wanted = np.zeros(len(weights), bool)
        for batch in batches:
            for bucket in _buckets(batch, weights, n_docs, n_terms):
                for q, query in enumerate(queries):
                    if math.sqrt(len(query)) * bucket.longest < bar[q]:
                        continue
                    docs = bucket.candidates(query, bar[q])
                    if not len(docs):
                        continue
                    wanted[query] = True
                    scores = bucket.scores(docs, wanted)
                    wanted[query] = False
                    good = scores >= bar[q]
                    scores, ids = np.append(found[q][0], scores[good]), np.append(found[q][1], bucket.ids[docs[good]])
                    order = np.lexsort((ids, -scores))[:best]
                    found[q] = scores[order], ids[order]
                    if len(order) == best:
                        bar[q] = max(bar[q], int(scores[order[-1]]))
        sizes = [len(scores) for scores, _ in found]
        scores, ids = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(queries)), sizes), pa.int64()), pa.array(ids, mask=ids == NO_ID),
                                          pa.array(scores)], ["query", "id", "score"])
    return scan


def _search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], best: int, item_type: str) -> DataFrame:
    """The ranking of one block of items over all documents."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    vectors = keep(docs.mapInArrow(_vectors(vocabulary), "id bigint, size bigint, terms array<int>, counts array<bigint>").where("size > 0"), "vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    sets = [np.array(sorted(vocabulary[t] for t in terms), np.int64) for _, terms in queries]
    least, found, seen = [1] * len(sets), None, F.lit(False)
    for bits in ROUND_BITS:
        chosen = F.xxhash64("id", "size").bitwiseAND((1 << bits) - 1) == 0
        part = keep(vectors.where(chosen & ~seen).mapInArrow(_searcher(sets, weights, n_docs or 0, n_terms or 1, least, best),
                                                             "query bigint, id bigint, score bigint"), "ranked")
        ranks = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        found = (part if found is None else found.union(part)).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best)
        if bits:
            for r in found.where(F.col("rank") == best).select("query", "score").collect():
                least[r["query"]] = r["score"]
            found = found.drop("rank")
        seen = chosen
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query bigint, item {item_type}")
    return found.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item id, rank, id, score): for each item its `best` documents with a score above 0.

    Equal scores are ranked by ascending id, documents without an id last; ids are whole numbers.
    Repeated documents are ranked each by itself. An item id given to several texts stands for all
    their terms. Items without an id or without terms, and empty or NULL documents, have no results.
    """
    kind = items.schema[item_id_col].dataType.simpleString()
    terms = keep(items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
                 .where("item is not null").mapInArrow(_item_terms, f"item {kind}, term binary").distinct(), "item-terms")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = max(1, math.ceil(terms.count() / block_terms))
    results = []
    for b in range(blocks):
        rows = (terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).groupBy("item").agg(F.collect_list("term").alias("terms"))
                .orderBy("item").collect())
        results.append(_search_block(texts, [(r["item"], [bytes(t) for t in r["terms"]]) for r in rows], best, kind))
    return reduce(DataFrame.union, results).toDF(item_id_col, "rank", id_col, "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item in their words."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
