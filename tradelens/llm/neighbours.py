"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length 1, where Euclidean distance and cosine give the same order. A hash
table projects a vector onto `hashes` random normal directions and cuts each projection into
steps of `width`; the steps name its bucket. A near vector that falls into another bucket most
likely lies just across the closest step, so a query visits its own bucket and then those
reached by crossing one or more steps, in order of the squared distances to be crossed, until
it has seen `probes` buckets of each table. The vectors found there are ranked by exact cosine.
A query that finds too few vectors in its buckets is compared with all vectors.

How narrow the steps and how few the probes can be depends on the vectors: clustered ones need
to see little of the table, evenly spread ones most of it. The cheapest setting that finds the
neighbours within a sample of SAMPLE vectors is used, unless the caller gives one.

Equal vectors are indexed once, with the few smallest ids that can reach a result. A bucket
with very many vectors or queries is cut into chunks that are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read

TABLES = 4
HASHES = 6
SETTINGS = ((0.5, 10), (0.7, 20), (1.0, 30), (1.4, 60), (2.0, 60))
SAMPLE = 4000
SAMPLE_QUERIES = 200
SAMPLE_RECALL = 0.95
CHUNK = 20_000
QUERY_STEP = 50
NEIGHBOURS = 5


class Tables:
    """The random directions of all hash tables, equal in every task."""

    def __init__(self, size: int, tables: int, hashes: int, width: float, seed: int = 7):
        random = np.random.default_rng(seed)
        # Projections of vectors of length 1 have a spread of 1 before this division.
        self.directions = random.standard_normal((tables, size, hashes)) / width
        self.offsets = random.uniform(0, 1, (tables, 1, hashes))
        self.moves = np.array(list(product((0, -1, 1), repeat=hashes)))
        self.weights = random.integers(1, 1 << 40, (tables, hashes))

    def buckets(self, unit: np.ndarray, probes: int) -> np.ndarray:
        """Bucket numbers by vector, table and probe, the likeliest first."""
        out = np.empty((len(unit), len(self.directions), probes), np.int64)
        for t, directions in enumerate(self.directions):
            place = unit @ directions + self.offsets[t]
            step = np.floor(place).astype(np.int64)
            below = place - step
            if probes == 1:
                out[:, t, 0] = step @ self.weights[t]
                continue
            for i in range(len(unit)):
                crossed = np.where(self.moves < 0, below[i] ** 2, np.where(self.moves > 0, (1 - below[i]) ** 2, 0)).sum(axis=1)
                best = np.argsort(crossed, kind="stable")[:probes]
                out[i, t] = (step[i] + self.moves[best]) @ self.weights[t]
        return out * len(self.directions) + np.arange(len(self.directions))[None, :, None]


def choose_setting(sample: np.ndarray, tables: int = TABLES, hashes: int = HASHES, k: int = NEIGHBOURS) -> tuple[float, int]:
    """The first of the SETTINGS (width, probes) that finds SAMPLE_RECALL of the k nearest vectors within a sample.

    Neighbours in the whole table are closer than in a sample, so they are found at least as often.
    Without one that good, it is the last setting.
    """
    for width, probes in SETTINGS[:-1] if len(sample) > k else ():
        hashing, queries = Tables(sample.shape[1], tables, hashes, width), sample[:SAMPLE_QUERIES]
        near = queries @ sample.T
        near[np.arange(len(queries)), np.arange(len(queries))] = -2
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        homes, visited = hashing.buckets(sample, 1)[:, :, 0], hashing.buckets(queries, min(probes, 3 ** hashes))
        found = (homes[best][:, :, :, None] == visited[:, None]).any(axis=(2, 3))
        if found.mean() >= SAMPLE_RECALL:
            return width, probes
    return SETTINGS[-1]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _usable(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep vectors of `size` finite numbers that are not all zero, as bytes of doubles."""
        for batch in batches:
            rows = []
            for id_, vector in zip(batch.column("id"), batch.column("vector")):
                values = np.array([np.nan if x is None else x for x in vector.as_py() or []], "<f8") + 0.0
                if len(values) == size and np.isfinite(values).all() and values.any():
                    rows.append((id_.as_py(), values.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["id", "vector"])
    return scan


def _hashed(tables: Tables, probes: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                slots = tables.buckets(_unit(_matrix(batch.column("vector"))), probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(slots.reshape(len(slots), -1)), pa.list_(pa.int64()))],
                                                 [*batch.schema.names, "slots"])
    return scan


def _rank(k: int):
    def rank(found: pa.Table, asked: pa.Table) -> pa.Table:
        """The k nearest ids in one chunk of a bucket, for each query that visits it."""
        out: list[tuple] = []
        if found.num_rows and asked.num_rows:
            units, ids = _unit(_matrix(found["vector"])), found["ids"].to_pylist()
            least = np.array([i[0] for i in ids])
            for start in range(0, asked.num_rows, 256):
                part = asked.slice(start, 256)
                queries = _unit(_matrix(part["vector"]))
                near = queries @ units.T
                for q, query, scores in zip(part["query"].to_pylist(), queries, near):
                    edge = np.partition(scores, -k)[-k] if len(scores) > k else -2.0
                    close = np.flatnonzero(scores >= edge - 1e-12)
                    exact = (units[close] * query).sum(axis=1)  # the same for a pair in every chunk
                    for i in np.lexsort((least[close], -exact))[:k]:
                        out += [(q, member, float(exact[i])) for member in ids[close[i]]]
        return pa.table({"query": pa.array([r[0] for r in out], pa.int64()), "id": pa.array([r[1] for r in out], pa.int64()),
                         "score": pa.array([r[2] for r in out], pa.float64())})
    return rank


def _smallest(rows: DataFrame, by: str, order: list[Column], n: int) -> DataFrame:
    """The first n rows of each group; Spark limits each group before it shuffles."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)


def _compared(index: DataFrame, visits: DataFrame, n: int, chunk: int) -> DataFrame:
    """(query, found, score): the n nearest ids for each query among the vectors in the slots it visits."""
    # The number of buckets follows from the hashing alone, so this table stays small.
    crowded = (index.select("slot", F.lit(1).alias("a"), F.lit(0).alias("b"))
               .unionByName(visits.select("slot", F.lit(0).alias("a"), F.lit(1).alias("b"))).groupBy("slot")
               .agg(F.ceil(F.sum("a") / chunk).cast("int").alias("a"), F.ceil(F.sum("b") / chunk).cast("int").alias("b"))
               .where("a > 1 or b > 1"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(crowded, "slot", "left").fillna(1, ["a", "b"])
                .withColumn(own, F.pmod(F.xxhash64("vector"), F.greatest(F.col(own), F.lit(1))).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.greatest(F.col(other), F.lit(1)) - 1))))

    pairs = (dealt(index, "a", "b").groupBy("slot", "a", "b").cogroup(dealt(visits, "b", "a").groupBy("slot", "a", "b"))
             .applyInArrow(_rank(n), "query bigint, id bigint, score double").dropDuplicates(["query", "id"]))
    return _smallest(pairs, "query", [F.desc("score"), F.col("id")], n).select("query", F.col("id").alias("found"), "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, hashes: int = HASHES, setting: tuple[float, int] | None = None,
            chunk: int = CHUNK) -> DataFrame:
    """(query_id, rank, id, score): up to k nearest rows found for each row chosen by is_query.

    `is_query` is a condition on the id column. Ties go to the smaller id. Vectors that are NULL
    or zero, hold NULL or non-finite numbers, or differ in length from most others, take no
    part, and neither do rows without an id. Repeated rows count once. Other columns are ignored.
    `setting` is the width of a step and the number of probes; by default it is chosen by a sample.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 1
    usable = keep(rows.mapInArrow(_usable(size), "id bigint, vector binary").distinct(), "vectors")
    members = (_smallest(usable, "vector", [F.col("id")], k + 1).groupBy("vector")
               .agg(F.array_sort(F.collect_list("id")).alias("ids")))
    asked = usable.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    # Equal queries are searched once, under the smallest of their ids.
    searched = asked.groupBy("vector").agg(F.min("id").alias("query"))
    if setting is None:
        sample = members.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()
        setting = choose_setting(_unit(_matrix(pa.array([bytes(r[0]) for r in sample], pa.binary()))), tables, hashes, k) if sample else SETTINGS[-1]
    width, probes = setting
    hashing = Tables(size, tables, hashes, width)
    index = (members.mapInArrow(_hashed(hashing, 1), "vector binary, ids array<bigint>, slots array<bigint>")
             .select("vector", "ids", F.explode("slots").alias("slot")))
    visits = (searched.mapInArrow(_hashed(hashing, min(probes, 3 ** hashes)), "vector binary, query bigint, slots array<bigint>")
              .select("vector", "query", F.explode("slots").alias("slot")))
    index, visits = keep(index, "buckets"), keep(visits, "visits")
    best = keep(_compared(index, visits, k + 1, chunk), "found")
    # A query finds itself too, so fewer than k + 1 rows leave room for others.
    full = best.groupBy("query").count().where(F.col("count") > k)
    short = keep(searched.join(full, "query", "left_anti").select("vector", "query", F.lit(0).cast("long").alias("slot")), "short")
    if not short.isEmpty():
        everything = members.select("vector", "ids", F.lit(0).cast("long").alias("slot"))
        best = best.join(full, "query", "left_semi").unionByName(_compared(everything, short, k + 1, chunk))
    results = (asked.join(searched, "vector").select(F.col("id").alias("query_id"), "query").join(best, "query")
               .where("found != query_id").withColumnRenamed("found", "id"))
    return _smallest(results, "query_id", [F.desc("score"), F.col("id")], k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
