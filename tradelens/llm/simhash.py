"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are collapsed first, so copies cost nothing further. Two fingerprints that
differ in at most d bits agree in one of d + 1 blocks of bits; the values of the blocks deal
the fingerprints out to tasks. Within a block value, they are sorted by Gray rank, where
neighbours share most bits, and a tree is laid over them: each node holds the bits that all
fingerprints below it share. Two nodes are compared by their shared bits alone; the
differences only grow on the way down, so a pair of nodes that already differs in too many bits
drops all pairs below it.

A block value held by very many fingerprints is cut into chunks, and every pair of chunks is
compared in its own task. Each task returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import document_key, keep, read, renamed
from tradelens.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK = 20_000
LEAF = 64
FANOUT = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Shingles are runs of `words` white-space separated words, A-Z lower-cased, repeats
    included; a text with fewer words is one shingle, and one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED)
                       for s, e in zip(starts, ends[-n:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each number in the order of the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_links(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs of distinct fingerprints that differ in at most max_bits."""
    values = np.unique(values)
    values = values[np.argsort(gray_rank(values), kind="stable")]
    # Level by level: bits set in all, and bits set in any, of the fingerprints below a node.
    every = [np.bitwise_and.reduceat(values, np.arange(0, len(values), LEAF))]
    some = [np.bitwise_or.reduceat(values, np.arange(0, len(values), LEAF))]
    while len(every[-1]) > 1:
        cut = np.arange(0, len(every[-1]), FANOUT)
        every.append(np.bitwise_and.reduceat(every[-1], cut))
        some.append(np.bitwise_or.reduceat(some[-1], cut))
    a = b = np.zeros(1, np.int64)
    for level in range(len(every) - 1, -1, -1):
        if level < len(every) - 1:
            step = np.arange(FANOUT)
            a, b = (np.repeat(a, FANOUT * FANOUT) * FANOUT + np.tile(np.repeat(step, FANOUT), len(a)),
                    np.repeat(b, FANOUT * FANOUT) * FANOUT + np.tile(step, len(a) * FANOUT))
            real = (a <= b) & (b < len(every[level]))
            a, b = a[real], b[real]
        shared = ~(every[level] ^ some[level])
        apart = np.bitwise_count((every[level][a] ^ every[level][b]) & shared[a] & shared[b])
        a, b = a[apart <= max_bits], b[apart <= max_bits]
    root = np.arange(len(values))
    for x, y in zip(a.tolist(), b.tolist()):
        left, right = slice(x * LEAF, (x + 1) * LEAF), slice(y * LEAF, (y + 1) * LEAF)
        i, j = np.nonzero(np.bitwise_count(values[left, None] ^ values[None, right]) <= max_bits)
        i, j = i + x * LEAF, j + y * LEAF
        while (open_ := root[i] != root[j]).any():
            i, j = i[open_], j[open_]
            low, high = sorted((root[i[0]], root[j[0]]))
            root[root == high] = low
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def _compare(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        def links(values: np.ndarray) -> pa.RecordBatch:
            a, b = close_links(values.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        last, held = None, []
        for batch in batches:
            group, values = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("task", "print"))
            cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
            for start, part in zip([0, *cuts], np.split(values, cuts)):
                if len(part) and group[start] != last:
                    if sum(map(len, held)) > 1:
                        yield links(np.concatenate(held))
                    last, held = group[start], []
                held.append(part)
        if sum(map(len, held)) > 1:
            yield links(np.concatenate(held))
    return compare


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within max_bits of each other.

    `prints` has one bigint column, `print`, without repeats.
    """
    blocks = max_bits + 1
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    values = F.array(*[F.shiftrightunsigned("print", lo).bitwiseAND((1 << (hi - lo)) - 1) + F.lit(k << 32)
                       for k, (lo, hi) in enumerate(zip(bounds, bounds[1:]))])
    slots = prints.select("print", F.explode(values).alias("slot"))
    # At most (max_bits + 1) * 2^(64 / (max_bits + 1) + 1) slots exist, so this table is small.
    large = (slots.groupBy("slot").count().where(F.col("count") > chunk)
             .select("slot", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.xxhash64("slot", F.least(own, other), F.greatest(own, other)))
    dealt = (slots.join(F.broadcast(large), "slot", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .select("print", F.explode(pairs).alias("task")))
    return (dealt.repartition("task").sortWithinPartitions("task")
            .mapInArrow(_compare(max_bits), "a bigint, b bigint"))


def _fingerprints(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(found.view(np.int64))],
                                             ["id", "key", "print"])
    return scan


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, key, print, root, component): the group of near copies that each row belongs to.

    Documents whose fingerprints differ in at most max_bits are linked, and groups are the
    transitive closure, named by their smallest id. A NULL or empty text has fingerprint 0 and
    is linked like any other. Repeated rows share a group; a group whose ids are all NULL has
    component NULL, and groups with the same smallest id have the same component. `root`, the
    smallest fingerprint of the group, always tells groups apart. `key` is the document_key of
    the row.
    """
    prints = keep(docs.select(F.col(id_col).alias("id"), document_key(F.col(id_col), F.col(text_col)).alias("key"),
                              F.col(text_col).alias("text"))
                  .mapInArrow(_fingerprints(words),
                              f"id {docs.schema[id_col].dataType.simpleString()}, key string, print bigint"), "prints")
    distinct = keep(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    roots = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    grouped = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("root", F.coalesce("component", "print")))
    named = grouped.groupBy("root").agg(F.min("first").alias("component"))
    groups = grouped.select("print", "root").join(named, "root").select("print", "root", "component")
    return prints.join(groups, "print").select(F.col("id").alias(id_col), "key", "print", "root", "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies: the one with the smallest id.

    Rows repeated with the same id and text count as copies too. Documents without an id are
    kept only if no other document of their group has one.
    """
    groups = near_duplicates(docs)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept"))
    own, name = renamed(docs)
    rows = own.withColumn("kept", document_key(F.col(name["doc_id"]), F.col(name["text"])))
    return rows.join(kept, "kept", "left_semi").dropDuplicates(["kept"]).select(*own.columns).toDF(*docs.columns)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
