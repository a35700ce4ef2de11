"""Removing passages of lines that an earlier document already has.

A passage is a run of lines with at least MIN_WORDS words. Overlapping documents find each other
through shared lines that are rare: each such line pairs a document with the first one that has it. The
two are aligned by patience diff, on the longest sequence of shared lines in the same order on both
sides. Aligned lines that follow each other form blocks, and blocks that are passages are deleted from
the later document.

An alignment misses passages that come in another order, or that a document has from several others.
These are covered by their shortest runs of lines that still have MIN_WORDS words, at most two for each
line. So the lines and runs of all documents are looked up, and what any earlier document has goes as
well. Within a document, the second, third and later occurrences of a line or run count as lines and
runs of their own.

The most frequent lines are looked up in a broadcast table of fixed size. Any other line is held by a
small share of all documents, so no task of the join grows with one line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import document_key, keep, read, renamed, row_numbers, slices

MIN_WORDS = 5
RARE = 1000
MOST_FREQUENT = 10_000


def short_runs(lines: list[str], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """(start, end) of the shortest runs with min_words words from each line on, and back from each line.

    `lines` has no blank lines. Lines that have min_words words by themselves start no run.
    """
    sizes = [len(line.split(None, min_words)) for line in lines]
    runs = set()
    for i, size in enumerate(sizes):
        for step in (1, -1) if size < min_words else ():
            total, j = size, i + step
            while total < min_words and 0 <= j < len(sizes):
                total, j = total + sizes[j], j + step
            if total >= min_words:
                runs.add((i, j) if step > 0 else (j + 1, i + 1))
    return sorted(runs)


def line_hashes(text: str | None, min_words: int = MIN_WORDS) -> list[int]:
    """A signed 64-bit hash for each line that is not blank, then for each of the short_runs; repeats are numbered."""
    lines = [line for line in map(str.strip, (text or "").split("\n")) if line]
    digests = [xxhash.xxh64_digest(line.encode("utf-8", "surrogatepass")) for line in lines]
    seen: Counter = Counter()
    out = []
    for part in [*digests, *(b"".join(digests[start:end]) for start, end in short_runs(lines, min_words))]:
        out.append(xxhash.xxh64_intdigest(part, seen[part]) - (1 << 63))
        seen[part] += 1
    return out


def aligned(pairs: list[tuple[int, int]]) -> list[int]:
    """The left positions of a longest subsequence that rises on both sides."""
    tails, ends, before = [], [], {}
    for left, right in sorted(pairs):
        at = bisect_left(tails, right)
        before[left] = ends[at - 1] if at else None
        tails[at:at + 1], ends[at:at + 1] = [right], [left]
    out, left = [], ends[-1] if ends else None
    while left is not None:
        out.append(left)
        left = before[left]
    return out[::-1]


def without_blocks(text: str, shared: list[dict], min_words: int = MIN_WORDS) -> tuple[str, int]:
    """The text without its shared passages and aligned blocks, and the number of lines deleted.

    `shared` lists what earlier documents have: at (its number among the line_hashes of the
    text), other (the first document that has it), there (its number in that document) and n (how many
    documents have it).
    """
    lines = text.split("\n")
    solid = [i for i, line in enumerate(lines) if line.strip()]
    runs = short_runs([lines[i] for i in solid], min_words)
    partners = {s["other"] for s in shared if s["n"] <= RARE}
    by_partner = defaultdict(list)
    for s in shared:
        if s["at"] < len(solid) and s["other"] in partners:
            by_partner[s["other"]].append((s["at"], s["there"]))
    hit = {at for pairs in by_partner.values() for at in aligned(pairs)}
    gone: set[int] = set()
    block: list[int] = []
    for at in range(len(solid) + 1):
        if at in hit:
            block.append(solid[at])
        else:
            if sum(len(lines[i].split()) for i in block) >= min_words:
                gone.update(block)
            block = []
    for s in shared:  # what the alignments left
        if s["at"] >= len(solid):
            gone.update(solid[slice(*runs[s["at"] - len(solid)])])
        elif len(lines[solid[s["at"]]].split(None, min_words)) >= min_words:
            gone.add(solid[s["at"]])
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """docs with the text cut, and with `n_lines` and `n_removed`: its lines before, and those deleted.

    Earlier means a smaller id; documents without an id come last, and equal ids are ordered by
    content. Rows equal in id and text are the same document and are treated alike. A NULL or
    blank text has no lines and stays as it is. Columns called n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    own, name = renamed(docs)
    kept, own_id, own_text = own.columns, name[id_col], name[text_col]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = row_numbers()
        for part in slices(batches, "text"):
            lines = [line_hashes(t, min_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([next(numbers) for _ in lines], pa.int64()), part.column("id"),
                                              part.column("key"), part.column("body"), pa.array(lines, pa.list_(pa.int64()))],
                                             ["row", "id", "key", "body", "lines"])

    key = document_key(F.col(own_id), F.col(own_text))
    lines = keep(own.select(F.col(own_id).alias("id"), key.alias("key"), F.xxhash64(own_text).alias("body"), F.col(own_text).alias("text"))
                 .mapInArrow(hashes, f"row bigint, id {docs.schema[id_col].dataType.simpleString()}, key string, body bigint, "
                                     "lines array<bigint>")
                 .dropDuplicates(["key"]), "lines")
    placed = lines.select("row", "id", "body", F.posexplode("lines").alias("at", "line"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "body", "row", "at")
    firsts = keep(placed.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
                  .select("line", F.col("first.row").alias("other"), F.col("first.at").alias("there"), "n"), "shared-lines")
    frequent = F.broadcast(firsts.orderBy(F.desc("n"), "line").limit(MOST_FREQUENT))
    spread = placed.select("row", "at", "line").join(frequent, "line", "left")
    rare = spread.where("n is null").select("row", "at", "line").join(firsts, "line")
    shared = (spread.where("n is not null").unionByName(rare).where("row != other").groupBy("row")
              .agg(F.collect_list(F.struct("at", "other", "there", "n")).alias("shared")))
    shared = lines.select("row", "key").join(shared, "row").select(F.col("key").alias("shared_key"), "shared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, own_text):
            texts = part.column(own_text).to_pylist()
            found = [without_blocks(t, s, min_words) if s else (t, 0) for t, s in zip(texts, part.column("shared").to_pylist())]
            counts = [sum(1 for line in (t or "").split("\n") if line.strip()) for t in texts]
            columns = [pa.array([f[0] for f in found], pa.string()) if c == own_text else part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array([f[1] for f in found], pa.int64())],
                                             [*kept, "n_lines", "n_removed"])

    schema = own.withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return (own.join(shared, key == F.col("shared_key"), "left").drop("shared_key").mapInArrow(cut, schema)
            .toDF(*docs.columns, "n_lines", "n_removed"))


def keep_own_lines(docs: DataFrame) -> DataFrame:
    """The documents without passages of earlier ones; those that lose all their lines go."""
    own, name = renamed(docs)
    cut = remove_shared_lines(own, name["doc_id"], name["text"]).where("n_removed = 0 or n_removed < n_lines")
    if size := name.get("n_chars"):
        cut = cut.withColumn(size, F.when(F.col("n_removed") > 0, F.length(name["text"])).otherwise(F.col(size))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(*own.columns).toDF(*docs.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages it shares with earlier ones, and how many lines went."""
    return remove_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
