"""Packing documents into training sequences of balanced cost.

A document of n tokens costs n + n^2 / CROSSOVER: the feed-forward part grows with its length,
attention with the square. Each task packs the documents of its own partition, in windows of
bounded size and without a shuffle. Within a window, documents go in descending length to the
cheapest sequence with enough room; when none has room for a whole document, it is cut.

The sequences of a window hold exactly its tokens: as many of full length as they fill, and
the rest in sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, row_numbers, slices
from tradelens.llm.tokens import encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
CROSSOVER = 8192
WINDOW_TOKENS = 1 << 21


def sequence_lengths(tokens: int, limit: int) -> list[int]:
    """Lengths that sum up to `tokens`: full sequences first, then descending powers of two."""
    rest = tokens % limit
    return [limit] * (tokens // limit) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_lengths(lengths: list[int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece, for documents of these lengths."""
    size = np.array(sequence_lengths(sum(lengths), limit), np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= min(left, limit)
            best = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = int(min(left, room[best]))
            pieces.append((doc, start, n, best, int(size[best] - room[best])))
            room[best] -= n
            cost[best] += n + n * n / CROSSOVER
            start, left = start + n, left - n
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = END_ID, limit: int = SEQUENCE_TOKENS,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Columns: id, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (tokens of the sequence before the piece) and token_ids (little-endian
    unsigned 32-bit numbers). Each document is followed by end_id; a NULL or empty text is that
    id alone. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    schema = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, start bigint, length bigint, "
              "doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, numbers = encoder(content), row_numbers()
        ids, held, tokens = [], [], 0

        def window() -> pa.RecordBatch:
            lengths = [len(h) // 4 for h in held]
            pieces = pack_lengths(lengths, limit)
            doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
            named = np.array([next(numbers) for _ in range(int(sequence.max()) + 1)])
            cut = [held[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(np.array(lengths)[doc]), pa.array(named[sequence]), pa.array(offset), pa.array(cut, pa.binary())],
                [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for part in slices(batches, "text"):
            encoded = [tokenizer.encode(t.as_py() or "") + end for t in part.column("text")]
            ids.append(part.column("id"))
            held += encoded
            tokens += sum(map(len, encoded)) // 4
            if tokens >= window_tokens:
                yield window()
                ids, held, tokens = [], [], 0
        if held:
            yield window()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
