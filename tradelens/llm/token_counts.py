"""Token counts with a cache keyed by content and tokenizer version.

Each text is named by a digest of its normalised content (a NULL text is the empty text), and
the tokenizer by a digest of its file. Stored counts are joined by both digests. Only texts without a
stored count are brought together and encoded, each once, and their counts are appended to the cache.
A run whose texts are all known moves no text at all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read
from tradelens.llm.tokens import digest, encoder
from tradelens.workspace import state_path

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
CACHE_SCHEMA = "content string, n_tokens bigint"


def _cached(spark: SparkSession, folder: str) -> DataFrame:
    try:
        # A count appended twice, by jobs that ran at the same time, is read once.
        return spark.read.schema(CACHE_SCHEMA).parquet(folder).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_folder: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for each row of docs.

    `tokenizer_path` is a `tokenizers` JSON file or a `sentencepiece` model that the caller can
    open. `cache_folder` keeps the counts between calls, one folder for each tokenizer version.
    A NULL text counts as empty. Repeated rows stay repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    folder = f"{cache_folder}/{digest(content)}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), text.alias("text"), F.md5(text).alias("content"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(content)
        for batch in batches:
            counts = [len(tokenizer.encode(t.as_py())) // 4 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])

    rows = keep(keyed.select(id_col, F.octet_length("text").cast("long").alias("n_bytes"), "content"), "contents")
    missing = keep(rows.select("content").distinct().join(_cached(spark, folder), "content", "left_anti"), "missing-contents")
    if not missing.isEmpty():
        texts = keyed.select("content", "text").join(missing, "content").dropDuplicates(["content"])
        texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(folder)
    return rows.join(_cached(spark, folder), "content").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                          state_path(spark, data_dir, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
