"""Helpers the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.workspace import shared_folder, table_path

SLICE_BYTES = 1 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A source table."""
    return spark.read.parquet(table_path(data_dir, table))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for this run alone, under the folder all executors share."""
    return f"{shared_folder(spark)}/tradelens/corpus/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared folder and read it back.

    This cuts the lineage, gives later plans the true size of the table, and survives the
    loss of an executor.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """docs under column names that no operator uses, and the new name of each column."""
    names = {c: f"own{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def document_key(id_col: Column, text_col: Column) -> Column:
    """Identifies a document by its id and text; rows equal in both are the same document."""
    return F.concat(F.coalesce(id_col.cast("string"), F.lit("-")), F.lit(":"),
                    F.hex(F.xxhash64(text_col)), F.lit(":"),
                    F.coalesce(F.octet_length(text_col), F.lit(-1)).cast("string"))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def row_numbers() -> Iterator[int]:
    """Numbers unique over all tasks of a job, for the rows that one task returns."""
    number = TaskContext.get().partitionId() << 40
    while True:
        yield number
        number += 1
