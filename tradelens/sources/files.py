"""Parquet, CSV and JSON readers and writers with explicit save modes.

Every writer takes one of three modes:
  error      fail if the target exists (the default)
  overwrite  replace the target
  reuse      keep a completed earlier write (one with a _SUCCESS marker) and skip the work;
             an incomplete earlier write is replaced
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import clean_name, quoted

SAVE_MODES = ("error", "overwrite", "reuse")

# Stored tables hold mostly text, which takes about a third less room this way than with Spark's default.
PARQUET_OPTIONS = {"compression": "zstd"}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at path, on any file system Spark can reach."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if path holds a finished Spark write (its _SUCCESS marker is present)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _should_write(spark: SparkSession, path: str, mode: str) -> str | None:
    """Spark save mode to use, or None when a completed write is reused."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, got {mode!r}")
    if mode == "reuse":
        return None if is_complete(spark, path) else "overwrite"
    return "errorifexists" if mode == "error" else "overwrite"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """All Parquet files under the given paths or globs as one table."""
    return spark.read.parquet(*paths)


def read_with_schema(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame:
    """Read Parquet under a schema of clean names.

    Each requested name is read from the stored column whose cleaned name equals it, so
    renaming never loses values; a requested column with no stored counterpart is NULL.
    """
    stored = spark.read.parquet(*paths)
    by_clean = {}
    for name in stored.columns:
        by_clean.setdefault(clean_name(name), name)
    cols = []
    for field in schema.fields:
        src = by_clean.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(quoted(src).cast(field.dataType).alias(field.name))
    return stored.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "error",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write df as Parquet under mode and return the table read back from path."""
    spark = df.sparkSession
    save_mode = _should_write(spark, path, mode)
    if save_mode is not None:
        writer = df.write.mode(save_mode).options(**PARQUET_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                mode: str = "reuse") -> DataFrame:
    """Write the table that build() returns to path, or reuse a completed earlier write.

    build is only called when a write is needed, so reusing a stage skips its whole plan.
    The returned table is read from the files, which cuts the lineage.
    """
    save_mode = _should_write(spark, path, mode)
    if save_mode is not None:
        build().write.mode(save_mode).options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.parquet(path)


# CSV options that make a write and read round trip exact: quoted fields with escaped
# quotes, white space kept, values spanning lines, and '' distinct from NULL. NULL is
# written as the marker \N. A text of that form, however many backslashes it has, is written
# with one more, which reading takes away again.
CSV_NULL_MARKER = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def _with_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(quoted(c), pattern, replacement) for c in texts})


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a folder of CSV parts with a header row; NULL is written as CSV_NULL_MARKER."""
    save_mode = _should_write(df.sparkSession, path, mode)
    if save_mode is not None:
        marked = _with_texts(df, r"^(\\+N)\z", r"\\$1")
        marked.write.mode(save_mode).options(**CSV_WRITE_OPTIONS).option("nullValue", CSV_NULL_MARKER).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV folder written with a header row.

    With a schema, columns are read by the header's names and typed; otherwise every column
    is text (or inferred when infer=True, which costs an extra pass over the data).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("nullValue", CSV_NULL_MARKER)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return _with_texts(reader.csv(path), r"^\\(\\+N)\z", "$1")


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a folder of JSON Lines; NULL fields are left out of each record."""
    save_mode = _should_write(df.sparkSession, path, mode)
    if save_mode is not None:
        df.write.mode(save_mode).option("ignoreNullFields", "true").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder under a known schema (absent fields become NULL)."""
    return spark.read.schema(schema).json(path)


# Types that may differ between files of one table, from narrow to wide.
WIDENED = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def reconciled_schema(schemas: dict[str, T.StructType]) -> T.StructType:
    """One schema for the tables at several paths, with every column that any of them has.

    Columns are matched by name, ignoring case, and named as at the first path in sorted order that has
    them. Integer types become the widest of them, and float with double becomes double. Any other
    difference is an error that names the column, its types and their paths.
    """
    found: dict[str, tuple[str, dict[str, list[str]]]] = {}
    for path in sorted(schemas):
        for field in schemas[path].fields:
            found.setdefault(field.name.lower(), (field.name, {}))[1].setdefault(field.dataType.simpleString(), []).append(path)
    fields = []
    for name, types in found.values():
        if len(types) == 1:
            kind = next(iter(types))
        else:
            order = next((w for w in WIDENED if set(types) <= set(w)), None)
            if order is None:
                raise ValueError(f"column {name} has conflicting types: " + "; ".join(f"{t} in {', '.join(paths)}" for t, paths in types.items()))
            kind = max(types, key=order.index)
        fields.append(T.StructField(name, T.StructType.fromDDL(f"x {kind}")[0].dataType))
    return T.StructType(fields)


def read_reconciled(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files or folders with differing columns and types as one table.

    Each path has one schema, which is read first, so a conflict stops the job before any row is read.
    Paths with the same schema are scanned together. A column is NULL in rows from where it is absent.
    """
    schemas = {path: spark.read.parquet(path).schema for path in paths}
    whole = reconciled_schema(schemas)
    alike: dict[str, list[str]] = {}
    for path, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(path)
    out = None
    for group in alike.values():
        part = spark.read.schema(schemas[group[0]]).parquet(*group)
        stored = {f.name.lower(): f.name for f in schemas[group[0]].fields}
        part = part.select(*[(quoted(stored[f.name.lower()]) if f.name.lower() in stored else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in whole.fields])
        out = part if out is None else out.unionByName(part)
    return out
