"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import clean_name, quoted
from tradelens.operators.repeats import part_repeated

NARROW_NUMERIC = ("int", "double")
"""The simple type names treated as numeric by imputation, quartiles and correlation."""


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name; fail on an empty or colliding new name."""
    new = [clean_name(c) for c in df.columns]
    for old, name in zip(df.columns, new):
        if name == "":
            raise ValueError(f"column {old!r} has an empty safe name")
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    if new == df.columns:
        return df
    return df.toDF(*new)


def numeric_columns(df: DataFrame, types: Sequence[str] | None = NARROW_NUMERIC) -> list[str]:
    """Names of numeric columns in schema order; types=None takes every numeric type."""
    if types is None:
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in types]


def select_numeric(df: DataFrame, types: Sequence[str] | None = NARROW_NUMERIC) -> DataFrame:
    """Keep only the numeric columns (by default int and double), in schema order."""
    return df.select(*[quoted(c) for c in numeric_columns(df, types)])


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is one of values; case-sensitive, NULL never kept."""
    return df.where(quoted(column).isin(list(values)))


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal to another row in every column (or in subset); NULL = NULL, NaN = NaN.

    Rows that have no copy stay where they are; only the others are shuffled and compared.
    """
    single, others = part_repeated(df, subset)
    return single.unionByName(others.dropDuplicates(list(subset) if subset else None))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding any NULL or NaN; '' and sentinel text stay."""
    return df.na.drop(how="any")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a per-column default cast to its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    replaced = {}
    for name, value in defaults.items():
        if name not in types:
            raise ValueError(f"no column {name!r}")
        c = quoted(name)
        gap = c.isNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            gap = gap | F.isnan(c)
        replaced[name] = F.when(gap, F.lit(value).cast(types[name])).otherwise(c)
    return df.withColumns(replaced)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with, per column, the mean of its values that are neither NULL nor NaN.

    Columns are named as the input's; a column without such values has a NULL mean.
    """
    aggs = []
    for name in columns:
        c = quoted(name)
        dtype = df.schema[name].dataType
        value = F.when(~F.isnan(c), c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c
        aggs.append(F.avg(value).alias(name))
    return df.agg(*aggs)


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None,
                means: DataFrame | None = None) -> DataFrame:
    """Fill NULL and NaN cells of numeric columns with the column's mean.

    The means come from one aggregate over df (or are passed in as a one-row table, such as
    column_means of a larger population). Each mean is read as a scalar subquery; Spark
    merges them into one aggregate job and hands the single row to every task, so no value
    goes through the Python driver. Integer columns take the mean truncated; a column whose
    mean is NULL is left as it is. Other columns pass through in their place.
    """
    if columns is None:
        columns = numeric_columns(df)
    if not columns:
        return df
    if means is None:
        means = column_means(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c = quoted(name)
        if name in columns:
            gap = c.isNull()
            if isinstance(types[name], (T.DoubleType, T.FloatType)):
                gap = gap | F.isnan(c)
            fill = means.select(quoted(name)).scalar().cast(types[name])
            out.append(F.when(gap, F.coalesce(fill, c)).otherwise(c).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append constant columns in one projection."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any n rows of df, unchanged; order_by makes the choice repeatable."""
    if order_by:
        df = df.orderBy(*[quoted(c) for c in order_by])
    return df.limit(n)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name; absent and repeated names are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in dict.fromkeys(names) if n in present])

