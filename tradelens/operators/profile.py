"""Profiling: counts, missing cells, summary statistics, quantiles and correlation.

Every profile is one aggregate over its input (one scan, partial aggregation before the
shuffle), reshaped into one row per column with inline(array(struct(...))), so the
number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import decimal_text, is_missing, quoted
from tradelens.operators.clean import numeric_columns
from tradelens.workspace import shared_folder

# Rank accuracy of approximate quantiles: rank error at most 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10000

# Text that can read as a number begins like this: a digit, sign or point, or Infinity or NaN.
NUMBER_START = r"^[\x00-\x20]*[-+.0-9iInN]"


def _rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*structs).alias("__rows")).select(F.inline("__rows"))


def _valid(c: Column, dtype: T.DataType) -> Column:
    """The value, or NULL where it is NaN."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def profile_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: its 1-based position, simple type name and non-NULL count."""
    structs = []
    for pos, f in enumerate(df.schema.fields, start=1):
        parts = [F.lit(table_name).cast("string").alias("table_name")] if table_name is not None else []
        structs.append(F.struct(*parts,
                                F.lit(f.name).alias("column_name"),
                                F.lit(pos).alias("position"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.count(quoted(f.name)).alias("non_null")))
    return _rows(df, structs)


def profile_missing(df: DataFrame, match: str = "substring") -> DataFrame:
    """Per column: the number of missing cells (see functions.columns.is_missing)."""
    return _rows(df, [F.struct(F.lit(c).alias("column_name"),
                               F.count_if(is_missing(df, c, match)).alias("missing"))
                      for c in df.columns])


def profile_summary(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min, q25, q50, q75 and max of every numeric and text column.

    Numeric columns use their non-NULL values, NaN being a value above all numbers. Text
    columns average the values that read as numbers after trimming, and take min and max of
    the full text by code point; their quartiles are NULL. min and max are text, numbers
    written in plain decimal notation.
    """
    structs = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, T.NumericType):
            x = c.cast("double")
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
            text = decimal_text if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else (lambda v: v.cast("string"))
            lo, hi = text(F.min(c)), text(F.max(c))
        elif isinstance(f.dataType, T.StringType):
            # Most text cannot start a number; casting it would raise and catch an error per cell.
            x = F.when(c.rlike(NUMBER_START), F.trim(c).try_cast("double"))
            q = F.lit(None).cast("array<double>")
            lo, hi = F.min(c), F.max(c)
        else:
            continue
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            lo.alias("min"),
            q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"),
            hi.alias("max")))
    return _rows(df, structs)


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(column_name, probability, value) for each column and probability.

    NULL and NaN are left out; value is NULL when nothing remains. The rank error is at
    most n / accuracy. All columns share one aggregate.
    """
    if columns is None:
        columns = numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for name in columns:
        q = F.percentile_approx(_valid(quoted(name), types[name]).cast("double"),
                                list(probabilities), accuracy)
        for i, p in enumerate(probabilities):
            structs.append(F.struct(F.lit(name).alias("column_name"),
                                    F.lit(float(p)).alias("probability"),
                                    q[i].alias("value")))
    return _rows(df, structs)


def mean_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n, mean) over values that are neither NULL nor NaN."""
    if columns is None:
        columns = numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for name in columns:
        v = _valid(quoted(name), types[name])
        structs.append(F.struct(F.lit(name).alias("column_name"), F.count(v).alias("n"),
                                F.avg(v).cast("double").alias("mean")))
    return _rows(df, structs)


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregates: the number of complete pairs, and Pearson's r, NULL below two pairs or without variance."""
    n = F.regr_count(y, x)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    # Rounding can carry |r| a hair past 1, so it is clamped (greatest and least skip NULL,
    # hence the clamp sits inside the condition).
    r = sxy / F.sqrt(sxx * syy)
    return n, F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None,
                       table_name: str | None = None) -> DataFrame:
    """Sample Pearson r for each unordered pair of columns, left before right in order.

    n counts rows where both values are neither NULL nor NaN; r is NULL when n < 2 or a
    variance is zero. One aggregate computes every pair.
    """
    if columns is None:
        columns = numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = {c: _valid(quoted(c), types[c]).cast("double") for c in columns}
    structs = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            n, r = pearson(vals[a], vals[b])
            parts = [F.lit(table_name).cast("string").alias("table_name")] if table_name is not None else []
            structs.append(F.struct(*parts, F.lit(a).alias("left_column"),
                                    F.lit(b).alias("right_column"),
                                    n.cast("bigint").alias("n"), r.alias("pearson")))
    if not structs:
        schema = "left_column string, right_column string, n bigint, pearson double"
        if table_name is not None:
            schema = "table_name string, " + schema
        return df.sparkSession.createDataFrame([], schema)
    return _rows(df, structs)


def cross_correlation(left: DataFrame, right: DataFrame, on: str,
                      left_columns: Sequence[str] | None = None,
                      right_columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r between each left column and each right column, rows aligned by key.

    Each side is first averaged per key (NULL and NaN ignored), so repeated keys count
    once; the sides are then inner-joined on the key.
    """
    if left_columns is None:
        left_columns = [c for c in numeric_columns(left) if c != on]
    if right_columns is None:
        right_columns = [c for c in numeric_columns(right) if c != on]

    def per_key(df, cols, tag):
        types = {f.name: f.dataType for f in df.schema.fields}
        return (df.where(quoted(on).isNotNull()).groupBy(quoted(on).alias("__key"))
                .agg(*[F.avg(_valid(quoted(c), types[c])).alias(f"{tag}{i}")
                       for i, c in enumerate(cols)]))

    joined = per_key(left, left_columns, "__l").join(per_key(right, right_columns, "__r"), "__key")
    structs = []
    for i, a in enumerate(left_columns):
        for j, b in enumerate(right_columns):
            n, r = pearson(F.col(f"__l{i}"), F.col(f"__r{j}"))
            structs.append(F.struct(F.lit(a).alias("left_column"), F.lit(b).alias("right_column"),
                                    n.cast("bigint").alias("n"), r.alias("pearson")))
    return _rows(joined, structs)


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregate expressions counting distinct values per column, NULL counting as one."""
    return [F.count_distinct(F.struct(quoted(c))).alias(c) for c in columns]


def count_by_key(df: DataFrame, key: str, counted: str | None = None, out: str = "n") -> DataFrame:
    """Per value of key (NULL a group), the number of non-NULL values of counted
    (the key itself by default, so the NULL group reports 0)."""
    counted = counted or key
    return df.groupBy(quoted(key)).agg(F.count(quoted(counted)).alias(out))


def group_medians(df: DataFrame, group: str | Sequence[str], value: str, out: str = "median",
                  count_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Exact median of value per group (mean of the two middle values for an even count).

    group is one column name or a list of them; each group column comes back by its name.
    NULL values are ignored; count_col, if given, receives the number of values.

    Values are first counted per (group, value), so repeated values shrink before any
    sort. A window over each whole group would sort a hot group's distinct values in one
    task, so the counted values are range-partitioned on (group, value) into buckets
    instead (spark.sql.shuffle.partitions by default), which splits a hot group across
    many tasks. Each bucket ranks its slice of a group locally; the counts of the group's
    earlier buckets come from a table with one row per (group, bucket). The bucketed rows
    are checkpointed once into the shared folder so every step sees the same bounds.
    """
    spark = df.sparkSession
    shared_folder(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [group] if isinstance(group, str) else list(group)
    g, v = F.struct(*[quoted(c) for c in groups]), quoted(value)
    counts = (df.where(v.isNotNull()).groupBy(g.alias("__g"), v.alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    ranged = (counts.repartitionByRange(buckets, "__g", "__v")
              .withColumn("__b", F.spark_partition_id()).checkpoint())
    per_bucket = ranged.groupBy("__g", "__b").agg(F.sum("__c").alias("__bc"))
    before = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("__g", "__b", F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__off"),
                                F.sum("__bc").over(Window.partitionBy("__g")).alias("__n"))
    local = Window.partitionBy("__g", "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.withColumn("__lcum", F.sum("__c").over(local)).join(offsets, ["__g", "__b"])
              .withColumn("__cum", F.col("__off") + F.col("__lcum")))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.ceil((F.col("__n") + 1) / 2)
    first_rank = F.col("__cum") - F.col("__c") + 1

    def holds(rank):
        return (first_rank <= rank) & (rank <= F.col("__cum"))

    result = ranked.groupBy("__g").agg(
        ((F.max(F.when(holds(lo), F.col("__v"))) + F.max(F.when(holds(hi), F.col("__v")))) / 2).alias(out),
        F.max("__n").alias("__n"))
    result = result.select(*[F.col("__g")[c].alias(c) for c in groups], out, "__n")
    if count_col is not None:
        return result.withColumnRenamed("__n", count_col)
    return result.drop("__n")
