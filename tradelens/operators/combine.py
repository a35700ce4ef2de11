"""Joins and unions with explicit handling of clashing and missing columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping repeats; absent columns are NULL.

    Columns of the first table come first, then new columns in order of appearance. Where
    inputs disagree on a column's type and one side is text, that column is read as text,
    so a number meeting a word never fails at run time.
    """
    if not dfs:
        raise ValueError("nothing to stack")
    types: dict[str, object] = {}
    for df in dfs:
        for f in df.schema.fields:
            if f.name in types and types[f.name] != f.dataType:
                if "string" in (types[f.name].simpleString(), f.dataType.simpleString()):
                    from pyspark.sql.types import StringType
                    types[f.name] = StringType()
            else:
                types.setdefault(f.name, f.dataType)
    out = None
    for df in dfs:
        cast = df.select(*[quoted(f.name).cast(types[f.name]).alias(f.name)
                           if types[f.name] != f.dataType else quoted(f.name)
                           for f in df.schema.fields])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out


def join_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                  suffix: str = "_right") -> DataFrame:
    """Equi-join on shared key names (kept once, from the left) and suffix clashing
    right-hand columns, so the result can be saved."""
    keys = list(on)
    rcols = []
    for c in right.columns:
        if c in keys:
            continue
        name = c + suffix if c in left.columns else c
        rcols.append(quoted(c).alias(name))
    r = right.select(*[quoted(k).alias("__key_" + k) for k in keys], *rcols)
    cond = None
    for k in keys:
        term = quoted(k) == F.col("__key_" + k)
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*["__key_" + k for k in keys])


def attach_lookup(df: DataFrame, lookup: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """df with the columns of lookup, which has one row for each value of key; NULL where it has none.

    One value of key may hold a large share of df. Its rows are dealt out to `salts` tasks by a hash of
    spread_by, and the lookup table, the smaller side, is repeated for each.
    """
    rows = df.withColumn("__salt", F.pmod(F.xxhash64(quoted(spread_by)), F.lit(salts)).cast("int"))
    repeated = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.join(repeated, [key, "__salt"], "left").drop("__salt")
