"""Column-level helpers: safe names, missing-value tests, normalised keys and UTC times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters deleted from column names; a space becomes an underscore.
NAME_DELETED_CHARS = ("(", ")", ",", ";", "{", "}", "\n", "\t")

# Layout of crawl times as the crawler writes them (UTC).
CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A Unicode word character: letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def clean_name(name: str) -> str:
    """Column name with the unsafe characters removed and spaces turned into underscores."""
    for ch in NAME_DELETED_CHARS:
        name = name.replace(ch, "")
    return name.replace(" ", "_")


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(df: DataFrame, name: str, match: str = "substring") -> Column:
    """True when a cell counts as missing.

    Strings: NULL, '', text reading as a NaN number, or text containing 'None' or 'null'
    (case-sensitive; match='exact' asks for equality instead of containment).
    Floats and doubles: NULL or NaN. Any other type: NULL.
    """
    c = quoted(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        if match == "exact":
            sentinel = c.isin("None", "null")
        else:
            sentinel = c.contains("None") | c.contains("null")
        as_number = F.expr(f"try_cast(`{name.replace('`', '``')}` AS DOUBLE)")
        return c.isNull() | (c == "") | sentinel | F.coalesce(F.isnan(as_number), F.lit(False))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def recode_values(c: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map listed values to new ones; everything else, NULL included, becomes the default."""
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    default_col = F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def decimal_text(c: Column) -> Column:
    """A floating-point value as plain decimal text: 0.0006 rather than 6.0E-4.

    Spark writes doubles below 1e-3 or from 1e7 up in scientific notation; those are
    rewritten with the point moved, keeping every significant digit. Other values, NaN and
    the infinities keep Spark's text.
    """
    s = c.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).cast("int")
    significant = F.regexp_replace(digits, "0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), significant)
    whole = exp + 1
    large = F.when(F.length(significant) <= whole,
                   F.concat(sign, F.rpad(significant, whole, "0"), F.lit(".0"))).otherwise(
        F.concat(sign, F.substring(significant, F.lit(1), whole), F.lit("."),
                 F.substring(significant, whole + 1, F.lit(1 << 20))))
    return F.when(~s.rlike(sci), s).when(exp < 0, small).otherwise(large)


def utc_time(c: Column) -> Column:
    """Parse crawl time text as a UTC timestamp, whatever the session's time zone; NULL when NULL or unreadable."""
    return F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(CRAWL_TIME_FORMAT + " XXX"))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp; to_date would give that of the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The start of a timestamp's hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def seller_key(c: Column) -> Column:
    """Seller handle trimmed of white space at both ends and lower-cased; NULL when blank."""
    key = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def spaced_key(c: Column) -> Column:
    """Text trimmed, lower-cased and with runs of white space made one space."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def title_words(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode word characters in a text (empty for NULL)."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD_CHAR + "+"), 0)


ANIMAL_LABELS = ("a real animal", "an animal body part")
"""Fine upstream labels that mark an advert for a real animal or a part of one."""

PRODUCT_LABELS = ("a real animal", "an animal body part", "a toy", "a picture or print", "not an animal product")
"""The five fine labels the upstream classifier emits, in lower case."""


def is_animal_label(label_product: Column) -> Column:
    """Fine label, lower-cased, names a real animal or an animal body part."""
    return F.coalesce(F.lower(label_product).isin(*ANIMAL_LABELS), F.lit(False))
