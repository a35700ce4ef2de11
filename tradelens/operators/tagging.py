"""Find dictionary terms in free text as a distributed join.

A term matches a text at a position when the text there equals the term as literal text,
ignoring case, with a word boundary just before and just after it. At a boundary exactly
one side is a word character (Unicode letter, digit or underscore), text edges counting as
non-word. This is what a regular expression \\b(?:t1|t2|...)\\b over escaped terms finds, but
one big alternation slows down with the dictionary size, so matching is a join instead:

1. Each distinct text is split where word and non-word characters meet. A match begins and
   ends on such a split, so it is always a run of whole segments.
2. The dictionary is split the same way. Only segments equal (ignoring case) to the first
   segment of some term can start a match; for each, the candidate runs have exactly the
   segment counts of the terms beginning with that segment.
3. The lower-cased runs are equi-joined to the lower-cased terms.

A text is cut into blocks of segments before its positions become rows, so a row carries its block
and a digest of the text, never the whole text. Work grows in proportion to text length and the number
of candidate positions, not with the dictionary size; only the length of the longest term reaches the driver. The dictionary side is joined like any
table, so Spark broadcasts it only while its measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import NON_WORD_CHAR, WORD_CHAR, quoted

# Matching runs, not the places between them, also keeps characters outside the basic plane whole.
SEGMENT = f"{WORD_CHAR}+|{NON_WORD_CHAR}+"
BLOCK = 64


def text_digest(c: Column) -> Column:
    """16 bytes that stand for a text where rows are moved; as hexadecimal digits they would take twice the room."""
    return F.unhex(F.md5(c))


def segments(c):
    """Array of alternating word and non-word runs of a text."""
    return F.regexp_extract_all(c, F.lit(SEGMENT), F.lit(0))


def build_dictionary(df: DataFrame, column: str, out: str = "term") -> DataFrame:
    """Distinct non-empty values of a column, compared exactly, as a one-column table."""
    c = quoted(column)
    return df.where(c.isNotNull() & (c != "")).select(c.alias(out)).distinct()


def _prepared_terms(dictionary: DataFrame, term_col: str) -> DataFrame:
    t = quoted(term_col)
    return (dictionary.where(t.isNotNull() & (t != ""))
            .select(t.alias("term"))
            .withColumn("_segs", segments(F.col("term")))
            .select("term",
                    F.lower(F.col("term")).alias("term_key"),
                    F.lower(F.col("_segs")[0]).alias("first_key"),
                    F.size("_segs").alias("n_segs")))


def _keyed(texts: DataFrame, text_col: str) -> DataFrame:
    """The distinct texts, without NULL and '', each with a digest that stands for it.

    They are dealt out by the digest, so that what is found in a text is in the same task as the text. The
    number of tasks is given, as Spark would merge small ones without knowing how much is found in them.
    """
    tx, tasks = quoted(text_col), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.where(tx != "").select(tx.alias("text")).distinct().withColumn("key", text_digest(F.col("text"))).repartition(tasks, "key")


def _blocks(keyed: DataFrame, size: int) -> DataFrame:
    """Each text in blocks of `size` segments, with the next block behind: key, first, start, segs, final and edges.

    first and start place the block in segments and characters; final tells whether segs reaches the
    end of the text, and edges whether the text begins and ends with a word character.
    """
    cut = keyed.select(
        "key", F.array(F.col("text").rlike("^" + WORD_CHAR), F.col("text").rlike(WORD_CHAR + r"\z")).alias("edges"),
        F.regexp_extract_all("text", F.lit(f"(?:{WORD_CHAR}++|{NON_WORD_CHAR}++){{1,{size}}}+"), F.lit(0)).alias("blocks"))
    starts = F.aggregate("blocks", F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + F.length(b))))
    placed = cut.select("key", "edges", "blocks", starts.alias("starts"))
    # Two uses of starts keep Spark from computing it anew for each block.
    rows = F.transform("blocks", lambda b, i: F.struct(
        (i * size).alias("first"), F.when(i < F.size("starts"), F.get("starts", i)).alias("start"),
        F.concat(b, F.coalesce(F.get("blocks", i + 1), F.lit(""))).alias("block"), (i + 2 >= F.size("blocks")).alias("final")))
    return placed.select("key", "edges", F.inline(rows)).select("key", "edges", "first", "start", "final", segments(F.col("block")).alias("segs"))


def _mentions(keyed: DataFrame, dictionary: DataFrame, term_col: str) -> DataFrame:
    """(key, start, term, matched): every occurrence of a dictionary term, the text given by its digest."""
    terms = _prepared_terms(dictionary, term_col)
    starts = terms.select("first_key", "n_segs").distinct()
    size = max(BLOCK, terms.agg(F.max("n_segs")).first()[0] or 1)
    positions = _blocks(keyed, size).select("*", F.posexplode(F.slice("segs", 1, size)).alias("i", "seg"))
    end = F.col("i") + F.col("n_segs")
    runs = (positions.join(starts, F.lower(F.col("seg")) == starts.first_key)
            .where(end <= F.size("segs"))
            # A run at an edge of the text needs a word there; elsewhere segments take turns.
            .where((F.col("first") + F.col("i") > 0) | F.col("edges")[0])
            .where(~F.col("final") | (end < F.size("segs")) | F.col("edges")[1])
            .select("key", (F.col("start") + F.length(F.array_join(F.slice("segs", F.lit(1), F.col("i")), "")) + 1).cast("int").alias("start"),
                    F.array_join(F.slice("segs", F.col("i") + 1, F.col("n_segs")), "").alias("matched")))
    return runs.join(terms, F.lower(F.col("matched")) == terms.term_key).select("key", "start", "term", "matched")


def mentions_by_text(texts: DataFrame, text_col: str, dictionary: DataFrame, term_col: str = "term") -> DataFrame:
    """(text, mentions): each distinct text that holds a dictionary term, with all its occurrences (start, term, matched).

    A long text can hold hundreds of terms. It is stored once here, not with each of them.
    """
    keyed = _keyed(texts, text_col)
    found = (_mentions(keyed, dictionary, term_col).groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "term", "matched"))).alias("mentions")))
    return found.join(keyed, "key").select("text", "mentions")


def find_term_mentions(texts: DataFrame, text_col: str, dictionary: DataFrame,
                       term_col: str = "term") -> DataFrame:
    """Every (text, start, term, matched) occurrence of a dictionary term in a text.

    texts is reduced to its distinct non-NULL values of text_col first. start is the
    1-based character position; matched is the text's own spelling; term is the dictionary
    spelling, so terms that differ only in case each give a row. Matches may overlap.
    """
    return mentions_by_text(texts, text_col, dictionary, term_col).select("text", F.inline("mentions"))


def _order(start: Column, term: Column, tie: str) -> Column:
    if tie == "dictionary":
        return F.struct(start.alias("start"), term.alias("term"))
    if tie == "longest":
        return F.struct(start.alias("start"), (-F.length(term)).alias("neg_len"), term.alias("term"))
    raise ValueError("tie must be 'dictionary' or 'longest'")


def first_of_mentions(found: DataFrame, text_col: str = "text", out_col: str = "first_term", tie: str = "dictionary") -> DataFrame:
    """(text_col, out_col): the first_mentions of texts whose mentions_by_text are known."""
    ordered = F.transform("mentions", lambda m: F.struct(_order(m["start"], m["term"], tie).alias("order"), m["matched"].alias("matched")))
    return found.select(quoted(text_col), F.array_min(ordered)["matched"].alias(out_col))


def first_mentions(texts: DataFrame, text_col: str, dictionary: DataFrame,
                   out_col: str = "first_term", term_col: str = "term",
                   tie: str = "dictionary") -> DataFrame:
    """(text_col, out_col) per distinct text holding a term: its leftmost term, as spelt there.

    At one start position the term first in code-point order wins (tie='dictionary'), or
    the longest term, then the first in code-point order (tie='longest').
    """
    keyed = _keyed(texts, text_col)
    order = _order(F.col("start"), F.col("term"), tie)
    first = _mentions(keyed, dictionary, term_col).groupBy("key").agg(F.min_by("matched", order).alias(out_col))
    return first.join(keyed, "key").select(F.col("text").alias(text_col), out_col)


def attach_first_term(df: DataFrame, text_col: str, first: DataFrame, first_col: str,
                      out_col: str) -> DataFrame:
    """Join first-term results back to every row of df by its text; NULL where none.

    Rows with NULL text never enter the join, so they cannot pile up in one shuffle
    partition; the join is a left join, so every input row is kept once. Rows meet by a digest of
    the text, so a text moves only if the result has it.
    """
    tx = quoted(text_col)
    right = first.select(text_digest(tx).alias("__tag_key"), quoted(first_col).alias("__tag_first"))
    with_text = df.where(tx.isNotNull()).withColumn("__tag_key", text_digest(tx))
    tagged = with_text.join(right, "__tag_key", "left").drop("__tag_key").withColumnRenamed("__tag_first", out_col)
    no_text = df.where(tx.isNull()).withColumn(out_col, F.lit(None).cast("string"))
    return tagged.unionByName(no_text)


def extract_first_term(df: DataFrame, text_col: str, dictionary: DataFrame, out_col: str,
                       term_col: str = "term", tie: str = "dictionary") -> DataFrame:
    """Add out_col: the leftmost dictionary term in text_col, spelt as in the text.

    NULL text, an empty dictionary or no match give NULL. Every input row is kept. Texts
    are matched once per distinct value and the results joined back on the text.
    """
    first = first_mentions(df, text_col, dictionary, "__first", term_col, tie)
    return attach_first_term(df, text_col, first, "__first", out_col)
