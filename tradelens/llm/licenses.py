"""License mentions in texts, by ordered signature rules over native Spark expressions.

A rule is a regular expression over the words of a text, joined by single spaces. The rules are the
licenses below in each of the usual wordings, and the plain phrases. Every rule names the start of a
word that all its matches contain; it is tried only on texts that have such a word, so most texts meet
no rule at all.

Detections overlap: `CC BY` lies within `CC BY-NC`, and a name within the sentence that grants the
license. A detection is dropped if its words lie within those of another one whose wording says at
least as much; of equal ones, the first rule wins. Matches of the plain phrases always stay.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read

# Between words: every ASCII character but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"


class Rule(NamedTuple):
    """A signature: the start of a needed word, the pattern, its label, its tier (1 says most), and whether it always stays."""

    keyword: str
    pattern: str
    label: str
    tier: int
    base: bool = False


PHRASES = (
    Rule("licen", "under the mit license", "mit", 1, True),
    Rule("apache", "apache license version 2", "apache-2", 1, True),
    Rule("cc", "cc by nc", "cc-by-nc", 1, True),
)

# How a text refers to a license, from a grant to the bare name.
WORDINGS = (
    (1, "spdx licen[sc]e identifier {}"),
    (1, "(?:licen[sc]ed|released|distributed|published|available|provided|covered)(?: to you)? under (?:the )?(?:terms of )?(?:the )?{}"),
    (2, "(?:subject to|governed by|terms of|under) (?:the )?{}"),
    (2, "licen[sc]e(?:s|d)?(?: is| are| as| type| name)? {}"),
    (3, "{}"),
)

# Label, the start of a word in every form of the name, and the name as words. V stands for `version` or `v`.
NAMES = (
    ("mit", "licen", "(?:mit|expat)(?: x11)? licen[sc]e"),
    ("apache-1.1", "apache", "apache(?: software)?(?: licen[sc]e)? V1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[sc]e)? V2(?: 0)?"),
    ("gpl", "gnu", "gnu general public licen[sc]e"),
    ("gpl-2", "gnu", "gnu general public licen[sc]e V2(?: 0)?"),
    ("gpl-3", "gnu", "gnu general public licen[sc]e V3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?V2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?V3(?: 0)?"),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public licen[sc]e"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[sc]e V2 1"),
    ("lgpl-3", "gnu", "gnu lesser general public licen[sc]e V3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?V2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?V3(?: 0)?"),
    ("agpl-3", "gnu", "gnu affero general public licen[sc]e(?: V3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?V3(?: 0)?"),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e(?: V1 [123])?"),
    ("bsd", "bsd", "bsd licen[sc]e"),
    ("bsd-2-clause", "bsd", "(?:2 clause |simplified |freebsd )bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "(?:3 clause |new |modified )bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: licen[sc]e)?"),
    ("isc", "licen", "isc licen[sc]e"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e V1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e(?: V2(?: 0)?)?"),
    ("mpl-2", "mpl", "mpl V2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[sc]e V1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[sc]e V2(?: 0)?"),
    ("cddl-1", "common", "common development and distribution licen[sc]e(?: V1(?: [01])?)?"),
    ("eupl-1.2", "european", "european union public licen[sc]e(?: V1 2)?"),
    ("boost-1", "boost", "boost software licen[sc]e(?: V1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic licen[sc]e(?: V2(?: 0)?)?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicen", "unlicen[sc]e"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python software foundation licen[sc]e(?: V2)?"),
    ("php-3", "php", "php licen[sc]e(?: V3(?: 01)?)?"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("ncsa", "licen", "(?:university of illinois )?ncsa open source licen[sc]e"),
    ("osl-3", "licen", "open software licen[sc]e V3(?: 0)?"),
    ("afl-3", "academic", "academic free licen[sc]e V3(?: 0)?"),
    ("ofl-1.1", "licen", "(?:sil )?open font licen[sc]e(?: V1 1)?"),
    ("cecill-2.1", "cecill", "cecill(?: V2 1)?"),
    ("odbl-1", "licen", "open(?: data commons open)? database licen[sc]e(?: V1(?: 0)?)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "creative", "creative commons attribution"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)

RULES = PHRASES + tuple(Rule(keyword, wording.format(name.replace("V", "(?:v(?:ersion)? ?)?")), label, tier)
                        for label, keyword, name in NAMES for tier, wording in WORDINGS)

TIERS = (1, 2, 3)
CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.5}


def _spaces(text):
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = json.dumps([{"rule": i, **r._asdict(), "pattern": f"(?i)(?<![^ ]){r.pattern}(?![^ ])"} for i, r in enumerate(rules)])
    shape = "array<struct<rule:int,keyword:string,pattern:string,label:string,tier:int,base:boolean>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), shape)))


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, n_words, mentions): for each row its licenses, as start, end, label, tier and base.

    Positions count words from 0, the end excluded. A word is a run of ASCII letters and digits and of
    characters outside ASCII. A NULL or empty text has no words. Repeated rows stay repeated; other
    columns are ignored. Tiers are 1 to 3.
    """
    spark = docs.sparkSession
    keywords = "|".join(sorted({r.keyword for r in rules}, reverse=True))  # a longer keyword before its own start
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.regexp_extract_all("text", F.lit(rf"(?i)(?<![0-9A-Za-z\x80-\x{{10FFFF}}])(?:{keywords})"), F.lit(0))
    scanned = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
               .select("id", "text", found.alias("found"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words")))
    words = F.trim(F.regexp_replace("text", GAP, " "))
    rows = keep(scanned.select(F.monotonically_increasing_id().alias("row"), "id", "n_words",
                               F.array_distinct(F.transform("found", F.lower)).alias("keywords"),
                               F.when(F.size("found") > 0, words).alias("words")), "license-words")
    tried = (rows.where("words is not null").select("row", "words", F.explode("keywords").alias("keyword"))
             .join(F.broadcast(_rule_table(spark, rules)), "keyword").where("words rlike pattern"))
    cut = tried.select("*", F.regexp_extract_all("words", F.col("pattern"), F.lit(0)).alias("matches"),
                       F.split("words", F.col("pattern"), -1).alias("pieces"))
    # Pieces of text and matches take turns, so a running sum of their spaces places each match.
    placed = cut.select("row", "rule", "label", "tier", "base", F.inline(F.transform("matches", lambda match, k: F.struct(
        k.alias("at"), _spaces(F.get("pieces", k)).alias("gap"), _spaces(match).alias("inner")))))
    so_far = Window.partitionBy("row", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (placed.withColumn("last", F.sum(F.col("gap") + F.col("inner")).over(so_far))
             .select("row", "rule", "label", "tier", "base", (F.col("last") - F.col("inner")).alias("start"), (F.col("last") + 1).alias("end")))
    # In this order, whatever contains a detection comes before it.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "tier", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = {t: F.max(F.when(F.col("tier") <= t, F.col("end"))).over(before) for t in TIERS}
    covering = F.coalesce(*[F.when(F.col("tier") == t, reach[t]) for t in TIERS], F.lit(0))
    mentions = (spans.withColumn("covered", covering >= F.col("end")).where("base or not covered").groupBy("row")
                .agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "tier", "base"))).alias("mentions")))
    none = F.array().cast(mentions.schema["mentions"].dataType)
    return (rows.select("row", "id", "n_words").join(mentions, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("mentions", none).alias("mentions")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document: where the plain phrases stand, all labels, and how sure the best one is."""
    base = F.filter("mentions", lambda m: m["base"])
    found = license_mentions(read(spark, data_dir, "documents")).select("*", base.alias("places"))
    starts = F.transform("places", lambda m: m["start"])

    def labels(mentions):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(mentions, lambda m: m["label"]))), ",")

    best = F.array_min(F.transform("mentions", lambda m: m["tier"]))
    score = F.coalesce(*[F.when(best == t, F.lit(CONFIDENCE[t])) for t in TIERS], F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"), labels("places").alias("base_labels"),
                        labels("mentions").alias("labels"), score.alias("score"))
