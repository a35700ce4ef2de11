"""Personal data in texts, by weak supervision over native Spark expressions.

Candidates come from patterns: strict ones, whose matches that pass a check are always reported,
and loose ones for common variants, such as a national phone number or a spelled-out address.
Four labelers vote on each candidate: the pattern with its check, a gazetteer of known prefixes and
endings, the words before it, and the characters around it. Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is, and a logistic classifier is
trained on the resulting probabilities. Candidates that it accepts are reported as well.

Texts are only touched by Spark's own functions. What reaches the driver is one count for each
combination of kind and votes, a few hundred rows at most for any corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read

KINDS = ("email", "ip", "card", "phone")
BEFORE = 30
ACCEPT = 0.5
EM_ROUNDS = 50
LABELERS = ("check", "gazetteer", "context", "border")


class Source(NamedTuple):
    """A pattern of one kind. Look-behinds keep a scan linear in long runs of equal characters."""

    kind: str
    strict: bool
    needs: str
    pattern: str


SOURCES = (
    Source("email", True, "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Source("ip", True, ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Source("card", True, "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"),
    Source("phone", True, "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
    Source("email", False, "at", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
                                 r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++"),
    Source("phone", False, "-", r"(?<![0-9+.-])(?<!\+[0-9]{1,3}\x20?)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])"),
)

# Gazetteers: endings of mail domains, prefixes of card issuers and country codes, and address
# ranges that belong to no person.
MAIL_ENDINGS = r"(?i)[.\x20)\]](com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|us|ca)$"
CARD_PREFIXES = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
PHONE_PREFIXES = r"^(1|3[0-469]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"
SHARED_ADDRESSES = r"^(0|10|127|169\.254|192\.168|2[2-5][0-9])\."
# Words before a candidate that speak for its kind, and words that speak for another number.
HINTS = {"email": "mail|contact|write", "ip": r"\bip\b|host|login|client", "card": "card|visa|credit|payment",
         "phone": "phone|tel|call|mobile|fax"}
COUNTER_HINTS = r"version|release|isbn|issn|order|serial|invoice|\bno\."


def _matches(i: int, source: Source) -> Column:
    """The matches of one pattern, each with the length of the text since the last one and its surroundings."""
    pieces = F.col(f"pieces{i}")
    found = F.transform(F.col(f"found{i}"), lambda match, k: F.struct(
        F.lit(i).alias("source"), k.alias("at"), F.lit(source.kind).alias("kind"), F.lit(source.strict).alias("strict"),
        F.length(F.get(pieces, k)).alias("gap"), match.alias("match"),
        F.lower(F.right(F.get(pieces, k), F.lit(BEFORE))).alias("before"), F.left(F.get(pieces, k + 1), F.lit(1)).alias("after")))
    return F.coalesce(found, F.array().cast("array<struct<source:int,at:int,kind:string,strict:boolean,gap:int,match:string,"
                                            "before:string,after:string>>"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    back = F.reverse(digits)
    worth = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(worth, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _judged() -> list[Column]:
    """For a candidate in its own row: the verdict of the strict rule and the votes of all labelers."""
    span = {name: F.col(name) for name in ("kind", "match", "strict", "before", "after")}
    kind, match = span["kind"], span["match"]
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    passes = (F.when(kind == "email", True)
              .when(kind == "ip", F.forall(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 4)
                                           & (F.right(part, F.lit(3)).try_cast("int") <= 255)))
              .when(kind == "card", size.between(12, 19) & _luhn(digits))
              .otherwise(size.between(9, 15)))
    base = span["strict"] & passes
    known = (F.when(kind == "email", _vote(match.rlike(MAIL_ENDINGS), F.lit(True)))
             .when(kind == "ip", _vote(F.lit(False), match.rlike(SHARED_ADDRESSES)))
             .when(kind == "card", _vote(digits.rlike(CARD_PREFIXES), F.lit(True)))
             .otherwise(_vote(match.startswith("+") & digits.rlike(PHONE_PREFIXES), F.lit(False))))
    hint = F.lit(False)
    for name, words in HINTS.items():
        hint = hint | ((kind == name) & span["before"].rlike(words))
    glued = F.concat(F.right(span["before"], F.lit(1)), F.lit(" "), span["after"]).rlike("[A-Za-z0-9]")
    return [base.alias("base"), F.when(span["strict"], _vote(passes, F.lit(True))).otherwise(0).alias("check"), known.alias("gazetteer"),
            _vote(hint, span["before"].rlike(COUNTER_HINTS)).alias("context"), _vote(~glued, F.lit(True)).alias("border")]


def candidates(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The numbered rows (row, id), and one row (row, kind, start, end, base, votes) for each candidate.

    Pieces of text and matches take turns, so a running sum of their lengths places each match;
    the work grows with the text and the number of matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # A cheap search for a needed character comes before each pattern.
    found = rows.select("*", *[F.when(F.contains("text", F.lit(s.needs)), F.regexp_extract_all("text", F.lit(s.pattern), F.lit(0)))
                               .alias(f"found{i}") for i, s in enumerate(SOURCES)])
    cut = found.select("id", *[F.col(f"found{i}") for i in range(len(SOURCES))],
                       *[F.when(F.size(f"found{i}") > 0, F.split("text", s.pattern, -1)).alias(f"pieces{i}") for i, s in enumerate(SOURCES)])
    stored = keep(cut.select(F.monotonically_increasing_id().alias("row"), "id",
                             F.concat(*[_matches(i, s) for i, s in enumerate(SOURCES)]).alias("matches")), "matches")
    so_far = Window.partitionBy("row", "source").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = (stored.where(F.size("matches") > 0).select("row", F.inline("matches"))
              .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int")))
    spans = placed.select("row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", *_judged())
    return stored.select("row", "id"), keep(spans, "candidates")


def estimate(patterns: list[tuple[str, tuple[int, ...], int]]) -> list[float]:
    """The probability that candidates with these votes are personal data, by expectation-maximisation.

    Each pattern is a kind, its votes (1, 0 or -1 by labeler) and a count. Labelers are taken as
    independent given the truth, and a labeler that abstains says nothing; the start is the mean
    vote, and all counts are smoothed.
    """
    truth = [min(0.95, max(0.05, 0.5 + sum(votes) / (2 * len(votes)))) for _, votes, _ in patterns]
    for _ in range(EM_ROUNDS if patterns else 0):
        share = {kind: [1.0, 1.0] for kind, _, _ in patterns}
        says = [[{1: 1.0, -1: 2.0}, {1: 2.0, -1: 1.0}] for _ in patterns[0][1]]
        for (kind, votes, n), p in zip(patterns, truth):
            for y, weight in ((0, n * (1 - p)), (1, n * p)):
                share[kind][y] += weight
                for labeler, vote in zip(says, votes):
                    if vote:
                        labeler[y][vote] += weight
        for i, (kind, votes, _) in enumerate(patterns):
            odds = math.log(share[kind][1] / share[kind][0])
            for labeler, vote in zip(says, votes):
                odds += 0 if not vote else math.log(labeler[1][vote] / sum(labeler[1].values())) - math.log(labeler[0][vote] / sum(labeler[0].values()))
            truth[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def train_classifier(patterns: list[tuple[str, tuple[int, ...], int]], truth: list[float], rounds: int = 300) -> list[float]:
    """Weights of a logistic classifier: one for each kind, then one for each labeler's vote."""
    rows = [([float(kind == k) for k in KINDS] + [float(v) for v in votes], math.sqrt(n), p) for (kind, votes, n), p in zip(patterns, truth)]
    weights, total = [0.0] * (len(KINDS) + len(LABELERS)), sum(r[1] for r in rows)
    for _ in range(rounds if rows else 0):
        slope = [0.01 * w for w in weights]
        for x, n, p in rows:
            miss = n / total * (1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - p)
            slope = [s + miss * a for s, a in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): for each row, its personal data as kind, start, end, base and score.

    Positions count code points, the end excluded; `base` marks matches of a strict rule, which are
    always kept. A NULL or empty text has none. Repeated rows stay repeated; other columns are ignored.
    """
    rows, found = candidates(docs, id_col, text_col)
    counts = found.groupBy("kind", *LABELERS).count().orderBy("kind", *LABELERS).collect()
    patterns = [(r["kind"], tuple(r[name] for name in LABELERS), r["count"]) for r in counts]
    weights = train_classifier(patterns, estimate(patterns))
    total = F.lit(0.0)
    for kind, weight in zip(KINDS, weights):
        total = total + F.when(F.col("kind") == kind, weight).otherwise(0.0)
    for name, weight in zip(LABELERS, weights[len(KINDS):]):
        total = total + F.col(name) * weight
    accepted = found.withColumn("score", 1 / (1 + F.exp(-total))).where(F.col("base") | (F.col("score") > ACCEPT))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place")
    grouped = (accepted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", place, "end", "kind", "base", "score"))).alias("spans"))
               .select("row", F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "base", "score")]))
                       .alias("spans")))
    none = F.array().cast(grouped.schema["spans"].dataType)
    return rows.join(grouped, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest for the strict rules, and all spans."""
    found = personal_spans(read(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
