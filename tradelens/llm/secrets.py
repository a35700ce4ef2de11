"""Secrets in texts, found by one automaton for all rules.

The rules are compiled once into a deterministic automaton (see `automaton`), which reads
every byte of a text once whatever the number of rules. Matches that fail a rule's own check,
such as a value that is too short, are dropped and not tried again from a later start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.automaton import Automaton
from tradelens.llm.common import read, slices

BASE_KINDS = ("assign", "access", "hex")


class Rule(NamedTuple):
    kind: str
    pattern: str
    any_case: bool = False
    least: int = 0
    group: int = 0


# Fixed prefixes are those that the issuers of such keys document.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)


@cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[re.Pattern]]:
    return (Automaton([(r.pattern, r.any_case) for r in rules]),
            [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules])


def find_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """For each text, its secrets as kind, start and end in code points, by start and then rule."""
    automaton, checks = _compiled(rules)
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    out = []
    for data, found in zip(encoded, automaton.matches(encoded)):
        spans, chars, at = [], 0, 0
        for start, rule, end in sorted((s, r, e) for r, s, e in found):
            match = data[start:end].decode("ascii")
            chars, at = chars + len(data[at:start].decode("utf-8", "surrogatepass")), start
            if len(checks[rule].fullmatch(match)[rules[rule].group]) >= rules[rule].least:
                spans.append({"kind": rules[rule].kind, "start": chars, "end": chars + end - start})
        out.append(spans)
    return out


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, secrets): for each row, the secrets in its text as kind, start and end (exclusive).

    Positions count code points. A NULL or empty text has none. Other columns are ignored.
    """
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = find_secrets([t or "" for t in part.column("text").to_pylist()], rules)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, shape)], [id_col, "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"{id_col} {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>"))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the three basic kinds, and all spans."""
    found = secret_spans(read(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
