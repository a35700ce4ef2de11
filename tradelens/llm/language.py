"""Language identification by words, with character n-grams for unseen words.

The model knows how often each frequent word occurs in each language. A word it has not seen is
scored by its longest character n-grams that are known in any language, falling back from
GRAM_LENGTHS[0] characters to single ones. A text gets the language with the highest summed
log probability over its words.

Everything a worker needs is a table of bounded size: the MODEL_WORDS most frequent words and
MODEL_GRAMS most frequent n-grams, counted over about DOCS_PER_LANGUAGE labelled documents of
each language. All documents are then scored, over their whole texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import keep, read, renamed, slices

DOCS_PER_LANGUAGE = 4000
MODEL_WORDS = 30_000
MODEL_GRAMS = 60_000
GRAM_LENGTHS = (5, 4, 3, 2, 1)
SMOOTHING = 0.5
UNKNOWN = "und"
MIN_SCORE = 0.3
MEMO_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def has_letter(words: list[str]) -> bool:
    """Whether any word has a letter; signs such as ½ and ² form words without one."""
    return any(c.isalpha() for word in words for c in word)


class Terms(NamedTuple):
    """The row of each term in a table of log probabilities with one column for each language."""

    rows: dict[str, int]
    logs: np.ndarray


class Model(NamedTuple):
    """Languages, and how likely each one is by word and by n-gram."""

    languages: list[str]
    words: Terms
    grams: Terms


def _normalized(logs: np.ndarray) -> np.ndarray:
    """Log weights shifted so that the probabilities in each row sum up to one."""
    logs = logs - logs.max(axis=1, keepdims=True)
    return logs - np.log(np.exp(logs).sum(axis=1, keepdims=True))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        counts: defaultdict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            counts[lang].update(_WORD.findall(text.lower()))
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "term", "n"])


def _most_frequent(counts: DataFrame, languages: list[str], limit: int) -> Terms:
    """Log probability of each language by term, for the `limit` most frequent terms."""
    per_language = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}")
                    for i, lang in enumerate(languages)]
    rows = (counts.groupBy("term").agg(F.sum("n").alias("n"), *per_language)
            .orderBy(F.desc("n"), "term").limit(limit).collect())
    if not rows:
        return Terms({}, np.zeros((0, len(languages))))
    table = np.array([r[2:] for r in rows], float) + SMOOTHING
    return Terms({r["term"]: i for i, r in enumerate(rows)}, _normalized(np.log(table / table.sum(axis=0))))


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from about docs_per_language documents of each language, chosen by a hash of their id.

    Rows with a NULL text or language teach nothing. Equally frequent terms enter the model in
    alphabetical order.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], Terms({}, np.zeros((0, 0))), Terms({}, np.zeros((0, 0))))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = keep(sample.select("lang", "text").mapInArrow(_count_words, "lang string, term string, n bigint")
                 .groupBy("lang", "term").agg(F.sum("n").alias("n")), "words")
    framed = F.concat(F.lit("<"), "term", F.lit(">"))
    grams = F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(framed) - (k - 1))),
                                            lambda i: F.substring(framed, i, k)) for k in GRAM_LENGTHS]))
    return Model(languages, _most_frequent(words, languages, MODEL_WORDS),
                 _most_frequent(words.select("lang", "n", F.explode(grams).alias("term")), languages, MODEL_GRAMS))


class Scorer:
    """Scores texts with a model, remembering the words it has met."""

    def __init__(self, model: Model):
        self.model, self.places, self.logs = model, {}, np.zeros((MEMO_WORDS, len(model.languages)))

    def word(self, word: str) -> np.ndarray:
        """Log probability of each language, given one word."""
        return self.logs[self._places([word])[0]]

    def text(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and the mean probability of that language over its words."""
        words = _WORD.findall((text or "").lower())
        if not self.model.languages or not has_letter(words):
            return UNKNOWN, 0.0
        total, mass = np.zeros(len(self.model.languages)), np.zeros(len(self.model.languages))
        for i in range(0, len(words), 10_000):
            logs = self.logs[self._places(words[i:i + 10_000])]
            total += logs.sum(axis=0)
            mass += np.exp(logs).sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], min(1.0, float(mass[best] / len(words)))

    def _places(self, words: list[str]) -> list[int]:
        found = list(map(self.places.get, words))
        if None in found:
            if len(self.places) + len(words) > MEMO_WORDS:
                self.places.clear()
            self._learn([w for w in dict.fromkeys(words) if w not in self.places])
            found = [self.places[w] for w in words]
        return found

    def _learn(self, words: list[str]) -> None:
        """Score new words together: by their own frequency, else by their longest known n-grams."""
        logs = np.zeros((len(words), len(self.model.languages)))
        known, known_rows = [], []
        backed, starts, lengths, gram_rows = [], [], [], []
        for i, word in enumerate(words):
            if (row := self.model.words.rows.get(word)) is not None:
                known.append(i)
                known_rows.append(row)
            elif grams := self._longest_grams(word):
                backed.append(i)
                starts.append(len(gram_rows))
                lengths.append(grams[0])
                gram_rows += grams[1]
        logs[known] = self.model.words.logs[known_rows]
        if backed:  # neighbouring n-grams share their characters, hence the division
            logs[backed] = np.add.reduceat(self.model.grams.logs[gram_rows], starts) / np.array(lengths)[:, None]
        first = len(self.places)
        self.logs[first:first + len(words)] = _normalized(logs)
        self.places.update(zip(words, range(first, first + len(words))))

    def _longest_grams(self, word: str) -> tuple[int, list[int]] | None:
        """The greatest length at which any n-gram of the word is known, and the rows of those n-grams."""
        framed, rows = f"<{word}>", self.model.grams.rows
        for k in GRAM_LENGTHS:
            found = [rows[g] for i in range(len(framed) - k + 1) if (g := framed[i:i + k]) in rows]
            if found:
                return k, found
        return None


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """docs with lang_pred and score: the language of each whole text, and how sure it is (0 to 1).

    A text that is NULL or has no letter is `und` with score 0. Between equally likely
    languages, the first in alphabetical order wins. Existing columns of these names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.text(t.as_py()) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*[f.name for f in kept], "lang_pred", "score"])

    schema = docs.select(*[F.col(f"`{f.name}`") for f in kept]).withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(scan, schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _with_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([has_letter(_WORD.findall(t.as_py() or "")) for t in batch.column("text")], pa.bool_()))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is recognised with at least min_score, with their own columns.

    The languages are learned from the labels in `lang`. If no document has both a label and a
    text, no language can be recognised, and only documents without letters are dropped.
    """
    model = train(docs)
    if not model.languages:
        return docs.mapInArrow(_with_letters, docs.schema)
    own, name = renamed(docs)
    known = identify(own, model, name["text"]).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return known.select(*own.columns).toDF(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one document in five is held out from training."""
    docs = read(spark, data_dir, "documents")
    model = train(docs.where(~_held_out()))
    return identify(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")
