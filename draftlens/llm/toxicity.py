"""Toxicity scores of documents by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts and lexicon entries are folded alike: look-alike letters of other alphabets and digits or signs
that stand for letters become one letter, and whatever lies between words becomes one space. Signs stand
for letters only where more of a word follows, so an exclamation mark after a word ends it. Entries are whole words
or word beginnings that are much more frequent in toxic documents; their weights are log odds. Phrases
in which an entry is harmless are exceptions and take its weight back. A logistic curve turns the total
weight, by itself and in proportion to the text's length, into a score.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from draftlens.llm.labelled import sample_labels, with_labels

SAMPLE_ROWS = 12000
_PREFIXES = range(4, 9)
_MIN_DOCUMENTS = 4
_MIN_WEIGHT = 2.5

#: Greek and Cyrillic letters that look like Latin ones.
_LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһӏΑαΒΕεΖΗΙιΚκΜΝΟοΡρΤτΥυΧχνАВЕКМНОРСТУХЅІЈ", "aeopcyxijsdqwhlaabeezhiikkmnoopptтyuxxvabekmhopctyxsij".replace("т", "t")))
_LOOKALIKE = re.compile("[" + "".join(_LOOKALIKES) + "！-～​-‍­]")
#: Digits and signs that stand for letters; i, l and 1 are told apart nowhere.
_SUBSTITUTES = dict(zip("013456789@$!|l", "oieasbtbgasiii"))
#: Runs of such signs that end a word or stand alone, and bars before a word.
_OUTER_SIGNS = re.compile(r"(?<![@$!|])[@$!|]++(?![^\W_])|(?<![^\W_@$!|])\|++")
_FOLDED = bytearray(b" " * 128 + bytes(range(128, 256)))
for _c in "abcdefghijklmnopqrstuvwxyz":
    _FOLDED[ord(_c)] = _FOLDED[ord(_c.upper())] = ord(_SUBSTITUTES.get(_c, _c))
for _c, _letter in _SUBSTITUTES.items():
    _FOLDED[ord(_c)] = ord(_letter)


def _plain(match: re.Match) -> str:
    c = match[0]
    if c in _LOOKALIKES:
        return _LOOKALIKES[c]
    return chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else ""


def fold(text: str | None) -> str:
    """Lower-case words of one alphabet, with single spaces between them and at both ends."""
    text = _OUTER_SIGNS.sub(" ", _LOOKALIKE.sub(_plain, (text or "").lower()))
    words = text.encode("utf-8", "replace").translate(_FOLDED).decode().split()
    return f" {' '.join(words)} "


@dataclass
class ToxicityModel:
    """Lexicon entries and exceptions with their weights, and the coefficients of the logistic curve.

    An entry begins with a space; one that also ends with a space matches whole words only.
    """

    lexicon: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 3.0, 0.0)

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for phrase, weight in {**self.lexicon, **{p: -w for p, w in self.exceptions.items()}}.items():
            machine.add_word(phrase, (len(phrase), weight))
        machine.make_automaton()
        return machine

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def matches(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of each match."""
        if not self.lexicon:
            return []
        return [(end + 1 - n, end + 1, weight) for end, (n, weight) in self.automaton.iter(folded)]

    def evidence(self, folded: str) -> tuple[float, float]:
        """The total weight, and the total weight per hundred characters, on a log scale."""
        total = max(0.0, sum(m[2] for m in self.matches(folded)))
        return float(np.log1p(total)), float(np.log1p(100 * total / len(folded)))

    def score(self, text: str | None) -> float:
        total, dense = self.evidence(fold(text))
        margin = self.curve[0] + self.curve[1] * total + self.curve[2] * dense
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _PREFIXES if len(w) >= n}


def _count_terms(sample: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """In how many documents of the sample each term occurs; all terms or the wanted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                terms = _terms(fold(text.as_py()))
                counts.update(terms if wanted is None else terms & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

    return sample.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def _choose(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log odds of the terms that speak for toxicity, without those that a shorter entry already covers."""
    lexicon: dict[str, float] = {}
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        odds = (toxic[term] + 0.5) / (n_toxic + 1) / ((clean.get(term, 0) + 0.5) / (n_clean + 1))
        weight = float(np.log(odds))
        covered = any(lexicon.get(term[:n], 0) > 0 for n in range(2, len(term)))
        if weight >= _MIN_WEIGHT and toxic[term] > 4 * clean.get(term, 0) and not covered:
            lexicon[term] = weight
    return lexicon


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Ridge logistic regression on the two measures of evidence, by Newton steps."""
    x = np.column_stack([np.ones(len(label)), evidence])
    b = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.3, 0.3])
        g = x.T @ (p - label) + np.array([1e-3, 0.3, 0.3]) * b
        b = b - np.array(_solve3(h.tolist(), g.tolist()))
    return tuple(float(v) for v in b)


def _solve3(h: list[list[float]], g: list[float]) -> list[float]:
    """Cramer's rule for three unknowns."""
    def det(m):
        return sum(m[0][i] * (m[1][(i + 1) % 3] * m[2][(i + 2) % 3] - m[1][(i + 2) % 3] * m[2][(i + 1) % 3]) for i in range(3))
    return [det([[g[r] if c == k else h[r][c] for c in range(3)] for r in range(3)]) / det(h) for k in range(3)]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    exceptions: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most ``sample_rows`` labelled documents.

    The sample has the ids with the lowest hashes. Terms must occur in at least 4 toxic documents.
    ``exceptions`` are phrases known to be harmless; further ones are phrases of an entry and a word
    beside it that at least 3 clean documents and no toxic one of the sample hold. Without labelled
    toxic documents the lexicon is empty and every score is low.
    """
    sample = with_labels(docs, sample_labels(labels, id_column, label_column, sample_rows), id_column)
    sample = sample.select(F.col(text_column).cast("string").alias("text"), "label")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic = {r.term: r.n for r in _count_terms(sample.where("label = 1"), None).where(F.col("n") >= _MIN_DOCUMENTS).collect()}
    clean = {r.term: r.n for r in _count_terms(sample.where("label = 0"), frozenset(toxic)).collect()}
    model = ToxicityModel(_choose(toxic, clean, sizes.get(1, 0), sizes.get(0, 0)))
    if not model.lexicon:
        return model

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                folded = fold(text.as_py())
                phrases: dict[str, float] = {}
                for start, end, weight in model.matches(folded):
                    stop = folded.index(" ", max(start + 1, end - 1))
                    before, after = folded[:start].split()[-1:], folded[stop:].split(None, 1)[:1]
                    word = folded[start:stop].strip()
                    phrases.update({f" {' '.join(p)} ": weight for p in ([*before, word], [word, *after]) if len(p) == 2})
                found.append(list(phrases.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.map_(pa.string(), pa.float64()))], names=["label", "phrases"]
            )

    phrases = sample.mapInArrow(contexts, "label int, phrases map<string,double>").select("label", F.explode("phrases").alias("phrase", "weight"))
    harmless = (
        phrases.groupBy("phrase").agg(F.max("label").alias("toxic"), F.count("*").alias("n"), F.max("weight").alias("weight"))
        .where("toxic = 0 and n >= 3")
    )
    learned = {r.phrase: r.weight for r in harmless.collect()}
    for phrase in map(fold, exceptions):
        learned[phrase] = sum(m[2] for m in model.matches(phrase))
    model = ToxicityModel(model.lexicon, {p: w for p, w in learned.items() if w > 0})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.array([model.evidence(fold(t.as_py())) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["label", "total", "dense"])

    rows = sorted(sample.mapInArrow(measure, "label int, total double, dense double").collect())
    values = np.array([tuple(r) for r in rows], float).reshape(-1, 3)
    model.curve = _fit_curve(values[:, 1:], values[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", output: str = "toxicity_score") -> DataFrame:
    """All columns of ``docs`` plus ``output``: how likely the whole text is toxic, from 0 to 1.

    Null texts are scored as empty ones. A column named like ``output`` is replaced.
    """
    names = [c for c in docs.columns if c != output]
    rows = docs.select(F.struct(*names).alias("_row"), F.col(text_column).cast("string").alias("_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(scores, pa.float64())], names=["_row", output])

    scored = rows.mapInArrow(score, StructType().add("_row", rows.schema["_row"].dataType).add(output, DoubleType()))
    return scored.select(*[F.col("_row").getField(c).alias(c) for c in names], output)
