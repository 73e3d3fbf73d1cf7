"""Quality scores of documents by a factorisation machine.

A document is a sparse vector of hashed words, binned structure statistics (repetition, case, symbols,
line and word lengths) and binned metadata. Every feature has a weight and a short vector, and any two
features interact through the product of their vectors. All interactions of a document are summed in
linear time as half of "the square of the sum less the sum of the squares".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from draftlens.llm.labelled import sample_labels, with_labels
from draftlens.llm.textbytes import NOT_SPACE, RollingHash, TextChunk, byte_class, text_chunks, word_spans

WORD_BITS = 15
BINS = 24
SAMPLE_ROWS = 8000
_UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = byte_class("0123456789")
_BREAK = byte_class("\n")
_STOP = byte_class(".,;:?")
_SYMBOL = byte_class("!\"#$%&'()*+-/<=>@[\\]^_`{|}~")
_STATISTICS = 10


def _share_bins(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Shares in bins that are finer near zero."""
    share = part / np.maximum(whole, 1)
    return np.minimum((np.sqrt(np.clip(share, 0, 1)) * (BINS - 1)).astype(np.int64), BINS - 1)


def _log_bins(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(values, 0) + 1.0).astype(np.int64), BINS - 1)


def _features(chunk: TextChunk, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of every non-zero feature, in order of the texts."""
    starts, ends, firsts = word_spans(chunk, NOT_SPACE)
    words = np.diff(firsts)
    size = np.diff(chunk.offsets)
    hashes = RollingHash(chunk.data, fold_case=True).spans(starts, ends)
    text = np.repeat(np.arange(len(chunk)), words)
    bucket = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    found, counts = np.unique((text << WORD_BITS) | bucket, return_counts=True)
    owner, word = found >> WORD_BITS, found & ((1 << WORD_BITS) - 1)
    value = np.sqrt(counts / np.maximum(words, 1)[owner])

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][bounds])

    def count(table: np.ndarray) -> np.ndarray:
        return per_text(table[chunk.data], chunk.offsets)

    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] if len(hashes) else np.zeros(0, bool)
    most = np.zeros(len(chunk), np.int64)
    np.maximum.at(most, owner, counts)
    bins = [
        _log_bins(size), _log_bins(words), _share_bins(count(_UPPER), size), _share_bins(count(_DIGIT), size),
        _share_bins(count(_SYMBOL), size), _share_bins(count(_STOP), words), _share_bins(count(_BREAK), words),
        _share_bins(per_text(again, firsts), words), _share_bins(np.bincount(owner, minlength=len(chunk)), words),
        _share_bins(most, words), *metadata,
    ]
    dense = np.stack([(1 << WORD_BITS) + i * BINS + b for i, b in enumerate(bins)], axis=1)
    rows = np.r_[owner, np.repeat(np.arange(len(chunk)), len(bins))]
    order = np.argsort(rows, kind="stable")
    return rows[order], np.r_[word, dense.ravel()][order], np.r_[value, np.full(dense.size, 0.5)][order]


@dataclass
class FactorisationMachine:
    """Weights of a fitted model: bias, one weight per feature, one vector per feature."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def margins(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        scaled = self.vector[feature] * value[:, None]
        bounds = np.searchsorted(row, np.arange(n))
        sums = np.add.reduceat(scaled, bounds, axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), bounds)
        linear = np.add.reduceat(self.weight[feature] * value, bounds)
        return self.bias + linear + 0.5 * (np.einsum("ij,ij->i", sums, sums) - squares)

    @classmethod
    def fit(
        cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, features: int,
        rank: int = 6, epochs: int = 12, batch: int = 256, rate: float = 0.08, penalty: float = 1e-4,
    ) -> FactorisationMachine:
        """Minimise the log loss by adaptive gradient steps over shuffled batches."""
        rng = np.random.default_rng(7)
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        model = cls(float(np.log(share / (1 - share))), np.zeros(features), rng.normal(0, 0.05, (features, rank)))
        seen = np.full((features, rank + 1), 1e-3)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                row = np.repeat(np.arange(len(part)), [len(texts[i][0]) for i in part])
                feature = np.concatenate([texts[i][0] for i in part])
                value = np.concatenate([texts[i][1] for i in part])
                error = 1 / (1 + np.exp(-model.margins(row, feature, value, len(part)))) - labels[part]
                scaled = model.vector[feature] * value[:, None]
                sums = np.add.reduceat(scaled, np.searchsorted(row, np.arange(len(part))), axis=0)
                pull = (error[row] * value)[:, None]
                step = np.hstack([pull * (sums[row] - scaled), pull]) / len(part) * 16
                used, place = np.unique(feature, return_inverse=True)
                total = np.stack([np.bincount(place, step[:, k], len(used)) for k in range(rank + 1)], axis=1)
                total[:, :rank] += penalty * model.vector[used]
                total[:, rank] += penalty * model.weight[used]
                seen[used] += total**2
                total *= rate / np.sqrt(seen[used])
                model.vector[used] -= total[:, :rank]
                model.weight[used] -= total[:, rank]
                model.bias -= 0.02 * float(error.mean())
        return model


def _inputs(docs: DataFrame, text_column: str, metadata: Sequence[str]) -> list:
    return [F.col(text_column).cast("string").alias("_text"), *[F.col(m).cast("double").alias(f"_meta{i}") for i, m in enumerate(metadata)]]


def _read(batch: pa.RecordBatch, metadata: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of a batch, its number of texts and their features. Null metadata counts as zero."""
    for chunk in text_chunks(batch.column("_text")):
        columns = [batch.column(f"_meta{i}").slice(chunk.first, len(chunk)).fill_null(0) for i in range(metadata)]
        yield len(chunk), *_features(chunk, [_log_bins(np.nan_to_num(c.to_numpy(zero_copy_only=False))) for c in columns])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    metadata: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS,
) -> FactorisationMachine:
    """Fit a model on at most ``sample_rows`` labelled documents (those whose ids have the lowest hashes).

    ``labels`` has the id and a 0/1 label; ``metadata`` names numeric columns of ``docs``. Without any
    labelled document every score is 0.5.
    """
    sample = with_labels(docs, sample_labels(labels, id_column, label_column, sample_rows), id_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for n, row, feature, value in _read(batch, len(metadata)):
                at = np.searchsorted(row, np.arange(n + 1))
                packed = [
                    [x[lo:hi].astype(kind).tobytes() for lo, hi in zip(at[:-1], at[1:])]
                    for x, kind in ((feature, "<i4"), (value, "<f4"))
                ]
                about = [batch.column(c).slice(done, n) for c in ("_id", "label")]
                yield pa.RecordBatch.from_arrays([*about, *[pa.array(x, pa.binary()) for x in packed]], names=["id", "label", "features", "values"])
                done += n

    known = sample.select(F.col(id_column).cast("string").alias("_id"), "label", *_inputs(docs, text_column, metadata))
    rows = known.mapInArrow(extract, "id string, label int, features binary, values binary").collect()
    rows.sort(key=lambda r: (r.id, r.features))
    texts = [(np.frombuffer(r.features, "<i4"), np.frombuffer(r.values, "<f4")) for r in rows]
    size = (1 << WORD_BITS) + BINS * (_STATISTICS + len(metadata))
    return FactorisationMachine.fit(texts, np.array([r.label for r in rows], float), size)


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text", metadata: Sequence[str] = (), output: str = "quality_score"
) -> DataFrame:
    """All columns of ``docs`` plus ``output``: how likely the whole text is a good one, from 0 to 1.

    Null texts are scored as empty ones, by their structure and metadata alone. A column named like
    ``output`` is replaced.
    """
    names = [c for c in docs.columns if c != output]
    inputs = _inputs(docs, text_column, metadata)
    rows = docs.select(F.struct(*names).alias("_row"), *inputs)
    row_type = rows.schema["_row"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [model.margins(row, feature, value, n) for n, row, feature, value in _read(batch, len(metadata))]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(margins or [np.zeros(0)]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(scores, pa.float64())], names=["_row", output])

    scored = rows.mapInArrow(score, StructType().add("_row", row_type).add(output, DoubleType()))
    return scored.select(*[F.col("_row").getField(c).alias(c) for c in names], output)
