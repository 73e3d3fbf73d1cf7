"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: ``crc32`` of its id's text modulo ``folds``.

    Rows without an id are never held out.
    """
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % folds == fold, F.lit(False))


def sample_labels(labels: DataFrame, id_column: str, label_column: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids as ``label_id`` and ``label`` (0 or 1), those with the lowest hashes.

    Rows without an id or label are left out, and an id with several labels counts as its highest.
    """
    label = F.when(F.col(label_column) > 0, 1).otherwise(0)
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    order = F.xxhash64(F.col(id_column))
    lowest = known.orderBy(order, id_column).limit(2 * limit)
    return lowest.groupBy(F.col(id_column).alias("label_id")).agg(F.max(label).alias("label")).orderBy(F.xxhash64("label_id"), "label_id").limit(limit)


def with_labels(docs: DataFrame, sample: DataFrame, id_column: str) -> DataFrame:
    """Documents of a bounded label sample, with their ``label``; the sample is small enough to broadcast."""
    return docs.join(F.broadcast(sample), F.col(id_column) == F.col("label_id")).drop("label_id")
