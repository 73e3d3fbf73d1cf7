"""Prepares a training corpus: filter by quality, drop near-duplicates, repeats and benchmark passages, encode.

Every stage takes (session, documents, folder of tables) and returns the documents it keeps; the last
one returns them encoded. ``run`` writes each stage's result to the shared work folder and reads it
back, so a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.bpe import encode_and_decode
from draftlens.llm.decontamination import mark_benchmark_passages
from draftlens.llm.quality import fit_quality_model, score_quality
from draftlens.llm.queries import QUALITY_THRESHOLD, read_table, tokenizer_description
from draftlens.llm.simhash_groups import one_per_group
from draftlens.llm.suffix_dedup import remove_repeats
from draftlens.storage import job_output_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold. The labelled texts come from ``documents``.

    Null texts are scored like empty ones.
    """
    model = fit_quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), metadata=["n_chars"])
    scored = score_quality(docs, model, metadata=["n_chars"], output="quality_score")
    return scored.where(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that start earlier; those of which nothing is left go.

    Characters that a cut splits are dropped, and ``n_chars`` is counted anew.
    """
    carried = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, carry=carried, as_text=True).where("n_bytes = 0 or kept <> ''")
    found = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("bigint")}
    return cut.select(*[found.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item. Null and empty texts hold none and stay."""
    marked = mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("hits") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their packed ``token_ids``, number of tokens and the text that these decode to.

    Null and empty texts have no tokens and decode to the empty text.
    """
    encoded = encode_and_decode(docs, tokenizer_description())
    return encoded.withColumn("n_tokens", F.shiftright(F.octet_length("token_ids"), 2).cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_copies),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's ``documents`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), job_output_path(spark, name))
    return docs
