"""Corpus jobs over a folder of tables, one function of (session, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.bpe import encode_and_decode
from draftlens.llm.centroid_clusters import cluster_vectors
from draftlens.llm.chat_repair import repair_conversations
from draftlens.llm.decontamination import mark_benchmark_passages
from draftlens.llm.embedding_duplicates import duplicate_vectors
from draftlens.llm.fingerprints import edited_fingerprints, likeness
from draftlens.llm.labelled import held_out
from draftlens.llm.neural_lm import score_texts
from draftlens.llm.quality import fit_quality_model, score_quality
from draftlens.llm.simhash_groups import near_duplicate_groups
from draftlens.llm.suffix_dedup import remove_repeats
from draftlens.llm.toxicity import fit_toxicity_model, score_toxicity

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_description(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a model that has not seen the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    test = held_out("doc_id", 4, 2)
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~test), metadata=["n_chars"])
    scored = score_quality(docs, model, metadata=["n_chars"], output="score")
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with a lexicon that has not seen the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    test = held_out("doc_id", 5, 0)
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~test))
    scored = score_toxicity(docs, model, output="score")
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def run_repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the chat markup."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    cut = remove_repeats(read_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_description()).select(
        "doc_id",
        F.shiftright(F.octet_length("token_ids"), 2).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its half-edited version, and how alike they and neighbours are."""
    return edited_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        "edited_sha256",
        _hex("fingerprint").alias("fingerprint"),
        _hex("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def run_text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the neural model and the unigram base."""
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out("doc_id", 7, 2))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id")


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its squared distance and the clusters' sums of distances."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), clusters=16, rounds=3, dimension=64, scale=64)


def run_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group that links lead to."""
    return duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)
