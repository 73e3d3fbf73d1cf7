"""SimHash fingerprints of documents in plain Spark expressions, and a search within a Hamming radius.

Every word votes with the bits of its hash: a set bit adds the word's weight to that bit's total, and a
fingerprint has the bits that get more than half of all weight. Longer words weigh more, as frequent
function words are short. Two totals share one 64-bit sum, so a fingerprint takes 32 sums.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.blocks import in_blocks

_LANES = 0x0000000100000001
_LOW = 0xFFFFFFFF
_HEAVIEST = 12
_BLOCK_BYTES = 16 << 20


def _votes(word: Column) -> list[Column]:
    """Sums over words: the total weight, then the weight for bits ``j`` and ``j + 32`` in one number."""
    weight = F.least(F.char_length(word), F.lit(_HEAVIEST)).cast("bigint")
    weight = weight * weight
    hashed = F.xxhash64(word)
    sums = [F.sum(F.shiftrightunsigned(hashed, j).bitwiseAND(_LANES) * weight).alias(f"v{j}") for j in range(32)]
    return [F.sum(weight).alias("weight"), *sums]


def _elected() -> Column:
    """The fingerprint of the sums named by ``_votes``."""
    bits = []
    for j in range(32):
        votes = F.col(f"v{j}")
        bits.append(F.when(votes.bitwiseAND(_LOW) * 2 > F.col("weight"), F.lit(1 << j)).otherwise(F.lit(0)).cast("bigint"))
        high = F.shiftrightunsigned(votes, 32) * 2 > F.col("weight")
        bits.append(F.shiftleft(F.when(high, F.lit(1)).otherwise(F.lit(0)).cast("bigint"), j + 32))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def fingerprint_texts(rows: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """One row per distinct ``keys`` with the 64-bit ``fingerprint`` of its text; texts without words give 0.

    Words end at white space and are lower-cased. Totals are exact up to 2 ** 32, which is some thirty
    million words in one text.
    """
    words = rows.select(*keys, F.explode(F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"\s+")).alias("word"))
    return words.groupBy(*keys).agg(*_votes(F.col("word"))).select(*keys, _elected().alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return F.lit(1.0) - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every document with the text of the next one by descending id; the first follows the last.

    Returns ``block``, ``place`` (together a key of the row), ``own``, ``doc_id``, ``text`` and
    ``next_text``. Rows with equal ids are ordered by a hash of their texts, and rows without an id come
    last. The last document of each block of ids is copied to the block after it, as a row with ``own``
    0 that comes first there, so texts are shuffled once. What is broadcast for that has three numbers
    per 16 MB of text.
    """
    dealt, _, _ = in_blocks(docs, id_column, text_column, block_bytes=_BLOCK_BYTES)
    rows = dealt.select("block", "doc_id", "text", F.xxhash64("text").alias("text_hash"), F.lit(1).alias("own"))
    last = rows.groupBy("block").agg(F.max(F.struct("doc_id", "text_hash")).alias("last"))
    following = Window.orderBy("block")
    every = following.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = last.select(
        F.coalesce(F.lead("block").over(following), F.first("block").over(every)).alias("to_block"),
        F.col("last.doc_id").alias("last_id"),
        F.col("last.text_hash").alias("last_hash"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("last_id")) & (F.col("text_hash") == F.col("last_hash"))
    copies = (
        rows.join(F.broadcast(wanted), same)
        .dropDuplicates(["to_block"])
        .select(F.col("to_block").alias("block"), "doc_id", "text", "text_hash", F.lit(0).alias("own"))
    )
    order = Window.partitionBy("block").orderBy("own", F.col("doc_id").asc_nulls_first(), "text_hash")
    return (
        rows.unionByName(copies)
        .withColumns({"next_text": F.lag("text").over(order), "place": F.row_number().over(order)})
        .select("block", "place", "own", "doc_id", "text", "next_text")
    )


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react when the second half of a text is replaced by the start of the next one.

    Returns per input row ``doc_id``, ``n_chars``, ``edited_sha256`` (of the edited text in UTF-8),
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``. Null texts are empty. The half that
    is replaced is rounded down, and a shorter next text is taken whole. A single document is its own
    next one.
    """
    size = F.char_length("text")
    half = F.shiftright(size, 1)
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = with_next_text(docs, id_column, text_column).withColumn("edited", F.when(F.col("own") == 1, edited))
    versions = [F.struct(F.lit(i).alias("version"), F.col(c).alias("content")) for i, c in enumerate(("text", "edited"))]
    texts = rows.select("block", "place", F.explode(F.array(*versions)).alias("v")).select("block", "place", "v.*")
    prints = fingerprint_texts(texts, ["block", "place", "version"], "content")
    found = prints.groupBy("block", "place").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    found = found.withColumn("next_fingerprint", F.lag("fingerprint").over(Window.partitionBy("block").orderBy("place")))
    about = rows.where("own = 1").select("block", "place", "doc_id", size.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return about.join(found, ["block", "place"]).drop("block", "place")


def similar_fingerprints(distinct: DataFrame, radius: int = 3, parts: int = 6) -> DataFrame:
    """All pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    The bits are cut into ``parts`` blocks. Differences touch at most ``radius`` of them, so two similar
    fingerprints agree on some choice of the others. There is one table per choice, keyed by those
    blocks, and the pairs that meet in a table are checked by their real distance.
    """
    if not 0 <= radius < parts:
        raise ValueError("radius must be smaller than the number of parts")
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(parts)]
    keys = []
    for table, chosen in enumerate(itertools.combinations(masks, parts - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(table).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("bigint")).alias("key")))
    tables = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    left, right = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return left.join(right, ["table", "key"]).where(near).select("a", "b").distinct()
