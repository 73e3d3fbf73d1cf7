"""The corpus jobs and the stages of the pipeline over a folder of small tables, against independent code."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from draftlens.llm import queries

WORDS = "harbor lantern été copper Window garden silent market thread winter candle bridge orchard river".split()
ITEM = "which of these seven lamps was lit before the ferry left the northern quay at dusk"


def _prose(seed: int, n: int) -> str:
    """Made-up text."""
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{rng.integers(0, 50)}" for i in rng.integers(0, len(WORDS), n))


TEXTS = {
    **{i: _prose(i, 4 * i) for i in range(1, 20)},
    20: _prose(15, 60),
    21: _prose(50, 30) + " " + ITEM + ", " + _prose(51, 9),
    22: _prose(52, 20) + "\n" + _prose(18, 72)[40:400],
    23: None,
    24: "",
    25: " \n\t",
    26: "İẞ ﬁne ٠١ \U0001f9ea‍⬛ á̧ 　x",
    27: ITEM.upper(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{path}/documents.parquet")
    items = [(2, ITEM), (10, ITEM + " again"), (3, None), (4, "Unseen short item")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _types(frame) -> dict[str, str]:
    return dict(frame.dtypes)


def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _without_repeats() -> dict[int, tuple[bytes, list[bool]]]:
    seen, cut = set(), {}
    for doc_id in sorted(TEXTS):
        text = (TEXTS[doc_id] or "").encode()
        gone = [False] * len(text)
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(text[p : p + 100])
        cut[doc_id] = bytes(c for c, g in zip(text, gone) if not g), gone
    return cut


def test_benchmark_overlap(spark, folder):
    got = queries.run_benchmark_overlap(spark, folder)
    assert _types(got) == {
        "doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint",
        "items_sha256": "string", "contaminated": "boolean",
    }
    for row in got.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or ""))
        hit = row.doc_id in (21, 27)
        assert (row.n_words, row.n_hit, row.contaminated) == (len(words), 16 * hit, hit)
        assert row.n_items == 2 * hit and row.items_sha256 == _sha(b"10,2" if hit else b"")


def test_repeated_bytes(spark, folder):
    got = queries.run_repeated_bytes(spark, folder)
    assert _types(got) == {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    expected = set()
    for doc_id, (kept, gone) in _without_repeats().items():
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        expected.add((doc_id, len(gone), sum(gone), spans, _sha(kept)))
    assert set(map(tuple, got.collect())) == expected
    assert sum(row[2] > 0 for row in expected) >= 2


def test_token_digests(spark, folder):
    got = queries.run_token_digests(spark, folder)
    assert _types(got) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    tokenizer, expected = _tokenizer(), set()
    for doc_id, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(decoded.encode())))
    assert set(map(tuple, got.collect())) == expected


def test_fingerprint_likeness(spark, folder):
    got = {r.doc_id: r for r in queries.run_fingerprint_likeness(spark, folder).collect()}
    order = sorted(TEXTS, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other, row = TEXTS[doc_id] or "", TEXTS[following] or "", got[doc_id]
        half = len(text) // 2
        assert row.n_chars == len(text)
        assert row.edited_sha256 == _sha((text[: len(text) - half] + other[:half]).encode())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if row.fingerprint == got[following].fingerprint:
            assert row.near_next == 1
    assert got[15].fingerprint == got[20].fingerprint != got[14].fingerprint


def _near_groups() -> dict[int, tuple[int, int]]:
    marks = {}
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    return {i: (marks[i], group[i]) for i in marks}


def test_near_duplicate_groups(spark, folder):
    got = queries.run_near_duplicate_groups(spark, folder)
    assert _types(got) == {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}
    assert set(map(tuple, got.collect())) == {(i, f"{mark:016x}", low) for i, (mark, low) in _near_groups().items()}


def test_stages_keep_clean_documents(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({low for _, low in _near_groups().values()})

    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns
    expected = {i: kept.decode("utf-8", "ignore") for i, (kept, gone) in _without_repeats().items() if kept or not gone}
    assert {r.doc_id: r.text for r in cut.collect()} == expected
    assert cut.where(F.col("n_chars") != F.char_length("text")).count() == 0

    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {i: t for i, t in TEXTS.items() if i not in (21, 27)}

    tokenizer = _tokenizer()
    for row in corpus_pipeline.encode_documents(spark, docs, folder).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
