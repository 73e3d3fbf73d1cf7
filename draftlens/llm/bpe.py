"""Byte-pair encoding of whole texts by guessing and checking, and decoding back to text.

For vocabularies whose words end in a marker (``</w>``) and whose text is lower-cased before it is
split into words. Each distinct word is first cut greedily into the longest vocabulary entries. A cut
is right exactly when every pair of neighbouring tokens would have stayed apart had it been merged on
its own, and those pairs are checked for all new words of a batch at once in numpy. Only words with a
failing pair go through merging step by step.
"""

from __future__ import annotations

import functools
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructType
from tokenizers import Tokenizer

from draftlens.llm.textbytes import release_memory

_END = "</w>"
_NEVER = np.int64(1 << 40)
#: Encoded pieces of text that a task keeps.
_CACHED_PIECES = 600_000
_ROWS_OUT = 500
#: Characters beyond the widespread alphabets, on whose case, accents and kind Unicode versions may differ.
_UNCOMMON = regex.compile(r"[^\0-\u0587\u05D0-\u05EA\u0620-\u064A\u0904-\u0939\u1E00-\u20BF\u2100-\u214F\u3000-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3\uFF01-\uFF5E\U0001F300-\U0001F64F]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + i) for i, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class WordTokenizer:
    """Encodes words with a vocabulary and merges read from a tokenizer description in JSON."""

    def __init__(self, description: str):
        spec = json.loads(description)
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.names = [b""] * size
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name.encode()
        self.vocab = {name.replace(_END, "\n"): i for name, i in vocab.items()}
        #: The longest entry that begins with given letters (up to three).
        self.longest: dict[str, int] = {}
        for name in self.vocab:
            self.longest[name[:3]] = max(len(name), self.longest.get(name[:3], 0))
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        self.formed = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        ambiguous = np.zeros(size, bool)
        for r, (a, b) in enumerate(merges):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = (r, whole)
            if self.formed[whole] >= 0:
                ambiguous[whole] = True
            else:
                self.formed[whole], self.left[whole], self.right[whole] = r, *pair
        self.ambiguous = ambiguous
        keys = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.rank.values()], np.int64)[order]
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = size
        self.letters = _byte_letters()
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: The description's own folding and splitting, without its vocabulary.
        self.rules = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "model": {**spec["model"], "vocab": {}, "merges": []}}))
        self.byte_of = {letter: b for b, letter in enumerate(self.letters)}
        self.cache: dict[str | tuple[str], bytes] = {}

    def split(self, text: str) -> list[str | tuple[str]]:
        """The text's pieces between spaces and line breaks, folded; special tokens are pieces of their own.

        Parts with uncommon characters are folded and cut by the description's own rules. Each of their words
        is a tuple of one.
        """
        if not any(s in text for s in self.special):
            return self._fold(text)
        return [p for part in self.special_pattern.split(text) for p in ([part] if part in self.special else self._fold(part))]

    def _fold(self, text: str) -> list[str | tuple[str]]:
        if not text.isascii() and _UNCOMMON.search(text):
            cut = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
            return [(bytes(map(self.byte_of.__getitem__, letters)).decode(),) for letters, _ in cut]
        # Lower-casing is per character here: a capital sigma never becomes the final form.
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return folded.replace("\n", " ").split(" ")

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined text gives exactly these two.

        Merging is followed backwards in time along the border: whichever border token was formed
        later is split again, and no merge across the border may have come before its end.
        """
        apart = ~(self.ambiguous[first] | self.ambiguous[second])
        x, y = first.copy(), second.copy()
        x_end = np.full(len(x), _NEVER)
        y_end = np.full(len(y), _NEVER)
        active = np.arange(len(x))
        while len(active):
            a, b = x[active], y[active]
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)
            crossed = (rank < x_end[active]) & (rank <= y_end[active]) & (rank < _NEVER)
            apart[active[crossed]] = False
            x_formed, y_formed = self.formed[a], self.formed[b]
            split_x = x_formed > y_formed
            xs, ys = active[split_x], active[~split_x & (y_formed >= 0)]
            x_end[xs], x[xs] = self.formed[x[xs]], self.right[x[xs]]
            y_end[ys], y[ys] = self.formed[y[ys]], self.left[y[ys]]
            active = active[((x_formed >= 0) | (y_formed >= 0)) & apart[active]]
        return apart

    def greedy(self, letters: str) -> list[int]:
        """The longest vocabulary entry at each place; the end marker stays with the last letter."""
        tokens, at, n, vocab = [], 0, len(letters), self.vocab
        while at < n:
            stop = min(n, at + self.longest.get(letters[at : at + 3], 2))
            while (token := vocab.get(letters[at:stop])) is None or stop == n - 1:
                stop -= 1
            tokens.append(token)
            at = stop
        return tokens

    def merge(self, words: list[str]) -> list[list[int]]:
        """Merging step by step, in all words at once: in each, the pair of lowest rank, leftmost first."""
        tokens = np.array([self.vocab[t] for w in words for t in (*w[:-2], w[-2:])], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) - 1 for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            rank = np.full(len(tokens), _NEVER)
            at = np.flatnonzero(owner[1:] == owner[:-1])
            keys = tokens[at] * self.size + tokens[at + 1]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank[at] = np.where(self.pair_keys[found] == keys, self.pair_ranks[found], _NEVER)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(tokens)]))
            final = lowest == _NEVER
            done.append((owner[final], tokens[final]))
            chosen = np.flatnonzero((rank == lowest) & ~final)
            chosen = chosen[np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]] if len(chosen) else chosen
            tokens[chosen] = self.made[rank[chosen]]
            final[chosen + 1] = True
            tokens, owner = tokens[~final], owner[~final]
        owners = np.concatenate([o for o, _ in done])
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([t for _, t in done])[order]
        return [part.tolist() for part in np.split(ids, np.flatnonzero(np.diff(owners[order])) + 1)]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word."""
        result = {w: [self.special[w]] for w in words if w in self.special}
        pending = [w for w in words if w not in result]
        letters = ["".join([self.letters[b] for b in w.encode()]) + "\n" for w in pending]
        guesses = [self.greedy(x) for x in letters]
        lengths = np.array([len(g) for g in guesses], np.int64)
        flat = np.array([t for g in guesses for t in g], np.int64)
        ends = np.cumsum(lengths)
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        pairs, place = np.unique(flat[at] * self.size + flat[at + 1] if len(at) else flat[:0], return_inverse=True)
        wrong = at[~self.stay_apart(pairs // self.size, pairs % self.size)[place]]
        failed = np.zeros(len(pending), bool)
        failed[np.searchsorted(ends, wrong, "right")] = True
        result.update(zip(pending, guesses))
        again = np.flatnonzero(failed).tolist()
        if again:
            result.update(zip([pending[i] for i in again], self.merge([letters[i] for i in again])))
        return result

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Per text, its token ids as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        used = set().union(*split)
        new = list(used - self.cache.keys())
        words = [p if isinstance(p, tuple) else [p] if p in self.special else self.word_pattern.findall(p) for p in new]
        ids_of = self.encode_words({w for ws in words for w in ws})
        for piece, parts in zip(new, words):
            ids = ids_of[parts[0]] if len(parts) == 1 else [i for w in parts for i in ids_of[w]]
            self.cache[piece] = struct.pack(f"<{len(ids)}I", *ids)
        encoded = [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]
        if len(self.cache) > _CACHED_PIECES:
            self.cache = {p: self.cache[p] for p in used}
        return encoded

    def decode_texts(self, encoded: list[bytes]) -> pa.Array:
        """The text that each sequence of packed ids stands for: vocabulary entries joined by spaces."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        entries = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.names, pa.string()).take(pa.array(ids)))
        return pc.binary_join(entries, " ")


@functools.lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def encode_and_decode(docs: DataFrame, description: str, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``token_ids`` and ``decoded``, replacing columns of those names.

    ``description`` is the tokenizer's JSON text. ``token_ids`` holds little-endian unsigned 32-bit
    integers; ``decoded`` is what those ids stand for, joined by spaces. Null and empty texts have no
    tokens and decode to the empty text.
    """
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    rows = docs.select(*kept)
    schema = StructType(list(rows.schema.fields)).add("token_ids", BinaryType()).add("decoded", StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(description)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_OUT):
                    part = batch.slice(start, _ROWS_OUT)
                    texts = [t or "" for t in part.column(part.schema.get_field_index(text_column)).to_pylist()]
                    encoded = tokenizer.encode_texts(texts)
                    ids, decoded = pa.array(encoded, pa.binary()), tokenizer.decode_texts(encoded)
                    yield pa.RecordBatch.from_arrays([*part.columns, ids, decoded], names=[*part.schema.names, "token_ids", "decoded"])
        finally:
            tokenizer.cache.clear()
            release_memory()

    return rows.mapInArrow(encode, schema)
