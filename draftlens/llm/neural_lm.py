"""Log probabilities of texts under a log-bilinear language model, beside a smoothed unigram base.

The corpus is read twice as a whole. First, every word is counted: blocks of documents exchange packed
sorted sets of word codes with buckets of the code space and get back the corpus counts of their own
words. Then a log-bilinear model is trained with noise-contrastive estimation, in two levels. Both predict
from the vectors of the two symbols before a word. The first level predicts the next symbol: the end of a
text, one of the most frequent words, or a class of other words that begin alike. The second one predicts
the word within its class. The classes and the words that they list grow with the square root of the corpus,
so memory and the cost of a probability do too. Every partition of the training documents trains from the
same start, and the results are averaged by their number of tokens.

For scoring, each distinct context of a block gives one row of a matrix product over all symbols, and one
over the words of each class that follows it, so probabilities are normalised exactly. Words that no class
lists share one place in it by their smoothed counts, so unseen words keep a part as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.blocks import in_blocks, pack_sorted, split_buckets, unpack_sorted
from draftlens.llm.textbytes import ASCII_LOWER, NOT_SPACE, RollingHash, TextChunk, mix, text_chunks, word_spans
from draftlens.storage import ensure_checkpoint_dir

FEWEST_CLASSES = 32
FREQUENT_WORDS = 480
VECTOR = 16
_NOISE = 64
_CLASS_NOISE = 2
_BATCH = 8192
_BUCKET_WORDS = 1 << 20
_SCORED_AT_ONCE = 8192
_AVERAGED_IN = 16


def vocabulary_limits(text_bytes: int) -> tuple[int, int]:
    """The number of classes (a power of two), and how often a listed word must occur at least."""
    root = math.sqrt(text_bytes / 6)
    return max(FEWEST_CLASSES, 1 << max(0, math.ceil(math.log2(max(1.0, root / 400))))), max(3, round(root / 12))


def word_codes(chunk: TextChunk, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code per word, whose last bits are its class, and each text's first word.

    Words end at ASCII white space and A-Z are lower-cased. The class depends on the first two bytes.
    """
    starts, ends, firsts = word_spans(chunk, NOT_SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    codes = RollingHash(chunk.data, fold_case=True).spans(starts, ends)
    lower = ASCII_LOWER[chunk.data].astype(np.uint64)
    second = np.where(ends - starts > 1, lower[np.minimum(starts + 1, len(lower) - 1)], np.uint64(0))
    beginning = lower[starts] * np.uint64(256) + second
    return (codes & ~np.uint64(classes - 1)) | (mix(beginning) % np.uint64(classes)), firsts


@dataclass
class Counts:
    """Corpus-wide numbers: all training tokens, distinct tokens and texts, and the words that the model knows.

    ``listed`` are the codes of the words that classes list, ordered by class and code. ``places`` tells where
    each class begins in the second level, with the place of all words that it does not list first.
    ``unlisted`` are the smoothed tokens that share this place.
    """

    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    class_tokens: np.ndarray
    listed: np.ndarray
    places: np.ndarray
    unlisted: np.ndarray
    amounts: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_tokens)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Symbol 0 is the end of a text, then come the frequent words and the classes."""
        other = len(self.frequent) + 1 + self._kind(codes)
        if not len(self.frequent):
            return other
        at = np.minimum(np.searchsorted(self.frequent, codes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == codes, at + 1, other)

    def members(self, codes: np.ndarray) -> np.ndarray:
        """The place of each word in the second level; frequent words have none, and theirs mean nothing."""
        first = self.places[self._kind(codes)]
        if not len(self.listed):
            return first
        order = _by_class(codes, self.classes)
        at = np.minimum(np.searchsorted(_by_class(self.listed, self.classes), order), len(self.listed) - 1)
        return np.where(self.listed[at] == codes, at + self._kind(codes) + 1, first)

    def _kind(self, codes: np.ndarray) -> np.ndarray:
        return (codes & np.uint64(self.classes - 1)).astype(np.int64)


def _by_class(codes: np.ndarray, classes: int) -> np.ndarray:
    """Codes with their class in front, so that they sort by class first."""
    bits = np.uint64(classes.bit_length() - 1)
    return (codes >> bits) | ((codes & np.uint64(classes - 1)) << (np.uint64(64) - bits))


@dataclass
class LogBilinear:
    """Vectors of context and predicted symbols, one matrix per context place, and a bias per symbol.

    ``member`` and ``member_bias`` are the vectors and biases of the words within their classes.
    """

    context: np.ndarray
    places: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray, member_share: np.ndarray) -> LogBilinear:
        rng = np.random.default_rng(11)
        n = len(share)
        shape = lambda *s: rng.normal(0, 0.1, s).astype(np.float32)
        return cls(shape(n, VECTOR), np.stack([np.eye(VECTOR, dtype=np.float32)] * 2), shape(n, VECTOR), np.log(share).astype(np.float32),
                   np.zeros((len(member_share), VECTOR), np.float32), np.log(member_share).astype(np.float32))

    def predict(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.context[last] @ self.places[0] + self.context[before] @ self.places[1]

    def log_shares(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Normalised log probabilities of all symbols after each context."""
        scores = self.predict(before, last) @ self.target.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_member_shares(self, before: np.ndarray, last: np.ndarray, start: int, end: int) -> np.ndarray:
        """Normalised log probabilities of the places ``start`` to ``end`` of one class after each context."""
        scores = self.predict(before, last) @ self.member[start:end].T + self.member_bias[start:end]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def train(
        self, symbols: np.ndarray, members: np.ndarray, share: np.ndarray, noise_of: ClassNoise, rng: np.random.Generator,
        squares: LogBilinear, rate: float = 0.05,
    ) -> None:
        """One pass of noise-contrastive steps over a run of symbols that begins after two ends of text.

        ``members`` are the words' places within their classes, -1 for symbols that are no class. Steps shrink with the sum of past squared gradients of each number, which ``squares`` keeps.
        """
        noise_log = np.log(_NOISE * share).astype(np.float32)
        cumulative = np.cumsum(share)
        places = np.arange(2, len(symbols))
        rng.shuffle(places)
        for at in range(0, len(places), _BATCH):
            i = places[at : at + _BATCH]
            before, last, word = symbols[i - 2], symbols[i - 1], symbols[i]
            noise = np.minimum(np.searchsorted(cumulative, rng.random(_NOISE)), len(share) - 1)
            guess = self.predict(before, last)
            mine = np.einsum("ij,ij->i", guess, self.target[word]) + self.bias[word] - noise_log[word]
            other = guess @ self.target[noise].T + self.bias[noise] - noise_log[noise]
            up = 1 / (1 + np.exp(np.clip(mine, -30, 30)))
            down = 1 / (1 + np.exp(-np.clip(other, -30, 30)))
            pull = (up[:, None] * self.target[word] - down @ self.target[noise]) / len(i)
            target_steps = np.concatenate([up[:, None] * guess, -(down.T @ guess)]) / len(i)
            bias_steps = np.concatenate([up, -down.sum(axis=0)]) / len(i)
            changed = np.concatenate([word, noise])
            places_step = np.stack([self.context[last].T @ pull, self.context[before].T @ pull])
            context_steps = np.concatenate([pull @ self.places[0].T, pull @ self.places[1].T])
            n = len(self.bias)
            _climb(self.target, squares.target, _sum_rows(changed, target_steps, n), rate)
            _climb(self.context, squares.context, _sum_rows(np.concatenate([last, before]), context_steps, n), rate)
            _climb(self.bias, squares.bias, np.bincount(changed, bias_steps, n).astype(np.float32), rate)
            _climb(self.places, squares.places, places_step, rate)
            in_class = np.flatnonzero(members[i] >= 0)
            # Each of these words is seen far less often than a symbol, so it takes larger steps.
            self._train_members(guess[in_class], members[i][in_class], noise_of, rng, squares, 4 * rate)

    def _train_members(
        self, guess: np.ndarray, member: np.ndarray, noise_of: ClassNoise, rng: np.random.Generator, squares: LogBilinear, rate: float
    ) -> None:
        """Tell words from others of their class, drawn by their counts, after the same contexts."""
        if not len(member):
            return
        places = np.column_stack([member, noise_of.draw(member, rng)])
        margin = np.einsum("ij,ikj->ik", guess, self.member[places]) + self.member_bias[places] - noise_of.log_share[places] - math.log(_CLASS_NOISE)
        step = -1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        step[:, 0] += 1
        step = (step / len(member)).astype(np.float32)
        order = np.argsort(places.ravel())
        rows, first = np.unique(places.ravel()[order], return_index=True)
        vectors = np.add.reduceat((step[:, :, None] * guess[:, None]).reshape(-1, VECTOR)[order], first, axis=0)
        for values, past, gradient in (
            (self.member, squares.member, vectors), (self.member_bias, squares.member_bias, np.add.reduceat(step.ravel()[order], first))
        ):
            past[rows] += gradient**2
            values[rows] += rate * gradient / np.sqrt(past[rows] + 1e-10)

    def _parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.places, self.target, self.bias, self.member, self.member_bias

    def pack(self) -> bytes:
        return np.concatenate([x.ravel() for x in self._parts()]).astype("<f4").tobytes()

    def unpack(self, packed: np.ndarray) -> LogBilinear:
        shapes = [x.shape for x in self._parts()]
        ends = np.cumsum([math.prod(s) for s in shapes])
        return LogBilinear(*[p.reshape(s).astype(np.float32) for p, s in zip(np.split(packed, ends[:-1]), shapes)])


class ClassNoise:
    """Draws other words of a word's class by their share of it."""

    def __init__(self, counts: Counts):
        ends = np.r_[counts.places[1:], len(counts.amounts)]
        self.kind = np.repeat(np.arange(counts.classes), ends - counts.places)
        share = counts.amounts / np.add.reduceat(counts.amounts, counts.places)[self.kind]
        self.share, self.log_share = share, np.log(share).astype(np.float32)
        self._first, self._last = counts.places, ends - 1
        self._until = np.cumsum(share)

    def draw(self, member: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        kind = self.kind[member][:, None]
        before = self._until[self._first[kind]] - self.share[self._first[kind]]
        found = np.searchsorted(self._until, before + rng.random((len(member), _CLASS_NOISE)), "right")
        return np.clip(found, self._first[kind], self._last[kind])


def _sum_rows(rows: np.ndarray, steps: np.ndarray, n: int) -> np.ndarray:
    """The sum of the steps of each of ``n`` rows."""
    order = np.argsort(rows)
    used, first = np.unique(rows[order], return_index=True)
    total = np.zeros((n, steps.shape[1]), np.float32)
    total[used] = np.add.reduceat(steps[order], first, axis=0)
    return total


def _climb(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    squares += gradient**2
    values += rate * gradient / np.sqrt(squares + 1e-10)


def _whole(column: pa.ChunkedArray) -> TextChunk:
    chunk = next(text_chunks(column, 1 << 62), None)
    return chunk if chunk is not None else TextChunk(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))


_ASKED = "block int, bucket int, words binary, counts binary"
_ANSWER = "block int, bucket int, counts binary, distinct bigint, tokens bigint, code bigint"


def _count_words(dealt: DataFrame, buckets: int, classes: int, least: int) -> DataFrame:
    """Answers of the buckets: per block the counts of its words; totals per class, and per word that occurs at
    least ``least`` times or is among the bucket's most frequent."""
    bits = 64 - int(math.log2(buckets))

    def ask(table: pa.Table) -> pa.Table:
        codes, firsts = word_codes(_whole(table["text"]), classes)
        training = np.repeat(np.array([c["train"] for c in table["carried"].to_pylist()], bool), np.diff(firsts))
        words, place = np.unique(codes, return_inverse=True)
        counts = np.bincount(place, training, len(words)).astype("<u4")
        bounds = split_buckets(words, buckets)
        found = [b for b in range(buckets) if bounds[b + 1] > bounds[b]]
        mask = np.uint64((1 << bits) - 1) if bits < 64 else ~np.uint64(0)
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(found), pa.int32()),
            "bucket": pa.array(found, pa.int32()),
            "words": pa.array([pack_sorted(words[bounds[b] : bounds[b + 1]] & mask, bits) for b in found], pa.binary()),
            "counts": pa.array([counts[bounds[b] : bounds[b + 1]].tobytes() for b in found], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        sets = [unpack_sorted(w) for w in table["words"].to_pylist()]
        words, place = np.unique(np.concatenate(sets), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c, "<u4") for c in table["counts"].to_pylist()])
        total = np.bincount(place, counts, len(words)).astype("<u8")
        ends = np.cumsum([len(s) for s in sets])
        bucket = table["bucket"][0].as_py()
        rows = [(block, bucket, total[place[e - len(s) : e]].tobytes(), None, None, None) for block, s, e in zip(table["block"].to_pylist(), sets, ends)]
        code = words | np.uint64((bucket << bits) if bits < 64 else 0)
        kind, known = (words & np.uint64(classes - 1)).astype(np.int64), total > 0
        tokens, distinct = np.bincount(kind, total, classes), np.bincount(kind, known, classes)
        rows += [(-1, bucket, None, int(distinct[k]), int(tokens[k]), k) for k in range(classes) if distinct[k]]
        top = np.argsort(-total.astype(np.int64), kind="stable")
        top = top[: max(FREQUENT_WORDS, int((total >= least).sum()))]
        rows += [(-2, bucket, None, 1, int(total[i]), int(code[i].astype(np.int64))) for i in top if total[i]]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["block", "bucket", "counts", "distinct", "tokens", "code"])

    return dealt.groupBy("block").applyInArrow(ask, _ASKED).groupBy("bucket").applyInArrow(answer, _ANSWER)


def _gather_counts(answers: DataFrame, texts: int, classes: int, least: int) -> Counts:
    """The numbers of the corpus. At most ``tokens / least`` words and one row per class reach the driver."""
    by_class = {r.code: r for r in answers.where("block = -1").groupBy("code").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).collect()}
    class_tokens = np.array([by_class[k].tokens if k in by_class else 0 for k in range(classes)], np.int64)
    class_distinct = np.array([by_class[k].distinct if k in by_class else 0 for k in range(classes)], np.int64)
    tokens, distinct = int(class_tokens.sum()) + texts, int(class_distinct.sum()) + (texts > 0)
    words = answers.where("block = -2").select("code", "tokens")
    top = words.orderBy(F.desc("tokens"), "code").limit(FREQUENT_WORDS).toArrow()
    codes = lambda table: table["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes(top))
    frequent, frequent_counts = codes(top)[order], top["tokens"].to_numpy()[order]

    often = words.where(F.col("tokens") >= least).toArrow()
    other = ~np.isin(codes(often), frequent)
    listed, listed_counts = codes(often)[other], often["tokens"].to_numpy()[other]
    order = np.argsort(_by_class(listed, classes))
    listed, listed_counts = listed[order], listed_counts[order]

    kind = lambda words: (words & np.uint64(classes - 1)).astype(np.int64)
    per_class = lambda words, values: np.bincount(kind(words), values, classes).astype(np.int64)
    class_tokens -= per_class(frequent, frequent_counts)
    class_distinct -= per_class(frequent, np.ones(len(frequent))) + per_class(listed, np.ones(len(listed)))
    unlisted = class_tokens - per_class(listed, listed_counts) + class_distinct + 1
    places = np.searchsorted(kind(listed), np.arange(classes)) + np.arange(classes)
    amounts = np.zeros(len(listed) + classes)
    amounts[places] = unlisted
    amounts[np.arange(len(listed)) + kind(listed) + 1] = listed_counts
    return Counts(tokens, distinct, texts, frequent, frequent_counts, class_tokens, listed, places, unlisted, amounts)


def _train(docs: DataFrame, text_column: str, counts: Counts) -> LogBilinear:
    """Train on every partition of the documents from one start, and average by number of tokens."""
    amount = np.r_[counts.texts, counts.frequent_counts, counts.class_tokens] + 1.0
    share = amount / amount.sum()
    noise = ClassNoise(counts)
    start = LogBilinear.start(share, noise.share)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.frombuffer(start.pack(), "<f4")
        model, squares, rng, seen = start.unpack(packed), start.unpack(packed * 0), np.random.default_rng(3), 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                codes, firsts = word_codes(chunk, counts.classes)
                symbols = counts.symbols(codes)
                members = np.where(symbols > len(counts.frequent), counts.members(codes), -1)
                symbols, members = np.insert(symbols, firsts[1:], 0), np.insert(members, firsts[1:], -1)
                model.train(np.r_[0, 0, symbols], np.r_[-1, -1, members], share, noise, rng, squares)
                seen += len(symbols)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([model.pack()], pa.binary())], names=["tokens", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, None
        for batch in batches:
            for seen, weights in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens += seen
                part = np.frombuffer(weights.as_py(), "<f4")
                total = part.copy() if total is None else total + (part - total) * (seen / tokens)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([total.astype("<f4").tobytes()], pa.binary())], names=["tokens", "weights"])

    schema = "tokens bigint, weights binary"
    learned = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(learn, schema)
    # One model at a time is held, whatever the number of partitions.
    parts = learned.repartition(_AVERAGED_IN, F.xxhash64("weights")).sortWithinPartitions("weights").mapInArrow(average, schema)
    rows = sorted(parts.collect())
    if not rows:
        return start
    batch = pa.RecordBatch.from_arrays([pa.array([r.tokens for r in rows], pa.int64()), pa.array([bytes(r.weights) for r in rows], pa.binary())], names=["tokens", "weights"])
    return start.unpack(np.frombuffer(next(average(iter([batch]))).column(1)[0].as_py(), "<f4"))


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model learned from those for which ``training`` is true.

    Tokens are the words of the text and one end. Returns per input row ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens that occur in the training documents), ``train_tokens``,
    ``base_score`` (the log10 probability with add-one smoothed token shares) and ``score`` (the
    model's log10 probability of the whole text). Null texts are empty: one end. Without training
    documents the model keeps its start and every word is unseen.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    flagged = docs.withColumn("train", F.coalesce(training, F.lit(False)))
    dealt, _, size = in_blocks(flagged, id_column, text_column, ["train"])
    buckets = 1 << max(0, math.ceil(math.log2(max(1.0, size / 30 / _BUCKET_WORDS))))
    classes, least = vocabulary_limits(size)
    answers = _count_words(dealt, buckets, classes, least).checkpoint()
    counts = _gather_counts(answers, flagged.where("train").count(), classes, least)
    model = _train(flagged.where("train"), text_column, counts)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return table.select([]).cast(pa.schema([]))
        codes, firsts = word_codes(_whole(table["text"]), classes)
        words, place = np.unique(codes, return_inverse=True)
        replies = replies.sort_by("bucket")
        known = np.concatenate([np.frombuffer(c, "<u8") for c in replies["counts"].to_pylist()] or [np.zeros(0, "<u8")]).astype(float)
        assert len(known) == len(words)
        ends = firsts[1:]
        count = np.insert(known[place], ends, counts.texts)
        symbol = np.insert(counts.symbols(codes), ends, 0)
        bounds = firsts + np.arange(len(firsts))
        last, before = np.r_[0, symbol[:-1]], np.r_[0, 0, symbol[:-2]]
        starts = bounds[:-1]
        before[starts] = last[starts] = 0
        before[starts[np.diff(bounds) > 1] + 1] = 0
        total = _log_probability(model, before, last, symbol)
        total += _log_within_class(model, counts, before, last, symbol, np.insert(counts.members(codes), ends, 0), count)
        base = np.log10((count + 1) / (counts.tokens + counts.distinct + 1))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table({
            "doc_id": table["doc_id"],
            "training": pa.array([c["train"] for c in table["carried"].to_pylist()], pa.bool_()),
            "n_tokens": pa.array(np.diff(bounds), pa.int64()),
            "n_known": pa.array(per_text((count > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array(np.full(len(starts), counts.tokens), pa.int64()),
            "base_score": pa.array(per_text(base)),
            "score": pa.array(per_text(total) / math.log(10)),
        })

    replies = answers.where("block >= 0").select("block", "bucket", "counts")
    schema = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)


def _log_probability(model: LogBilinear, before: np.ndarray, last: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Log probability of each symbol after its context; equal contexts share one row of the product."""
    n = len(model.bias)
    context = before * n + last
    order = np.argsort(context, kind="stable")
    distinct, first = np.unique(context[order], return_index=True)
    first = np.r_[first, len(order)]
    result = np.empty(len(symbol))
    for at in range(0, len(distinct), _SCORED_AT_ONCE):
        part = distinct[at : at + _SCORED_AT_ONCE]
        shares = model.log_shares(part // n, part % n)
        rows = order[first[at] : first[at + len(part)]]
        result[rows] = shares[np.searchsorted(part, context[rows]), symbol[rows]]
    return result


def _log_within_class(
    model: LogBilinear, counts: Counts, before: np.ndarray, last: np.ndarray, symbol: np.ndarray, member: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Log probability of each word within its class after its context; 0 for symbols that are no class."""
    result = np.zeros(len(symbol))
    rare = np.flatnonzero(symbol > len(counts.frequent))
    kinds = symbol[rare] - len(counts.frequent) - 1
    rare = rare[np.argsort(kinds, kind="stable")]
    bounds = np.searchsorted(np.sort(kinds), np.arange(counts.classes + 1))
    ends = np.r_[counts.places[1:], len(counts.amounts)]
    n = len(model.bias)
    for k in np.flatnonzero(np.diff(bounds)):
        rows = rare[bounds[k] : bounds[k + 1]]
        contexts, place = np.unique(before[rows] * n + last[rows], return_inverse=True)
        order = np.argsort(place, kind="stable")
        first = np.searchsorted(place[order], np.arange(len(contexts) + 1))
        for at in range(0, len(contexts), _SCORED_AT_ONCE):
            part = contexts[at : at + _SCORED_AT_ONCE]
            chosen = order[first[at] : first[at + len(part)]]
            shares = model.log_member_shares(part // n, part % n, counts.places[k], ends[k])
            result[rows[chosen]] = shares[place[chosen] - at, member[rows[chosen]] - counts.places[k]]
        unlisted = rows[member[rows] == counts.places[k]]
        result[unlisted] += np.log(count[unlisted] + 1) - math.log(counts.unlisted[k])
    return result
