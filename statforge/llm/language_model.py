"""An interpolated modified Kneser-Ney bigram model of a corpus, and the score it gives to every text.

The model is counted in Spark and stored as flat arrays in the shared folder,
which workers memory-map to score:

- the words: sorted 64-bit hashes with their counts; a word's number is its
  place among them;
- the bigrams: sorted pairs of word numbers with their counts;
- per word number, how many distinct words follow it once, twice or more
  often, and how many distinct words it follows.

Every array comes in parts that tasks build on their own. Parts of the bigrams
hold equal shares of the running text, so the followers of a very frequent
word are spread over several.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.storage import Parts, new_folder, top_bits, write_array

#: Stands for the end of a text, and as the word before its first. No word is empty.
END = b""
#: Words in a part of the vocabulary, running words in a part of the bigrams; a part fills under 100 MB in its task.
PART_WORDS = 1 << 21
PART_TOKENS = 1 << 22
#: Parts of the bigrams at most. Their index is sent to every task, so in a very large corpus the parts grow instead.
MAX_PARTS = 1 << 15
#: Characters handled at once, which bounds a worker's memory.
_SLICE_CHARS = 6 << 20
#: Per word number: distinct words that follow it once, twice and more often, and distinct words before it.
_AROUND = "<u4,<u4,<u4,<u4"


def _tokens(text: str | None) -> list[bytes]:
    """A-Z lower-cased, split at ASCII white space, then one end."""
    return [*(text or "").encode().lower().split(), END]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for batch in batches:
        texts, start, size = batch["text"].to_pylist(), 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= _SLICE_CHARS or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), [_tokens(t) for t in texts[start : i + 1]]
                start, size = i + 1, 0


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its values."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(first) else values


@dataclass
class Vocabulary:
    """The training words: sorted hashes, their counts, and the running count before each."""

    hashes: Parts
    counts: Parts
    before: Parts
    bits: int
    part_tokens: np.ndarray
    #: Running words to a part of the bigrams.
    share: int

    @property
    def tokens(self) -> int:
        return int(self.part_tokens[-1])

    @property
    def size(self) -> int:
        return int(self.hashes.starts[-1])

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all words in turn, -1 for those that training did not see."""
        local = defaultdict(count().__next__)
        places = np.fromiter((local[w] for words in texts for w in words), np.int64)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in local), np.uint64, len(local))
        order = np.argsort(hashes)
        found = np.empty(len(local), np.int64)
        found[order] = self.hashes.find(hashes[order], top_bits(hashes[order], self.bits))
        return found[places]

    def pairs(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in turn, and of the word before each; an end comes before the first of a text."""
        second = self.numbers(texts)
        # Every text ends in an end, which thus precedes the next one.
        return np.concatenate((second[-1:], second[:-1])), second

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        """The part that holds each bigram (first * size + second), in ascending order of the bigrams.

        A bigram's place in the running text is estimated from the first
        word's running count and, within it, from the second word's number.
        """
        first, second = keys // self.size, keys % self.size
        within = (second / self.size * self.counts.take(first)).astype(np.int64)
        base = self.part_tokens[np.searchsorted(self.before.starts, first, "right") - 1]
        return (base + self.before.take(first) + within) // self.share


def count_words(docs: DataFrame, folder: str, part_words: int = PART_WORDS, share: int = PART_TOKENS) -> Vocabulary:
    """Count the words of all texts and store them under ``folder``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen))
            counts = pa.array(np.fromiter(seen.values(), np.int64, len(seen)))
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), counts], ["hash", "times"])

        for _, texts in _slices(batches):
            for tokens in texts:
                seen.update(tokens)
            if len(seen) > PART_WORDS // 4:
                yield out()
                seen.clear()
        yield out()

    counted = docs.select("text").mapInArrow(words, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    counted = counted.checkpoint()
    bits = max(0, math.ceil(math.log2(max(1, counted.count()) / part_words)))

    def store(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes, times = rows["hash"].to_numpy().view(np.uint64), rows["times"].to_numpy()
        order = np.argsort(hashes)
        times = times[order]
        names = [
            write_array(folder, "words", [hashes[order]]),
            write_array(folder, "times", [times]),
            write_array(folder, "before", [np.cumsum(times) - times]),
        ]
        return pa.table({"part": [key[0].as_py()], "size": [len(times)], "tokens": [int(times.sum())], "names": [names]})

    # Hashes are even, so parts by their first bits are too, and follow each other in order.
    part = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    stored = counted.withColumn("part", part).groupBy("part").applyInArrow(
        store, "part long, size long, tokens long, names array<string>"
    )
    index = {r["part"]: r for r in stored.collect()}
    empty = write_array(folder, "none", [])
    rows = [index.get(i) or {"size": 0, "tokens": 0, "names": [empty] * 3} for i in range(1 << bits)]
    sizes = [r["size"] for r in rows]
    arrays = [Parts(folder, [r["names"][i] for r in rows], sizes, t) for i, t in enumerate(("<u8", "<i8", "<i8"))]
    part_tokens = np.concatenate(([0], np.cumsum([r["tokens"] for r in rows]))).astype(np.int64)
    return Vocabulary(*arrays, bits, part_tokens, max(share, int(part_tokens[-1]) // MAX_PARTS + 1))


@dataclass
class Model:
    """All that scoring needs; arrays stay in their files."""

    words: Vocabulary
    bigrams: Parts
    times: Parts
    around: Parts
    #: Discounts for counts of one, two and more: of bigrams, and of the distinct words before a word.
    discounts: np.ndarray
    lower_discounts: np.ndarray
    #: Number of distinct bigrams, and of words with one, two and more distinct words before them.
    distinct: int
    spread: np.ndarray

    def log10(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 of the probability of each second word after the first; negative numbers are unknown words."""
        size, around = self.words.size, self.around.take(second)
        before = around["f3"].astype(np.int64)
        left = (self.lower_discounts * self.spread).sum() / max(self.distinct, 1) if self.distinct else 1.0
        lower = _discounted(before, self.lower_discounts) / max(self.distinct, 1) + left / (size + 1)
        keys = np.where((first >= 0) & (second >= 0), first * size + second, -1)
        distinct, which = np.unique(keys, return_inverse=True)
        known = distinct >= 0
        times = np.zeros(len(distinct), np.int64)
        if known.any():
            times[known] = self.times.take(self.bigrams.find(distinct[known], self.words.part_of(distinct[known])))
        total = self.words.counts.take(first)
        after = self.around.take(first)
        freed = sum(d * after[f"f{i}"] for i, d in enumerate(self.discounts))
        higher = (_discounted(times[which], self.discounts) + freed * lower) / np.maximum(total, 1)
        return np.log10(np.where(total > 0, higher, lower))


def _discounted(times: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.maximum(times - np.concatenate(([0.0], discounts))[np.minimum(times, 3)], 0)


def _discounts(tally: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4.

    A tally of 0, as small corpora have, counts as 1, and each discount stays within its count.
    """
    n1, n2, n3, n4 = np.maximum(tally, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])


def _tally(values: np.ndarray) -> np.ndarray:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5]


def train(docs: DataFrame, part_words: int = PART_WORDS, part_tokens: int = PART_TOKENS) -> Model:
    """Count the texts of ``docs`` and store the model in the shared folder."""
    folder = new_folder(docs.sparkSession, "bigrams")
    words = count_words(docs, folder, part_words, part_tokens)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            keys, times = _sums(*map(np.concatenate, zip(*held)))
            part = words.part_of(keys)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            for a, b in zip(cuts, cuts[1:]):
                row = [int(part[a]), keys[a:b].astype("<i8").tobytes(), times[a:b].astype("<u4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "keys", "times"])

        for _, texts in _slices(batches):
            first, second = words.pairs(texts)
            held.append(np.unique(first * words.size + second, return_counts=True))
            if sum(len(keys) for keys, _ in held) > part_tokens:
                yield from out()
                held.clear()
        if held:
            yield from out()

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", "<i8"), ("times", "<u4"))]
        keys, times = _sums(joined[0], joined[1].astype(np.int64))
        names = [write_array(folder, "bigrams", [keys]), write_array(folder, "times", [times.astype("<u4")])]
        out = [{"part": key[0].as_py(), "size": len(keys), "names": names, "tally": _tally(times).tolist()}]
        first, second = keys // words.size, keys % words.size
        for column, numbers in ((0, first[times == 1]), (1, first[times == 2]), (2, first[times > 2]), (3, second)):
            numbers, n = np.unique(numbers, return_counts=True)
            cuts = np.flatnonzero(np.diff(numbers // part_words)) + 1
            for own, found in zip(np.split(numbers, cuts), np.split(n, cuts)):
                if len(own):
                    values = (own % part_words).astype("<u4").tobytes(), found.astype("<u4").tobytes()
                    out.append({"around": int(own[0]) // part_words, "column": column, "numbers": values[0], "n": values[1]})
        return pa.Table.from_pylist(out, merged)

    merged = pa.schema(
        [("part", pa.int64()), ("size", pa.int64()), ("names", pa.list_(pa.string())), ("tally", pa.list_(pa.int64()))]
        + [("around", pa.int64()), ("column", pa.int64()), ("numbers", pa.binary()), ("n", pa.binary())]
    )
    bigrams = (
        docs.select("text").mapInArrow(pairs, "part long, keys binary, times binary").groupBy("part").applyInArrow(
            merge,
            "part long, size long, names array<string>, tally array<long>, around long, column long, numbers binary, n binary",
        )
    ).checkpoint()

    def gather(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        table = np.zeros(min(part_words, words.size - part * part_words), _AROUND)
        for row in rows.to_pylist():
            table[f"f{row['column']}"][np.frombuffer(row["numbers"], "<u4")] += np.frombuffer(row["n"], "<u4")
        before = table["f3"]
        tally = [*_tally(before).tolist(), int((before > 2).sum())]
        return pa.table({"part": [part], "size": [len(table)], "names": [[write_array(folder, "around", [table])]], "tally": [tally]})

    index = "part long, size long, names array<string>, tally array<long>"
    around = bigrams.where("around is not null").select("around", "column", "numbers", "n").groupBy("around")
    around = sorted(around.applyInArrow(gather, index).collect())
    parts = {r["part"]: r for r in bigrams.where("part is not null").select("part", "size", "names", "tally").collect()}
    # A part may lack bigrams: a frequent pair can fill its whole share of the text.
    empty = {"size": 0, "names": [write_array(folder, "none", [])] * 2, "tally": [0] * 4}
    rows = [parts.get(i, empty) for i in range(words.tokens // words.share + 1)]
    sizes, spread = [r["size"] for r in rows], np.sum([[0] * 5, *[r["tally"] for r in around]], axis=0)
    return Model(
        words,
        *[Parts(folder, [r["names"][i] for r in rows], sizes, t) for i, t in enumerate(("<i8", "<u4"))],
        Parts(folder, [r["names"][0] for r in around], [r["size"] for r in around], _AROUND),
        _discounts(np.sum([r["tally"] for r in rows], axis=0)),
        _discounts(spread[:4]),
        sum(sizes),
        spread[[0, 1, 4]],
    )


def scores(
    docs: DataFrame, held_out: Column, part_words: int = PART_WORDS, part_tokens: int = PART_TOKENS
) -> DataFrame:
    """Learn from the rows where ``held_out`` is not true and score all: one row per input row.

    ``score`` is the model's log10 probability of the text; divided by
    ``n_tokens`` (words and one end) it gives the perplexity. ``base_score``
    is that of single words with add-one smoothing, ``n_known`` the tokens seen
    in training and ``train_tokens`` all tokens of the training texts. A null
    or empty text is its end alone. With no training texts every token gets
    probability one.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(marked.where(~F.col("held_out")), part_words, part_tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.words
        for batch, texts in _slices(batches):
            first, second = words.pairs(texts)
            lengths = np.array([len(t) for t in texts])
            ends = np.cumsum(lengths)
            per_text = lambda values: np.add.reduceat(values, ends - lengths)
            times = words.counts.take(second)
            base = np.log10((times + 1) / (words.tokens + words.size + 1))
            found = {
                "held_out": batch["held_out"],
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(per_text((times > 0).astype(np.int64))),
                "train_tokens": pa.array(np.full(len(texts), words.tokens)),
                "base_score": pa.array(per_text(base)),
                "score": pa.array(per_text(model.log10(first, second))),
            }
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.values()], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
