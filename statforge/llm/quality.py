"""Quality rules on the text itself, with repetition found by a suffix array of the document's words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statforge.llm.suffixes import covered, suffix_array

#: Words are split at ASCII white space and nowhere else.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: A repeat is a run of at least so many words that occurs twice in the document.
REPEAT_WORDS = 5
#: Least words of a document, and most of them, per hundred, within repeats.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class RepeatLimits(NamedTuple):
    """What a document may repeat, counted in maximal repeated substrings of at least ``least_words`` words.

    ``covered`` is the largest share of the words' characters within them, and
    ``longest`` the most words in one. ``longest`` holds only where repeats
    cover more than the share ``spared``, so a long text may quote itself once
    but not hold a whole section twice.
    """

    least_words: int = 10
    covered: float = 0.1
    longest: int = 100
    spared: float = 0.03


#: Words whose repeats are searched at once; one longer document is still searched whole.
_SLICE_WORDS = 1 << 20


def _longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that recurs in its document, or 0 below REPEAT_WORDS.

    Words that start no recurring run of REPEAT_WORDS are set aside by
    hashing; what is left is sorted as suffixes, each run of words ended by a
    symbol of its own and the words of different documents told apart. The
    longest repeat from a word is then its longer prefix in common with either
    neighbour.
    """
    n, k = len(words), REPEAT_WORDS
    result = np.zeros(n, np.int64)
    if n < k:
        return result
    odd = np.uint64(0x9E3779B97F4A7C15)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * odd
    mixed ^= mixed >> np.uint64(29)
    window = (document.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    for j in range(k):
        window[: n - j] = (window[: n - j] ^ mixed[j:]) * odd
        window ^= window >> np.uint64(31)
    whole = np.zeros(n, bool)
    whole[: max(0, n - k + 1)] = document[: max(0, n - k + 1)] == document[k - 1 :]
    slot = (window >> np.uint64(42)).astype(np.int64)
    maybe = whole & (np.bincount(slot[whole], minlength=1 << 22)[slot] > 1)
    at = np.flatnonzero(maybe)
    _, which, times = np.unique(window[at], return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    if not len(at):
        return result
    inside = np.flatnonzero(covered(at, np.full(len(at), k), n))
    # A gap of one symbol after every run of kept words, and where a document ends.
    ends = np.append((np.diff(inside) > 1) | (np.diff(document[inside]) > 0), True)
    place = np.arange(len(inside)) + np.concatenate(([0], np.cumsum(ends)[:-1]))
    _, ids = np.unique(document[inside] * (int(words.max()) + 1) + words[inside], return_inverse=True)
    symbols = np.arange(len(inside) + int(ends.sum())) + int(ids.max()) + 1
    symbols[place] = ids
    origin = np.full(len(symbols), -1)
    origin[place] = inside
    order, shared = suffix_array(symbols)
    longest = np.zeros(len(symbols), np.int64)
    np.maximum.at(longest, order[:-1], shared)
    np.maximum.at(longest, order[1:], shared)
    found = longest[place]
    result[inside] = np.where(found >= k, found, 0)
    return result


def _measure(texts: list[str], limits: RepeatLimits) -> dict[str, np.ndarray]:
    ids = defaultdict(count().__next__)
    words, lengths, sizes, lines = [], [], [], []
    for text in texts:
        own = WORD.findall(text)
        words.append(np.fromiter(map(ids.__getitem__, own), np.int64, len(own)))
        lengths.append(np.fromiter(map(len, own), np.int64, len(own)))
        sizes.append(len(own))
        filled = [line for line in text.split("\n") if WORD.search(line)]
        lines.append(len(filled) - len(set(filled)))
    n, size = np.array(sizes, np.int64), np.concatenate([*lengths, np.zeros(0, np.int64)])
    document = np.repeat(np.arange(len(texts)), n)
    repeats = _longest_repeats(np.concatenate([*words, np.zeros(0, np.int64)]), document)
    per_document = lambda values: np.bincount(document, values, len(texts)).astype(np.int64)
    spans = lambda least: covered(at := np.flatnonzero(repeats >= least), repeats[at], len(repeats))
    chars, longest = per_document(size), np.zeros(len(texts), np.int64)
    np.maximum.at(longest, document, repeats)
    repeated, long_chars = per_document(spans(REPEAT_WORDS)), per_document(spans(limits.least_words) * size)
    share = long_chars / np.maximum(chars, 1)
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    return {
        "n_words": n,
        "word_chars": chars,
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": repeated,
        "longest_repeat": longest,
        "repeated_share": share,
        "base_failed": failed,
        "kept": ~failed & (share <= limits.covered) & ((longest <= limits.longest) | (share <= limits.spared)),
    }


def _measured(batch: pa.RecordBatch, limits: RepeatLimits) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """The batch in slices of a bounded number of characters, each with its measures."""
    texts = [t or "" for t in batch["text"].to_pylist()]
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= 6 * _SLICE_WORDS or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), _measure(texts[start : i + 1], limits)
            start, chars = i + 1, 0


def quality_report(docs: DataFrame, limits: RepeatLimits = RepeatLimits()) -> DataFrame:
    """One row per input row with the counts of its text and two verdicts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in repeats of five or more words) are plain
    counts. ``base_failed`` marks texts of under ten words or with over a
    fifth of their words repeated. ``kept`` is false for those and for texts
    whose maximal repeated substrings break ``limits``; ``repeated_share`` and
    ``longest_repeat`` (in words) say by how much. A null or empty text has no
    words and fails.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _measured(batch, limits):
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {counts}"
    return docs.select("doc_id", "text").mapInArrow(
        report, f"{schema}, repeated_share double, base_failed boolean, kept boolean"
    )


def keep_good(docs: DataFrame, limits: RepeatLimits = RepeatLimits()) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_report` keeps, all columns as they are."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _measured(batch, limits):
                yield rows.filter(pa.array(found["kept"]))

    return docs.mapInArrow(good, docs.schema)
