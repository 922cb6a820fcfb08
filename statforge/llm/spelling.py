"""Words of a corpus grouped with their spelling variants: each rare word with the common one it was likely meant to be."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.storage import settled

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near one that occurs at least this many times as often.
DOMINANCE = 5
#: Of one in this many runs of a document a letter is left out, which gives every corpus some known misspellings.
DAMAGE = 199
#: Different words that a task counts before it hands on their counts.
_HELD = 1 << 18
#: The letters of a word are dealt to this many parts; one edit changes two of them at most.
LETTER_PARTS = 4
#: A word is cut into this many pieces; one edit leaves all but one of them as they are.
PIECES = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, damage: int = DAMAGE) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_length`` letters and ``min_count`` uses.

    Words are the maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF,
    with A-Z in lower case. If ``damage`` divides the CRC-32 of
    ``<doc_id>:<run>``, the run counts without one letter, whose place that
    checksum gives as well; the same run is then damaged wherever it stands in
    the document. Null texts have no words, and a null id is written as empty.
    """
    # A shorter run can only lose letters, so it never counts.
    runs = re.compile(f"[a-zÀ-ÿ]{{{max(1, min_length)},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                id_sum = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
                # Bytes lower only A-Z.
                for run, n in Counter(runs.findall((text.as_py() or "").encode().lower().decode())).items():
                    checksum = zlib.crc32(run.encode(), id_sum)
                    if checksum % damage == 0:
                        gone = checksum % len(run)
                        run = run[:gone] + run[gone + 1 :]
                    total[run] += n
                if len(total) > _HELD:
                    yield held()
                    total.clear()
        yield held()

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) & (F.char_length("word") >= min_length))


def _letter_sums(word: str, parts: int, known: dict[tuple[str, int], int]) -> list[int]:
    """For every part the sum of the hashes of those (letter, occurrence) pairs of the word that belong to it."""
    sums, seen = [0] * parts, {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        pair = letter, seen[letter]
        if pair not in known:
            known[pair] = xxhash.xxh64_intdigest(f"{letter}{seen[letter]}")
        sums[known[pair] % parts] += known[pair]
    return [s & 0xFFFFFFFFFFFFFFFF for s in sums]


def _frames(word: str, pieces: int) -> list[int]:
    """Hashes of the word without one of its pieces, as the shorter or equal word of a pair and then as the longer one."""
    out = []
    for extra in (0, 1):
        length = len(word) - extra
        for i in range(pieces):
            start, end = length * i // pieces, length * (i + 1) // pieces
            out.append(xxhash.xxh64_intdigest(f"{length} {i} {word[:start]} {word[end + extra:]}"))
    return out


def signatures(words: list[str], letter_parts: int = LETTER_PARTS, pieces: int = PIECES) -> np.ndarray:
    """Keys of every word, one row each, such that two words one edit apart have a key in common.

    The letters of a word form a set of (letter, occurrence) pairs, which is a
    binary vector. One edit changes it in two places at most. Its dimensions
    are dealt to ``letter_parts`` parts; for every choice of two parts the
    others make up one signature, and for at least one choice the two words
    agree on it. As words with the same letters in another order would agree
    too, each signature is joined with the word's text outside one of its
    pieces, which an edit within that piece leaves as it is. The first half of
    the keys are those of a word not longer than its partner.
    """
    known: dict[tuple[str, int], int] = {}
    sums = np.array([_letter_sums(w, letter_parts, known) for w in words], np.uint64).reshape(-1, letter_parts)
    whole = sums.sum(axis=1)
    choices = [
        (whole - sums[:, a] - sums[:, b]) * _MIX + np.uint64(i)
        for i, (a, b) in enumerate(combinations(range(letter_parts), 2))
    ]
    frames = np.array([_frames(w, pieces) for w in words], np.uint64).reshape(-1, 2 * pieces)
    return ((frames[:, :, None] ^ np.stack(choices, axis=1)[:, None]) * _MIX).reshape(len(words), -1)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word``, distinct, and ``n``) one inserted, deleted or replaced letter apart, in both orders.

    Returns ``word``, ``near`` and ``near_n``. Words are joined on their
    :func:`signatures` and compared within the join, so only true pairs leave it.
    The join always shuffles: a word has dozens of keys, so a table of words that
    looks small enough to be sent to every task is not when it reaches the driver.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                rows = batch.slice(at, 5000)
                keys = signatures(rows["word"].to_pylist())
                own = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                longer = np.tile(np.arange(keys.shape[1]) >= keys.shape[1] // 2, len(keys))
                columns = [pa.array(keys.ravel().view(np.int64)), pa.array(longer), rows["word"].take(own), rows["n"].take(own)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "longer", "word", "n"])

    keyed = words.select("word", "n").mapInArrow(spread, "key long, longer boolean, word string, n long")
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = (
        a.join(b, F.col("a.key") == F.col("b.key"))
        .where((F.col("a.word") < F.col("b.word")) & ~(F.col("a.longer") & F.col("b.longer")) & one_edit)
        .select(F.col("a.word").alias("x"), F.col("a.n").alias("x_n"), F.col("b.word").alias("y"), F.col("b.n").alias("y_n"))
        .distinct()
    )
    both = F.array(F.struct(F.col("x").alias("word"), F.col("y").alias("near"), F.col("y_n").alias("near_n")),
                   F.struct(F.col("y").alias("word"), F.col("x").alias("near"), F.col("x_n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``words`` (``word``, distinct, and ``n``) with their near words and what each is likely a variant of.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (of equals the first in code-point order) and ``form_n`` its
    occurrences, if these are at least ``dominance`` times ``n``; else both are
    null. ``root`` is reached by going from form to form until a word has none.

    Occurrences grow ``dominance``-fold with every step, so such a path is
    short, and halving it each round settles all roots in a few joins.
    """
    words = settled(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("first")
    )
    strong = -F.col("first.col1") >= dominance * F.col("n")
    found = settled(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(strong, F.col("first.near")).alias("form"), F.when(strong, -F.col("first.col1")).alias("form_n"),
        ),
        "variants",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
