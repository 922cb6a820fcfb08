"""Spelling variants against plain versions, on built texts with odd rows among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from statforge.llm.spelling import count_words, group_variants, near_words, signatures

COLUMNS = "doc_id long, text string, word string, n string, key string"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def edited(word, draw):
    at, letter = draw.randrange(len(word) + 1), draw.choice("abeéñz")
    return draw.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def test_words_one_edit_apart_share_a_signature():
    draw = random.Random(6)
    for letters in ("ab", "abcdefghijklmnopqrstuvwxyzéñÿ"):
        for _ in range(2000):
            word = "".join(draw.choices(letters, k=draw.randint(1, 14)))
            other = edited(word, draw)
            if other and one_edit(word, other):
                short, long = signatures(sorted((word, other), key=len))
                half = len(short) // 2
                assert set(short[:half]) & (set(long[half:]) if len(word) != len(other) else set(long[:half])), (word, other)


def test_counts_skip_letters_by_checksum(spark):
    texts = [(1, "Straßenbahn ÉTUDES études_études x2reading's READING\nreading"), (2, ""), (3, None), (None, "reading reading"),
             (1, "reading"), (4, "a" * 100_000), (5, " ".join(f"reading{c}" for c in "abcdefghij"))]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if checksum % 3 == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1 :]
            want[run] += 1
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in texts], COLUMNS)
    assert {r.word: r.n for r in count_words(docs, 2, 1, 3).collect()} == {w: n for w, n in want.items() if len(w) >= 2}


def test_variants_follow_their_forms(spark):
    draw, words = random.Random(7), {}
    for _ in range(30):
        word = "".join(draw.choices("abcdeé", k=draw.randint(6, 9)))
        # A chain of edits, each rarer than the word before; ties are frequent.
        for n in (5**4, 5**3, 25, 25, 25, 5, 5):
            words.setdefault(word, n)
            word = edited(word, draw)
    # Words with the same letters in many orders.
    words |= {"".join(draw.sample("aabbccdd", 8)): 5 for _ in range(300)}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda v: (-words[v], v), default=None)
        if first is not None and words[first] >= 5 * words[word]:
            form[word] = first

    def root(word):
        return root(form[word]) if word in form else word

    assert any(form[w] in form for w in form)
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=str
    )


def test_no_texts_and_no_pairs(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert group_variants(count_words(none)).count() == 0
    alone = group_variants(spark.createDataFrame([("solitary", 9)], "word string, n long")).collect()
    assert [tuple(r) for r in alone] == [("solitary", None, "solitary", 9, 0, None)]


def test_keys_of_a_stored_table_are_not_broadcast(spark, workdir):
    spark.createDataFrame([("reading", 9), ("readin", 5)], "word string, n long").write.parquet(f"{workdir}/words")
    near = near_words(spark.read.parquet(f"{workdir}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, near.collect())) == [("readin", "reading", 9), ("reading", "readin", 5)]
