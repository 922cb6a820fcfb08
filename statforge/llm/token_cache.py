"""Exact token ids of whole texts, encoding every distinct word once per worker."""

from __future__ import annotations

import json
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered before a worker starts afresh; about 200 MB.
MAX_WORDS = 1_000_000
#: Lower-case Latin letters that no normalisation changes.
_LATIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: White space for Python only.
_CONTROLS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies, as a translation table."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = _byte_letters()


class _Words(dict):
    """Ids, as bytes, by word of a vocabulary that lower-cases and drops white space."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self.tokenizer, self.pieces = tokenizer, tokenizer.model.tokenize
        self.code = "H" if dtype == "<u2" else "I"

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".,;:!?" and _LETTERS(word[-2]):
            ids = self[word[:-1]] + self[word[-1]]
        elif _LETTERS(word) and word != (low := word.lower()) and _LATIN(low):
            ids = self[low]
        elif _LATIN(word):
            shown = word.encode().decode("latin-1").translate(_BYTES)
            ids = array(self.code, [t.id for t in self.pieces(shown)]).tobytes()
        else:
            ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class _Entangled(Exception):
    """White space in which the pieces of neighbouring words depend on each other."""


class _SpacedWords(dict):
    """Ids, as bytes, by word after a space, of a byte-level vocabulary; a key may start with a line end instead."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self.tokenizer, self.pieces = tokenizer, tokenizer.model.tokenize
        self.code = "H" if dtype == "<u2" else "I"

    def __missing__(self, word: str) -> bytes:
        body = word.removeprefix("\n")
        if body.split() != [body]:
            raise _Entangled
        if len(word) > 1 and word[-1] in ".,;:!?" and _LETTERS(word[-2]):
            stop = array(self.code, [t.id for t in self.pieces(word[-1])]).tobytes()
            ids = self[word[:-1]] + stop
        elif _LETTERS(word):
            shown = f" {word}".encode().decode("latin-1").translate(_BYTES)
            ids = array(self.code, [t.id for t in self.pieces(shown)]).tobytes()
        elif _LETTERS(body):
            shown = [part.encode().decode("latin-1").translate(_BYTES) for part in ("\n", body)]
            ids = array(self.code, [t.id for part in shown for t in self.pieces(part)]).tobytes()
        else:
            text = word if word[:1] == "\n" else f" {word}"
            ids = array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class TokenCache:
    """Encodes as the ``tokenizers`` library does with the given file, without special tokens, truncation or padding.

    No piece of a word-level vocabulary spans white space, and none of a
    byte-level one reaches beyond the single space before a word. So texts are
    cut there and each word's ids looked up; those of a plain word come
    straight from the vocabulary's merges, all others from the whole encoder.
    Texts in which white space runs together, and other kinds of tokenizer,
    are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        with open(path, encoding="utf-8") as source:
            parts = json.load(source)
        normal, cut = json.dumps(parts["normalizer"]), parts["pre_tokenizer"] or {}
        self.words = self.spaced = None
        # Cached ids have the machine's byte order; the few big-endian ones encode whole texts.
        if sys.byteorder == "big":
            return
        if '"Lowercase"' in normal and '"Removed"' in json.dumps(cut):
            self.words = _Words(self.tokenizer, self.dtype)
        elif parts["normalizer"] is None and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]:
            self.spaced = _SpacedWords(self.tokenizer, self.dtype)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned integers of :attr:`dtype`."""
        if self.words is not None and not any(c in text for c in _CONTROLS):
            if len(self.words) > MAX_WORDS:
                self.words.clear()
            return b"".join(map(self.words.__getitem__, text.split()))
        if self.spaced is not None and text and not text[0].isspace():
            if len(self.spaced) > MAX_WORDS:
                self.spaced.clear()
            first, *rest = text.replace("\n", " \n").split(" ")
            try:
                return self._whole(first) + b"".join(map(self.spaced.__getitem__, rest))
            except _Entangled:
                pass
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()


@lru_cache(maxsize=4)
def token_cache(path: str) -> TokenCache:
    """The worker's own cache for the tokenizer file at ``path``, kept from task to task."""
    return TokenCache(path)
