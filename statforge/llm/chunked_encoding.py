"""Encoding and decoding of whole texts, with chunks that documents share encoded once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statforge.llm.token_cache import TokenCache, token_cache

#: Bytes that decide whether a chunk ends, and the mean length of chunks as a power of two.
WINDOW = 32
MEAN_BITS = 10
#: Bytes of chunks and ids that a worker remembers before it starts afresh.
MAX_REMEMBERED = 64 << 20
_WHITE = re.compile(rb"\s")
_LAST_WHITE = re.compile(rb"\s\S*\Z")
_VALUES = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """The text cut where a rolling hash of the last ``WINDOW`` bytes says so.

    Cuts depend on nothing but the bytes just before them, so a passage is cut
    alike in every document, wherever it stands.
    """
    sums = np.cumsum(_VALUES[np.frombuffer(text, np.uint8)], dtype=np.uint32)
    rolled = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint32(0x9E3779B1)
    cuts = [0, *(np.flatnonzero(rolled < np.uint32(1 << (32 - MEAN_BITS))) + WINDOW + 1).tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


class ChunkEncoder:
    """Encodes texts chunk by chunk for a vocabulary whose pieces never span white space.

    A chunk's ids hold from its first to its last white space. What lies
    beyond may belong to a word that the cut divided, so around each join the
    text is encoded again, from the last white space before it to the first
    one after it, over as many chunks as that takes. From there on no piece
    depends on the other side, and the ids agree with those of the whole text.
    """

    def __init__(self, cache: TokenCache) -> None:
        if cache.words is None:
            raise ValueError("chunks can be joined only for a vocabulary that drops white space")
        self.cache, self.known, self.size = cache, {}, 0

    def encode(self, text: str) -> bytes:
        out, joint = [], b""
        for chunk in chunks(text.encode()):
            head, ids, tail = self.known.get(chunk) or self._learn(chunk)
            joint += head
            if ids is not None:
                out += (self.cache.encode(joint.decode()), ids)
                joint = tail
        out.append(self.cache.encode(joint.decode()))
        return b"".join(out)

    def _learn(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """The text before the first white space, the ids from there to the last, and the text after it."""
        first, last = _WHITE.search(chunk), _LAST_WHITE.search(chunk)
        if first is None:
            return chunk, None, b""
        a, b = first.start(), last.start() + 1
        found = chunk[:a], self.cache.encode(chunk[a:b].decode()), chunk[b:]
        self.size += 2 * len(chunk) + len(found[1]) + 300
        if self.size > MAX_REMEMBERED:
            self.known.clear()
            self.size = 0
        self.known[chunk] = found
        return found


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(token_cache(path))


def _encoded(texts: list[str | None], tokenizer: str) -> Iterator[tuple[np.ndarray, str]]:
    """Ids and decoded text of each text."""
    encoder = _encoder(tokenizer)
    for text in texts:
        ids = np.frombuffer(encoder.encode(text or ""), encoder.cache.dtype)
        yield ids, encoder.cache.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the text the ids stand for) of every row.

    ``tokenizer`` is the path of a ``tokenizers`` file that every worker can
    read. The ids are those of the whole text without special tokens; the
    decoded text keeps the vocabulary's own word marks. Null and empty texts
    have no ids and decode to an empty string.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100)
                found = list(_encoded(rows["text"].to_pylist(), tokenizer))
                ids = pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32()))
                columns = [rows["doc_id"], ids, pa.array([d for _, d in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """What :func:`encoded_documents` finds, as digests made where the text is.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8) let two
    corpora or tokenizer versions be compared without moving the ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["text"].to_pylist()
            found = [
                (len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                for ids, decoded in _encoded(rows, tokenizer)
            ]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
