"""Token ids of a corpus as flat binary files with document offsets, written and read through memory maps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.llm.storage import map_array, new_folder, write_array
from statforge.llm.token_cache import token_cache

_INDEX = "part long, documents long, tokens long, ids_file string, offsets_file string, doc_ids_file string, dtype string"
#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the folder and its index, one row per part in that order. A part
    has three files: the ids as flat unsigned integers of ``dtype`` (16 bits
    if the vocabulary allows), the 64-bit offset of each document within the
    part and one for its end, and the document ids. ``first_token`` of the
    index, a prefix sum over the parts, is what to add to a part's offsets to
    place its documents in the corpus.

    A document without text, null included, is its end id alone. Rows with
    equal ids stay side by side; null ids come first. A task that runs twice
    writes other files, and the index names those of the attempt that counted.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = token_cache(tokenizer)
        end = np.array([end_id], cache.dtype).tobytes()
        lengths, doc_ids = [], []

        def encoded() -> Iterator[np.ndarray]:
            for batch in batches:
                doc_ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch["text"]:
                    ids = cache.encode(text.as_py() or "") + end
                    lengths.append(len(ids) // len(end))
                    yield np.frombuffer(ids, np.uint8)

        part = TaskContext.get().partitionId()
        ids_file = write_array(folder, f"ids-{part:06}", encoded())
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype("<i8")
        names = write_array(folder, f"offsets-{part:06}", [offsets]), write_array(folder, f"docs-{part:06}", doc_ids)
        row = [part, len(lengths), int(offsets[-1]), ids_file, *names, cache.dtype]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [c.split()[0] for c in _INDEX.split(", ")])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Written out at once: reading the index again must not encode the corpus again.
    parts = ordered.mapInArrow(write, _INDEX).checkpoint()
    # One row per part, so the running sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return folder, parts.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``.

    Each part's files are memory-mapped by one task. The checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = map_array(folder, part["ids_file"], part["dtype"])
                offsets = map_array(folder, part["offsets_file"], "<i8")
                doc_ids = map_array(folder, part["doc_ids_file"], "<i8")
                for at in range(0, len(doc_ids), 10_000):
                    own, bounds = doc_ids[at : at + 10_000], offsets[at : at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])]
                    starts, lengths = pa.array(bounds[:-1] + part["first_token"]), pa.array(np.diff(bounds))
                    columns = [pa.array(own, mask=own == NO_ID), starts, lengths, pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One part to a task, wherever the index came from.
    spread = index.repartition(max(1, index.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
