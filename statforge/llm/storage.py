"""Flat arrays in the cluster's shared folder: written by tasks, memory-mapped by later ones."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder beneath the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    For results used several times: later reads fetch only the columns they
    need, and a lost executor costs no recomputation.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keep_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``listed``; rows that repeat both id and text come once.

    Null ids are matched like any other value.
    """
    ids = listed.select(F.col("doc_id").alias("_listed")).checkpoint()
    rows = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_listed"]), "left_semi")
    unique = ids.groupBy("_listed").count().where("count > 1").isEmpty()
    return rows if unique else rows.dropDuplicates(["doc_id", "text"])


def _resolve(uri: str) -> tuple[fs.FileSystem, str, bool]:
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path, True
    store, path = fs.FileSystem.from_uri(uri)
    return store, path, False


def write_array(folder: str, name: str, parts: Iterable[np.ndarray]) -> str:
    """Write the arrays one after another to a file of their own and return its name.

    The name carries a random suffix, so a repeated attempt of a task never
    touches the file of another; readers go by the returned names.
    """
    store, path, _ = _resolve(folder)
    store.create_dir(path, recursive=True)
    own = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{own}") as out:
        for part in parts:
            out.write(np.ascontiguousarray(part).data)
    return own


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The file as a read-only array: memory-mapped on a mounted folder, else read from the store."""
    store, path, local = _resolve(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.empty(0, dtype)
    if local:
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read(), dtype)


#: Parts of one array that a worker keeps open, and bytes of those that it had to read into memory.
OPEN_PARTS = 64
HELD_BYTES = 128 << 20


class Parts:
    """An array kept in parts, each a file; ``starts`` gives the first place of each part and the end of the last.

    Only the parts used last stay open, so neither open files nor memory grow with the array.
    """

    def __init__(self, folder: str, names: list[str], sizes: list[int], dtype: str) -> None:
        self.folder, self.names, self.dtype = folder, names, dtype
        self.starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        self.open: dict[int, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def part(self, i: int) -> np.ndarray:
        found = self.open.pop(i) if i in self.open else map_array(self.folder, self.names[i], self.dtype)
        self.open[i] = found
        held = sum(a.nbytes for a in self.open.values() if not isinstance(a, np.memmap))
        while len(self.open) > 1 and (len(self.open) > OPEN_PARTS or held > HELD_BYTES):
            oldest = self.open.pop(next(iter(self.open)))
            held -= 0 if isinstance(oldest, np.memmap) else oldest.nbytes
        return found

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``, 0 where a place is negative."""
        out = np.zeros(len(places), self.dtype)
        part = np.searchsorted(self.starts, places, "right") - 1
        for i in np.unique(part[places >= 0]):
            own = np.flatnonzero(part == i)
            out[own] = self.part(i)[places[own] - self.starts[i]]
        return out

    def find(self, values: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The places of ``values``, each to be sought in its sorted part, or -1."""
        out = np.full(len(values), -1)
        for i in np.unique(part):
            own, known = np.flatnonzero(part == i), self.part(i)
            if len(known):
                at = np.minimum(np.searchsorted(known, values[own]), len(known) - 1)
                out[own] = np.where(known[at] == values[own], at + self.starts[i], -1)
        return out


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


class HashSet:
    """64-bit hashes in sorted files, one for each value of their first bits."""

    def __init__(self, hashes: Parts, bits: int) -> None:
        self.hashes, self.bits = hashes, bits

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(hashes, return_inverse=True)
        return (self.hashes.find(distinct, top_bits(distinct, self.bits)) >= 0)[which]


def stored_hashes(df: DataFrame, folder: str, part_size: int = 1 << 21) -> HashSet:
    """The distinct values of the long column ``hash``, stored for tasks to look up."""
    df = df.select("hash").checkpoint()
    bits = max(0, math.ceil(math.log2(max(1, df.count()) / part_size)))

    def store(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        hashes = np.unique(rows["hash"].to_numpy().view(np.uint64))
        return pa.table({"part": [key[0].as_py()], "size": [len(hashes)], "name": [write_array(folder, "hashes", [hashes])]})

    part = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    stored = df.withColumn("part", part).groupBy("part").applyInArrow(store, "part long, size long, name string")
    index = {r["part"]: r for r in stored.collect()}
    none = {"size": 0, "name": write_array(folder, "none", [])}
    rows = [index.get(i, none) for i in range(1 << bits)]
    return HashSet(Parts(folder, [r["name"] for r in rows], [r["size"] for r in rows], "<u8"), bits)
