"""Helpers shared by the corpus operators: ASCII lower-casing, word hashing and batched Python work."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Functions of this package travel to the executors with the task that runs them, so
# the library needs to be installed only where the session is.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

#: Space, tab, line feed, vertical tab, form feed, carriage return: what ends a word.
SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/pages.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that on ASCII text, and much faster than ``translate``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    Each byte has a random value, and a word's hash is the sum of its bytes' values times
    powers of an odd number, taken from running sums over the whole batch. ``separators``
    end words; ``fold`` makes A-Z equal to a-z.
    """

    _BASE = 0x9E3779B97F4A7C15
    _CHUNK = 1 << 20

    def __init__(self, separators: bytes = SPACES.encode(), fold: bool = True) -> None:
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
        if fold:
            self.values[65:91] = self.values[97:123]
        self.values[list(separators + b"\n")] = 0
        self._grow(self._CHUNK)

    def _grow(self, size: int) -> None:
        inverse = pow(self._BASE, -1, 1 << 64)
        self.powers, self.inverses = (
            np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64) for base in (self._BASE, inverse)
        )

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All hashes in order, and where each text's begin (one more bound than texts)."""
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        found, bounds, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
        while first < len(encoded):
            last, size = first, 0
            while last < len(encoded) and (last == first or size + len(encoded[last]) < self._CHUNK):
                size += len(encoded[last]) + 1
                last += 1
            hashes, ends = self._chunk(encoded[first:last], size)
            bounds.append(bounds[-1][-1] + ends)
            found.append(hashes)
            first = last
        return np.concatenate(found), np.concatenate(bounds)

    def _chunk(self, encoded: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.powers):
            self._grow(size)
        values = self.values[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
        inside = np.zeros(size + 1, np.int8)
        inside[1:] = values != 0
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self.powers[:size], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        return hashes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def map_batches(
    df: DataFrame, function: Callable[..., dict[str, list]], schema: str, rows: int = 2000
) -> DataFrame:
    """Run ``function`` over column lists of at most ``rows`` rows, inside the tasks that hold them.

    ``function`` takes one list for each column of ``df``, in order, and returns the
    lists of the columns of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(spark_schema)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(*(c.to_pylist() for c in batch.slice(start, rows).columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, spark_schema)
