"""Pack tokenised documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full pieces, with what is left over as the
first, shorter one. How to fill the sequences depends only on how many pieces there are
of each length, a table that never has more rows than a sequence has tokens. On it,
bin completion plans the filling: around the longest piece left, a branch-and-bound
search looks for the other lengths that waste least, starting from the best-fit filling
and leaving out fillings that another one beats. Each plan is used as often as the
counts allow. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage.llm.common import documents, map_batches
from stowage.session import write_and_reread

SEQUENCE_LENGTH = 2048
END_ID = 0
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How a byte-level tokenizer splits a text before it merges bytes.
_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
#: White space characters in a row from which on that split may fail.
_LONG_SPACE = 100_000


def byte_tokens(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a byte-level tokenizer given as JSON: by their bytes, and the special ones by their text.

    In such a vocabulary each printable Latin-1 byte stands for itself and the others for
    characters from 256 on, in order.
    """
    loaded = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in loaded["added_tokens"]}
    tokens = {bytes(map(byte_of.__getitem__, t)): i for t, i in loaded["model"]["vocab"].items() if t not in special}
    return tokens, special


def text_encoder(definition: str, special_tokens: bool = True) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a byte-level tokenizer given as JSON.

    The ids are those of the ``tokenizers`` library without added special tokens; the
    merges run in ``tiktoken``, which needs a fifth of the time. It can't split very long
    white space; ``tokenizers`` encodes texts that have such. Without
    ``special_tokens`` their strings are text like any other.
    """
    import tiktoken
    from tokenizers import Tokenizer

    ranks, special = byte_tokens(definition)
    encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    options = {"allowed_special": "all"} if special_tokens else {"disallowed_special": ()}

    def encode(text: str) -> np.ndarray:
        if len(text) > _LONG_SPACE and re.search(r"\s{%d}" % _LONG_SPACE, text):
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.encode_special_tokens = not special_tokens
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return encoding.encode_to_numpy(text, **options)

    return encode


def cut(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, after the rest if there is one."""
    rest = n_tokens % length
    starts = ([0] if rest else []) + list(range(rest, n_tokens, length))
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], n_tokens], strict=True)]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row for each piece of each document, with a checksum of its ids."""
    # The definition (a few MB) travels with the tasks: executors needn't see the file.
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoders: list[Callable] = []

    def pieces(doc_id: list, text: list) -> dict[str, list]:
        if not encoders:
            encoders.append(text_encoder(definition.value))
        out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for key, value in zip(doc_id, text, strict=True):
            ids = np.append(encoders[0](value or ""), END_ID).astype("<u4")
            for number, (start, size) in enumerate(cut(len(ids), length)):
                row = (key, number, start, size, zlib.crc32(ids[start : start + size].tobytes()))
                for column, cell in zip(out.values(), row, strict=True):
                    column.append(cell)
        return out

    return map_batches(docs.select("doc_id", "text"), pieces, _PIECES, rows=500)


def fill(largest: int, lengths: list[int], counts: dict[int, int], capacity: int, max_nodes: int = 400) -> list[int]:
    """The pieces of one sequence around ``largest``: the least waste found, longest first.

    ``lengths`` are those left, ascending; ``counts`` how many there are of each. First
    comes the whole best-fit filling. The search then takes back its last pieces, one
    more at a time, to fill their room better; a branch ends when it can't waste less than
    the best so far, and the search after ``max_nodes`` steps.
    """
    left = counts.copy()
    left[largest] -= 1
    nodes = 0
    filled: list[int] = []
    room = capacity - largest
    k = len(lengths)
    while k := bisect_right(lengths, room, hi=k):
        k -= 1
        size = lengths[k]
        times = min(left[size], room // size)
        filled += [size] * times
        left[size] -= times
        room -= size * times
    best, best_room = filled.copy(), room

    def search(room: int, longest: int, chosen: list[int]) -> None:
        nonlocal best, best_room, nodes
        if room < best_room or (room == best_room and len(chosen) < len(best)):
            best, best_room = chosen.copy(), room
        for k in range(bisect_right(lengths, min(room, longest)) - 1, -1, -1):
            if best_room == 0 or nodes >= max_nodes:
                return
            size = lengths[k]
            if not left[size]:
                continue
            # Fillings whose longest further piece is this short need too many of them to be better.
            if size * min(room // size, 8) <= room - best_room:
                return
            nodes += 1
            left[size] -= 1
            chosen.append(size)
            search(room - size, size, chosen)
            chosen.pop()
            left[size] += 1

    while filled and best_room and nodes < max_nodes:
        size = filled.pop()
        left[size] += 1
        room += size
        search(room, size - 1, filled)
    return [largest, *best]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths in one sequence, number of such sequences)`` that use up ``counts`` pieces of each length."""
    left = {size: n for size, n in counts.items() if n > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        chosen = fill(lengths[-1], lengths, left, capacity)
        uses = Counter(chosen)
        times = min(left[size] // n for size, n in uses.items())
        plan.append((chosen, times))
        for size, n in uses.items():
            left[size] -= n * times
        lengths = [size for size in lengths if left[size]]
    return plan


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: runs of pieces, by length and number of the first one."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * (1 << 48) + number.to_numpy()
        run = np.searchsorted(self.key, key, "right") - 1
        return pd.DataFrame({"sequence_id": self.sequence[run] + key - self.key[run], "offset": self.offset[run]})


def places(plan: list[tuple[list[int], int]]) -> Places:
    rows, used, sequence = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for size in chosen:
            rows.append((size * (1 << 48) + used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return Places(*(np.array(column, np.int64) for column in zip(*sorted(rows), strict=True))) if rows else Places(*[np.zeros(0, np.int64)] * 3)


def numbered_by_length(pieces: DataFrame, n_pieces: int, per_task: int = 100_000) -> DataFrame:
    """``pieces`` with ``number``, from 0 on among those of the same ``length``.

    Each length is numbered in slices of about ``per_task`` pieces or fewer, so one that
    very many documents share is spread over tasks.
    """
    slices = max(1, -(-n_pieces // per_task))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("length", "slice").count().select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    return (
        sliced.withColumn("within", F.row_number().over(within) - 1)
        .join(offsets, ["length", "slice"])
        .withColumn("number", F.col("before") + F.col("within"))
        .drop("slice", "within", "before")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The place of every piece of ``docs(doc_id, text)`` in sequences of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or
    empty text is one piece that holds only the end id. Repeated rows are packed each by
    itself. An empty table gives an empty table.
    """
    pieces = write_and_reread(tokenised_pieces(docs, tokenizer_path, length), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    found = places(plan_sequences(counts, length))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for size, number in batches:
            yield found.find(size, number)

    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", "number")
    numbered = numbered_by_length(pieces, sum(counts.values())).withColumn("place", placed)
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every document; the tokenizer is the byte-level one in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, source_dir), path)
