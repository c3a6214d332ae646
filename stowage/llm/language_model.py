"""Score texts with an n-gram language model that mixes shorter and longer contexts.

The probability of a word is a mixture of its share after the words before it and of its
probability with one word less of context; below single words lies one equal share for
every known word and one for unknown ones. How much a context counts depends on how often
it was seen: contexts are put in buckets by the power of two of their frequency, and each
bucket has a weight, learned by expectation-maximisation on texts held out of the counts.

The counts grow with the corpus and are never gathered in one place. Documents are put
together in blocks. Each block sends every word sequence it holds once, in slices by hash,
gets back how often the sequences occur in the training texts, and scores its documents.
So a sequence that is everywhere costs no more than any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import WordHasher, documents
from stowage.session import write_and_reread

#: Words of context that count, and the word itself.
ORDER = 2
#: Added to every count in the plain single-word model that scores are compared with.
ADDED = 0.1
#: What a document is for: its words are counted, they teach the weights, or neither.
COUNTED, HELD, OTHER = 0, 1, 2
#: Tokens of a block, and distinct sequences that one task adds up. More of both suit larger corpora.
BLOCK_TOKENS, SLICE_TOKENS = 1 << 20, 1 << 20

# Hashes of what ends a text and of what stands before its first word.
_END, _START = np.uint64(1), np.uint64(2)
# Shares are told apart by their logarithm, this many steps to a power of two.
_STEPS = 4
_BLOCK = "block long, fold int, doc_id array<long>, ends binary, words binary, tokens binary, n_tokens long"
_SLICE = "slice int, n int, block long, fold int, hashes binary, times binary"
_COUNTS = "block long, fold int, n int, slice int, counted binary, all binary, distinct long"
_CELLS = "cell long, times long"
_SCORES = "doc_id long, fold int, n_tokens long, n_known long, base_score double, score double"


_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
}


def pack(values: np.ndarray) -> bytes:
    """``values`` compressed, their first bytes together, then their second ones and so on.

    The higher bytes of counts, of places and of the steps between sorted hashes are mostly zero.
    """
    first_to_last = np.ascontiguousarray(values.view("u1").reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(first_to_last.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    n, size = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    found = np.frombuffer(pa.decompress(packed[8:], n * size, "zstd"), "u1")
    return np.ascontiguousarray(found.reshape(size, n).T).view(kind).reshape(n)


def pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "u8"), dtype=np.uint64)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """``rows`` as Arrow data with the columns of ``schema``."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(column, _TYPES[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def blocks(docs: DataFrame, fold: Column, block_tokens: int) -> DataFrame:
    """``docs`` in blocks of one fold and ``block_tokens`` tokens, the last of a task smaller.

    ``words`` are the sorted hashes of a block's distinct words, ``tokens`` the place of each
    token in them, and ``ends`` where the documents end.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, made = WordHasher(), 0
        waiting: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))

        def block(fold: int) -> pa.RecordBatch:
            nonlocal made
            keys, hashes = waiting.pop(fold)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            ends = np.cumsum([*map(len, hashes)])
            made += 1
            name = (TaskContext.get().partitionId() << 32) + made
            return _rows(_BLOCK, [(name, fold, keys, pack(ends), pack_sorted(words), pack(tokens.astype("u4")), len(tokens))])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                doc_id, folds, text = (c.to_pylist() for c in batch.slice(start, 500).columns)
                found, bounds = hasher(text)
                for key, fold, first, last in zip(doc_id, folds, bounds, bounds[1:]):
                    keys, hashes = waiting[fold]
                    keys.append(key)
                    hashes.append(np.append(found[first:last], _END))
                for fold in [f for f, (_, hashes) in waiting.items() if sum(map(len, hashes)) >= block_tokens]:
                    yield block(fold)
        for fold in [*waiting]:
            yield block(fold)

    return docs.select("doc_id", fold.cast("int"), "text").mapInArrow(build, _BLOCK)


class Block:
    """A row of ``blocks``, and of each token the word sequences that end with it."""

    def __init__(self, row: dict, order: int) -> None:
        self.doc_id, self.fold, self.name = row["doc_id"], row["fold"], row["block"]
        self.ends = unpack(row["ends"], "i8")
        self.starts = np.append(0, self.ends[:-1])
        words, tokens = unpack_sorted(row["words"]), unpack(row["tokens"], "u4")
        #: For each length: the sorted hashes of the distinct sequences, and each token's place in them.
        self.sequences = [(words, tokens)]
        hashes = words[tokens]
        for _ in range(order - 1):
            before = self.before(hashes, _START)
            hashes = before * np.uint64(0x9E3779B97F4A7C15) + words[tokens]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(29)
            self.sequences.append(np.unique(hashes, return_inverse=True))

    def before(self, values: np.ndarray, first: int) -> np.ndarray:
        """Each token's value of the token before it; ``first`` where a document begins."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = first
        return shifted

    def shares(self, counts: list[dict], which: str, n_tokens: int, n_docs: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length: how often each token's sequence and its context occur."""
        context = np.full(self.ends[-1], n_tokens)
        for n, (_, places) in enumerate(self.sequences, 1):
            times = np.concatenate([unpack(c[which], "i8") for c in counts if c["n"] == n])[places]
            yield times, context
            context = self.before(times, n_docs)


def sequence_counts(made: DataFrame, order: int, slices: int) -> DataFrame:
    """For each block, how often its distinct sequences occur in counted and in all training texts.

    A row answers for one slice of the block's sorted hashes of length ``n``. ``distinct``
    adds up to the number of distinct training sequences of that length.
    """
    edges = np.array([k * (1 << 64) // slices for k in range(1, slices)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, order)
                for n, (hashes, places) in enumerate(block.sequences, 1):
                    times = np.bincount(places, minlength=len(hashes)).astype("u4")
                    bounds = [0, *np.searchsorted(hashes, edges), len(hashes)]
                    yield _rows(_SLICE, [
                        (k, n, block.name, block.fold, pack_sorted(hashes[first:last]), pack(times[first:last]))
                        for k, (first, last) in enumerate(zip(bounds, bounds[1:]))
                    ])

    def add(rows: pa.Table) -> pa.Table:
        sent = rows.to_pylist()
        hashes = [unpack_sorted(row["hashes"]) for row in sent]
        distinct, places = np.unique(np.concatenate(hashes), return_inverse=True)
        ends = np.cumsum([*map(len, hashes)])
        counted, held = np.zeros(len(distinct), "i8"), np.zeros(len(distinct), "i8")
        for row, last, size in zip(sent, ends, map(len, hashes)):
            if row["fold"] != OTHER:
                # A block sends each sequence once, so no place repeats here.
                (held if row["fold"] == HELD else counted)[places[last - size : last]] += unpack(row["times"], "u4")
        total = counted + held
        known = int(np.count_nonzero(total))
        answers = []
        for k, (row, last, size) in enumerate(zip(sent, ends, map(len, hashes))):
            own = places[last - size : last]
            # Only held-out texts ask for the counts without them.
            without_held = pack(counted[own]) if row["fold"] == HELD else None
            answers.append((row["block"], row["fold"], row["n"], row["slice"], without_held, pack(total[own]), known if k == 0 else 0))
        return pa.Table.from_batches([_rows(_COUNTS, answers)])

    return made.mapInArrow(send, _SLICE).groupBy("slice", "n").applyInArrow(add, _COUNTS)


def _with_counts(made: DataFrame, counts: DataFrame) -> DataFrame:
    answers = F.sort_array(F.collect_list(F.struct("n", "slice", "counted", "all")))
    return made.join(counts.groupBy("block").agg(answers.alias("counts")), "block")


def learn_weights(cells: dict[tuple, int], order: int, n_known: int) -> np.ndarray:
    """The weight of each length and context bucket, by expectation-maximisation.

    ``cells`` has the number of held-out tokens by what the counts say of them: for each
    length, the context's bucket and the share as steps of its logarithm (0: no share). Each
    bucket starts with one token for its context and one against, so no weight is 0 or 1. A
    context that was never seen has no weight.
    """
    keys = np.array([*cells], np.int64).reshape(-1, order, 2)
    times = np.array([*cells.values()], np.float64)
    weights = np.full((order, 65), 0.5)
    weights[:, 0] = 0
    below = np.full(len(times), 1 / (n_known + 1))
    for n in range(order):
        bucket, step = keys[:, n, 0], keys[:, n, 1]
        share = np.where(step > 0, 2.0 ** (-(step - 1) / _STEPS), 0)
        total = np.bincount(bucket, times, 65) + 2
        for _ in range(100):
            own = weights[n][bucket] * share
            mixed = own + (1 - weights[n][bucket]) * below
            weights[n] = (np.bincount(bucket, times * own / mixed, 65) + 1) / total
            weights[n][0] = 0
        below = weights[n][bucket] * share + (1 - weights[n][bucket]) * below
    return weights


def score_documents(
    docs: DataFrame, fold: Column, order: int = ORDER, block_tokens: int = BLOCK_TOKENS, slice_tokens: int = SLICE_TOKENS
) -> DataFrame:
    """The log10 probability of each row of ``docs(doc_id, text)`` under a model learned from them.

    ``fold`` says what a row is for: ``COUNTED``, ``HELD`` (to learn the weights) or ``OTHER``
    (null too: only scored). Words end at ASCII white space, A-Z equal a-z, and the end of a
    text is a token as well, so a null or empty text has one. Returns ``doc_id, fold,
    n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (single words, a tenth added to each count) and ``score``. Repeated rows
    count and are scored each by itself; other columns are left out. Without training texts,
    all words are equally likely. Counts are exact but for collisions of 64-bit hashes.
    """
    made = write_and_reread(blocks(docs, F.coalesce(fold, F.lit(OTHER)), block_tokens), "word_blocks")
    sizes = {r["fold"]: r for r in made.groupBy("fold").agg(F.sum("n_tokens").alias("tokens"), F.sum(F.size("doc_id")).alias("docs")).collect()}
    tokens, texts = ([sizes[f][name] if f in sizes else 0 for f in (COUNTED, HELD, OTHER)] for name in ("tokens", "docs"))
    counts = write_and_reread(sequence_counts(made, order, max(1, sum(tokens) // slice_tokens)), "sequence_counts")
    n_known = counts.filter(F.col("n") == 1).agg(F.sum("distinct")).first()[0] or 0

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cell = np.zeros(row["n_tokens"], np.int64)
                for times, context in Block(row, order).shares(row["counts"], "counted", tokens[COUNTED], texts[COUNTED]):
                    steps = np.rint(_STEPS * np.log2(np.maximum(context, 1) / np.maximum(times, 1))).astype(np.int64) + 1
                    cell = (cell << 15) + (np.frexp(context)[1] << 8) + np.where(times > 0, steps, 0)
                yield _rows(_CELLS, [*zip(*(part.tolist() for part in np.unique(cell, return_counts=True)))])

    # There are at most 2 ** 15 cells for each length, however large the corpus is.
    held = _with_counts(made.filter(F.col("fold") == HELD), counts.filter(F.col("fold") == HELD))
    found = held.mapInArrow(describe, _CELLS).groupBy("cell").agg(F.sum("times")).collect()
    parts = [15 * (order - n) for n in range(1, order + 1)]
    cells = {tuple((cell >> at >> 8 & 127, cell >> at & 255) for at in parts): times for cell, times in found}
    weights = learn_weights(cells, order, n_known)
    n_tokens, n_texts = tokens[COUNTED] + tokens[HELD], texts[COUNTED] + texts[HELD]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, order)
                likely = np.full(row["n_tokens"], 1 / (n_known + 1))
                for n, (times, context) in enumerate(block.shares(row["counts"], "all", n_tokens, n_texts)):
                    if n == 0:
                        base = np.log10((times + ADDED) / (n_tokens + ADDED * (n_known + 1)))
                        known = times > 0
                    weight = weights[n][np.frexp(context)[1]]
                    likely = weight * times / np.maximum(context, 1) + (1 - weight) * likely
                sums = (np.add.reduceat(values, block.starts).tolist() for values in (known.astype("i8"), base, np.log10(likely)))
                lengths = (block.ends - block.starts).tolist()
                yield _rows(_SCORES, [*zip(block.doc_id, [block.fold] * len(lengths), lengths, *sums, strict=True)])

    scored = _with_counts(made, counts).mapInArrow(score, _SCORES)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a tenth of them, by a hash of the id, is held out of the training texts."""
    part = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = score_documents(documents(spark, source_dir), F.when(part == 0, OTHER).when(part == 1, HELD).when(part > 1, COUNTED))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (F.col("fold") == OTHER).alias("held_out"), *columns)
