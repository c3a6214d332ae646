"""Align the tokens that two tokenizers make of the same text.

Wherever a token of both ends at the same byte, the text can be cut: these ends, found as
the common keys of two dictionaries from end to token, divide both id lists into groups
that cover the same bytes. The last tokens of a group end together and are linked. How
often each pair of ids is linked in the whole corpus tells which tokens correspond, for
instance to carry probabilities from one model to another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import documents, map_batches
from stowage.llm.packing import byte_tokens, text_encoder
from stowage.session import write_and_reread

#: How a SentencePiece model writes a blank.
BLANK = "▁"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both arrays of the ends that they have in common, in order."""
    at_a, at_b = dict(zip(ends_a.tolist(), count())), dict(zip(ends_b.tolist(), count()))
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


class Aligner:
    """Aligns texts between a byte-level tokenizer (A, as JSON) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encode_a = text_encoder(definition, special_tokens=False)
        tokens, _ = byte_tokens(definition)
        self.length_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.length_a[[*tokens.values()]] = [*map(len, tokens)]
        self.model = SentencePieceProcessor(model_proto=model)
        self.size_b = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.length_b = np.array([*map(len, self.bytes_b)])
        names = range(max(len(self.length_a), self.size_b))
        self.inside, self.last_a, self.last_b = (np.array([f"{i}{end}" for i in names], object) for end in ",|;")

    def align(self, text: str, b: list[int]) -> tuple[int, int, int, str, np.ndarray]:
        """``n_a, n_b, n_groups, groups, links`` of a text whose tokens of B are known."""
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != f" {text}".encode():
            return 0, 0, 0, "", np.zeros(0, np.int64)
        a, b = self.encode_a(f" {text}").astype(np.int64), np.array(b)
        i, j = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        # In the list of groups, the tokens of A stand after those of B in the groups before.
        at_a = np.arange(len(a)) + np.repeat(np.append(0, j[:-1] + 1), np.diff(i, prepend=-1))
        at_b = np.arange(len(b)) + np.repeat(i + 1, np.diff(j, prepend=-1))
        groups = np.empty(len(a) + len(b), object)
        groups[at_a], groups[at_b] = self.inside[a], self.inside[b]
        groups[at_a[i]], groups[at_b[j]] = self.last_a[a[i]], self.last_b[b[j]]
        return len(a), len(b), len(i), "".join(groups.tolist())[:-1], a[i] * self.size_b + b[j]

    def __call__(self, doc_id: list, text: list) -> dict[str, list]:
        """The columns of ``aligned_tokens`` for these texts."""
        texts = [value or "" for value in text]
        found = map(self.align, texts, self.model.encode(texts, num_threads=1))
        names = ("n_a", "n_b", "n_groups", "groups", "links")
        return {"doc_id": doc_id, **dict(zip(names, map(list, zip(*found, strict=True)), strict=True))}


def aligned_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Both tokenizers' tokens of each row of ``docs(doc_id, text)``, in groups over the same bytes.

    ``tokenizer_a`` is the path of a byte-level tokenizer's JSON file, ``tokenizer_b`` that of
    a SentencePiece model. Both read the text with a blank before it; strings of special
    tokens are plain text. Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and B in order) and ``links``:
    for each group its last ids as one number, A's times the size of B's vocabulary plus B's.
    A null or empty text, and one whose bytes a tokenizer changes, has no tokens, groups or
    links. Repeated rows are aligned each by itself; other columns of ``docs`` are left out.
    """
    context = docs.sparkSession.sparkContext
    # The files (a few MB) travel with the tasks: executors needn't see them.
    files = context.broadcast((Path(tokenizer_a).read_text(encoding="utf-8"), Path(tokenizer_b).read_bytes()))
    aligners: list[Aligner] = []

    def align(doc_id: list, text: list) -> dict[str, list]:
        if not aligners:
            aligners.append(Aligner(*files.value))
        return aligners[0](doc_id, text)

    return map_batches(docs.select("doc_id", "text"), align, _ALIGNED, rows=200)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``link, n``.

    Of two linked tokens, which end at the same byte, one is the end of the other, and at most
    two tokens of a vocabulary have the same bytes. So however large the corpus is, there are
    no more pairs than twice the bytes of both vocabularies: about a million for usual ones.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))


def with_link_counts(aligned: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of ``links``.

    ``count_sum`` adds up the counts of a document's links. ``n_best`` is how many of them
    have the highest count of any link with their B id.
    """
    table = counts.toPandas().sort_values("link")
    link, n = table["link"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, link % size_b, n)
    known = aligned.sparkSession.sparkContext.broadcast((link, n, n == highest[link % size_b]))
    kept = [c for c in aligned.columns if c != "links"]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = known.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(link, links.flatten().to_numpy())
            ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            sums = (np.append(0, np.cumsum(values[at])) for values in (n, best))
            added = [pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64()) for total in sums]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "count_sum", "n_best"])

    return aligned.mapInArrow(add, f"{schema}, count_sum long, n_best long")


def document_alignments(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document and rate its links by their counts in the whole corpus.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``tokenizer_dir``
    (by default the folder ``TOKENIZER_DIR``). ``groups_sha256`` is a digest of the groups.
    """
    from sentencepiece import SentencePieceProcessor

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned_tokens(documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"), model)
    aligned = write_and_reread(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    rated = with_link_counts(aligned, link_counts(aligned), SentencePieceProcessor(model_file=model).get_piece_size())
    return rated.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
