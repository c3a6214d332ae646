"""Quality rules for documents: repetition inside a text and boilerplate across one host's texts.

The base rule rejects short texts and texts made mostly of repeated word windows. The
cross-document rule hashes normalised lines, counts the distinct documents of a host
(``source``) that hold each, takes away the lines above the limit, and rejects documents
of which little is left. Copies of one text count as one document there: a text is not
boilerplate because it was stored twice.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import SPACES, WordHasher, documents, map_batches, window_hashes
from stowage.session import write_and_reread

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOLS = "#*$%&|<>"

_MEASURES = (
    "doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, lines array<struct<hash: long, n_words: int>>"
)


def repeated_window_words(hashes: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds at least twice."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(hashes), bool)
    again = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(width):
        covered[again + k] = True
    return int(covered.sum())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _measure(doc_id: list, text: list, source: list) -> dict[str, list]:
    out: dict[str, list] = {"doc_id": doc_id, "host": source, "text_hash": [], "n_words": [], "word_chars": [],
                            "n_symbols": [], "n_dup_lines": [], "n_repeat_words": [], "lines": []}
    hashes, bounds = WordHasher(fold=False)(text)
    for k, value in enumerate(text):
        value = value or ""
        seen: set[str] = set()
        repeats, n_words, lines = 0, 0, []
        for line in value.split("\n"):
            if parts := line.encode("utf-8", "surrogatepass").split():
                repeats += line in seen
                seen.add(line)
                n_words += len(parts)
                lines.append({"hash": _signed(xxhash.xxh3_64_intdigest(b" ".join(parts).lower())), "n_words": len(parts)})
        out["text_hash"].append(_signed(xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass"))))
        out["n_words"].append(n_words)
        out["word_chars"].append(len(value) - sum(map(value.count, SPACES)))
        out["n_symbols"].append(sum(map(value.count, _SYMBOLS)))
        out["n_dup_lines"].append(repeats)
        out["n_repeat_words"].append(repeated_window_words(hashes[bounds[k] : bounds[k + 1]]))
        out["lines"].append(lines)
    return out


def line_quality(docs: DataFrame, max_documents: int = 30, max_share: float = 0.01, min_left: float = 0.3) -> DataFrame:
    """Measures and verdicts of every document of ``docs(doc_id, text, source)``.

    A line is boilerplate if more than ``max_share`` of its host's distinct texts hold it,
    and more than ``max_documents`` of them, which spares small hosts. A document is
    depleted when less than ``min_left`` of its words are in other lines. Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_boilerplate_words, base_failed, kept``, one row for each row of
    ``docs``. A null text has no words and fails; documents with a null ``source`` form
    one host. An empty table gives an empty table.
    """
    measured = write_and_reread(
        map_batches(docs.select("doc_id", "text", "source"), _measure, _MEASURES).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "line_measures",
    )
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), "text_hash", F.explode("lines").alias("line"))
    lines = lines.select("row", "host", "text_hash", "line.hash", "line.n_words")
    hosts = measured.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count_distinct("text_hash").alias("host_texts"))
    boilerplate = (
        lines.groupBy("host", "hash")
        .agg(F.count_distinct("text_hash").alias("n_texts"))
        .filter(F.col("n_texts") > max_documents)
        .join(hosts, "host")
        .filter(F.col("n_texts") > max_share * F.col("host_texts"))
        .select("host", "hash")
    )
    removed = (
        lines.join(boilerplate, ["host", "hash"], "left_semi").groupBy("row").agg(F.sum("n_words").alias("n_boilerplate_words"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.drop("lines", "host", "text_hash")
        .join(removed, "row", "left")
        .fillna(0, ["n_boilerplate_words"])
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_boilerplate_words") >= min_left * F.col("n_words"))
        )
        .drop("row")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and the keep-or-reject verdict of every document."""
    return line_quality(documents(spark, source_dir))
