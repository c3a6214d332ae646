"""Drop lines that many documents share, keeping each in one document.

Menus, notices and quoted passages repeat across a corpus line by line. Each line is
reduced to a key (white space stripped at both ends, A-Z lower-cased) and a 128-bit
hash of it. A key long enough to be telling and found in enough documents loses its
lines everywhere but in the document with the largest id. What stays is put together
again by position. Everything is DataFrame work, and documents are counted in two
steps (per line and document, then per line), so a line that a third of all documents
hold is spread over tasks until only its count is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import SPACES, ascii_lower, documents
from stowage.session import write_and_reread


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``. Other columns pass through, except that
    ``n_lines`` and ``n_dropped`` replace columns of those names. A null or empty text is
    one empty line and comes back as an empty text. Rows that repeat a ``doc_id`` count as
    one document and all stay; a null ``doc_id`` never counts and loses nothing. If every
    line of a document goes, its text is empty. An empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    exploded = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(_lines(ascii_lower(text))).alias("pos", "line")
    ).select("doc_id", "text_hash", "pos", F.trim("line", F.lit(SPACES)).alias("key"))
    lines = write_and_reread(
        exploded.filter(F.col("doc_id").isNotNull() & (F.char_length("key") >= min_chars)).select(
            "doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
        ),
        "lines",
    )
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.collect_set("pos").alias("_dropped"))
    )
    # The small side is hashed, so the texts are moved once but never sorted.
    joined = docs.drop("n_lines", "n_dropped").join(
        dropped.hint("shuffle_hash"),
        (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64(text) == F.col("_text_hash")),
        "left",
    )
    lines_of = _lines(text)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), F.col("_dropped"))
    # Within the outer function, the lines are a value: the text isn't split again for each of them.
    join_kept = F.transform(F.array(lines_of), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    rebuilt = F.get(join_kept, F.lit(0))
    return joined.withColumns(
        {
            "text": F.when(F.col("_dropped").isNull(), text).otherwise(rebuilt),
            "n_lines": F.size(lines_of).cast("long"),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        }
    ).drop("_doc_id", "_text_hash", "_dropped")


def shared_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many went as shared, and the SHA-256 of what stayed."""
    kept = drop_shared_lines(documents(spark, source_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same report as one statement over a ``documents`` view, to check results against.
SHARED_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT doc_id, pos, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.doc_id, k.pos, k.line, s.keeper IS NOT NULL AND s.keeper <> k.doc_id AS dropped
  FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
