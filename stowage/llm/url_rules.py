"""Judge page addresses: curated rules first, mined token rules for the rest.

A curated rule names a host (with its subdomains) and the start of a path; the longest
rule that fits decides. The addresses that they decide are the labelled examples from
which FP-growth mines which combinations of address tokens go with a block. Mined rules
are pruned by support and confidence, and a rule is left out if a part of it is as sure.
They are found through an inverted index: each rule is filed under its rarest token,
and an address looks up its own tokens there.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import pages
from stowage.session import write_and_reread

#: (host, start of the path, verdict)
CURATED_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_BLOCK, _ALLOW = "verdict=block", "verdict=allow"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def apply_curated(host: Column, path: Column, rules: list[tuple[str, str, str]] = CURATED_RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def address_tokens(host: Column, path: Column) -> Column:
    """The tokens of an address: each domain above and including the host, and its path's parts.

    Digits in a path are written as ``0``, so that numbered pages share a token.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )
    parts = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "[/._-]+"), lambda part: part != "")
    return F.array_distinct(F.concat(domains, F.transform(parts, lambda part: F.concat(F.lit("path:"), part))))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8
) -> DataFrame:
    """``antecedent, blocks, confidence, support`` mined from ``labelled(tokens, verdict)``.

    Support bounds how many rules there can be, whatever the number of addresses. An
    empty input gives no rules.
    """
    items = labelled.select(
        F.concat("tokens", F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items")
    )
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.filter(F.col("consequent")[0].isin(_BLOCK, _ALLOW)).select(
        F.array_sort("antecedent").alias("antecedent"),
        (F.col("consequent")[0] == _BLOCK).alias("blocks"),
        "confidence",
        "support",
    )
    rules = write_and_reread(found.filter(~F.exists("antecedent", lambda t: t.startswith("verdict="))), "url_rules")
    shorter = rules.select(F.col("antecedent").alias("part"), F.col("blocks").alias("_blocks"), F.col("confidence").alias("_confidence"))
    implied = (
        (F.col("blocks") == F.col("_blocks"))
        & (F.size("part") < F.size("antecedent"))
        & (F.size(F.array_except("part", "antecedent")) == 0)
        & (F.col("_confidence") >= F.col("confidence"))
        & F.array_contains("antecedent", F.col("part")[0])
    )
    # The first token of the shorter rule is one of the longer rule's: an equality to join on.
    longer = rules.withColumn("token", F.explode("antecedent"))
    pruned = longer.join(shorter.withColumn("token", F.col("part")[0]), "token").filter(implied)
    return rules.join(pruned.select("antecedent", "blocks").distinct(), ["antecedent", "blocks"], "left_anti")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, verdict, mined_rule`` of the surest rule that each of ``addresses(key, tokens)`` fulfils."""
    frequency = rules.select(F.explode("antecedent").alias("token")).groupBy("token").count()
    rarest = (
        rules.withColumn("token", F.explode("antecedent"))
        .join(frequency, "token")
        .groupBy("antecedent", "blocks", "confidence", "support")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    hits = (
        addresses.withColumn("token", F.explode("tokens"))
        .join(rarest, "token")
        .filter(F.size(F.array_except("antecedent", "tokens")) == 0)
    )
    best = F.struct("confidence", F.size("antecedent").alias("n"), "support", "blocks", "antecedent")
    return (
        hits.groupBy("key")
        .agg(F.max(best).alias("best"))
        .select(
            "key",
            F.when(F.col("best.blocks"), "block").otherwise("allow").alias("mined_verdict"),
            F.array_join("best.antecedent", " ").alias("mined_rule"),
        )
    )


def judge_addresses(pages_df: DataFrame, rules: list[tuple[str, str, str]] = CURATED_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined_rule`` for each row of ``pages_df(page_id, url)``.

    ``rule`` is the curated rule that decided, else null; then the mined rules decide,
    and an address that fulfils none is allowed. A null url, or one without ``://``, has
    an empty host and path and is allowed. Repeated rows get the same verdict.
    """
    judged = pages_df.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "fit", apply_curated(F.col("host"), F.col("path"), rules)
    )
    judged = judged.select("page_id", "host", "path", "fit.rule", "fit.verdict", address_tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(judged.filter(F.col("verdict").isNotNull()))
    # One look-up for each set of tokens: numbered pages of one site share it.
    undecided = judged.filter(F.col("verdict").isNull()).select("tokens").distinct().withColumn("key", F.col("tokens"))
    verdicts = match_rules(undecided, mined).withColumnRenamed("key", "tokens")
    return judged.join(verdicts, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("mined_rule")).alias("mined_rule"),
    )


def page_address_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page again, by its address alone."""
    return judge_addresses(pages(spark, source_dir))
