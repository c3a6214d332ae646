"""Score documents for toxicity with a classifier learned from positive and unlabelled texts.

Confirmed toxic texts are few, and texts without a label are a mixture: a share of them
(the class prior) is toxic too. The classifier is a logistic model in numpy that
minimises the non-negative positive-unlabelled risk: the loss of unlabelled texts as
clean ones, less the part that the toxic ones among them must cause, and never below
zero, which would mean that the model has learned single texts by heart.

Features are words and pieces of words, so inflected and compounded forms count as
their stem does. Only those are kept that toxic texts hold clearly more often than
unlabelled ones. Training uses a bounded sample; every document is scored, whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import WordHasher, documents, map_batches, window_hashes
from stowage.session import write_and_reread

THRESHOLD = 0.7
#: How many texts the training takes at most, chosen by a hash of their id.
MAX_TOXIC, MAX_UNLABELLED = 2000, 6000
#: A feature must be in this share of the toxic texts, and as much more frequent there
#: than in unlabelled ones as this part of the most that the class prior allows.
MIN_SHARE, MIN_LIFT = 0.02, 0.7
#: Features in this share of the toxic texts tell the class prior where no label says "clean".
PRIOR_SHARE = 0.1
_PIECES = (4, 5, 6)
_SEPARATORS = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}<>*#$%&|-_/\\^", " "))


@dataclass(frozen=True)
class ToxicityModel:
    """Features with their weights, and the score's offset."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    offset: float


def _tokens(text: str | None) -> list[str]:
    return (text or "").lower().translate(_SEPARATORS).split()


def _features(tokens: list[str]) -> set[str]:
    """Each word between ``^`` and ``$``, and its pieces of four to six characters."""
    found = set()
    for token in set(tokens):
        word = f"^{token}$"
        found.add(word)
        for n in _PIECES:
            found.update(word[i : i + n] for i in range(len(word) - n + 1))
    return found


def _sample_features(doc_id: list, text: list, toxic: list) -> dict[str, list]:
    """Features, and the smallest shingle hash, which near copies mostly share."""
    tokens = [_tokens(value) for value in text]
    hashes, bounds = WordHasher()(text)
    texts = [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    shingles = [window_hashes(h, min(5, max(1, len(h)))) for h in texts]
    return {
        "toxic": toxic,
        "copy_key": [int(s.min() >> np.uint64(1)) if len(s) else 0 for s in shingles],
        "features": [list(_features(x)) for x in tokens],
    }


def training_rows(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id, toxic`` of the rows to learn from: confirmed toxic ones, and as many others as allowed.

    ``learn_from`` is a condition on ``doc_id``. The result has at most
    ``MAX_TOXIC + MAX_UNLABELLED`` rows; toxic ones may be among the unlabelled too.
    """
    allowed = F.col("doc_id").isNotNull() & (F.lit(True) if learn_from is None else learn_from)
    order = F.xxhash64("doc_id")
    toxic = labels.filter(allowed & (F.col("toxic") == 1)).select("doc_id").orderBy(order, "doc_id").limit(MAX_TOXIC)
    others = docs.select("doc_id").filter(allowed).orderBy(order, "doc_id").limit(MAX_UNLABELLED)
    return toxic.withColumn("toxic", F.lit(1)).unionByName(others.withColumn("toxic", F.lit(0)))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Fit the classifier on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Without confirmed toxic texts, or without texts, every score is 0. The class prior is
    the share of toxic texts among the labels. If these name toxic texts only, it is
    estimated: a feature can't be rarer in unlabelled texts than their toxic part alone
    makes it, so the rarest one, compared with toxic texts, bounds the prior.
    """
    allowed = F.lit(True) if learn_from is None else learn_from
    prior = labels.filter(allowed).agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = training_rows(docs, labels, learn_from)
    # The chosen ids are at most a few thousand, so they go to the texts and not the texts to them.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    sample = write_and_reread(
        map_batches(texts, _sample_features, "toxic int, copy_key long, features array<string>", rows=50).dropDuplicates(
            ["toxic", "copy_key"]
        ),
        "toxicity_sample",
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_others = sizes.get(1, 0), sizes.get(0, 0)
    if not (n_toxic and n_others and 0 < prior):
        return ToxicityModel((), (), -30.0)
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others")
    )
    if prior == 1:
        rarity = (F.col("others") + 1) / n_others / (F.col("toxic") / n_toxic)
        common = counts.filter(F.col("toxic") >= max(3, math.ceil(PRIOR_SHARE * n_toxic)))
        prior = min(0.99, common.agg(F.min(rarity)).first()[0] or 0.99)
    lift = (F.col("toxic") / n_toxic) / ((F.col("others") + 1) / n_others)
    telling = counts.filter((F.col("toxic") >= max(3, math.ceil(MIN_SHARE * n_toxic))) & (lift >= MIN_LIFT / max(prior, 0.01)))
    features = sorted(row["feature"] for row in telling.select("feature").collect())
    held = sample.select("toxic", F.array_intersect("features", F.lit(features)).alias("held")).collect() if features else []
    index = {feature: k for k, feature in enumerate(features)}
    rows = [np.array([index[f] for f in row["held"]], int) for row in held]
    weights, offset = fit_non_negative(rows, np.array([row["toxic"] == 1 for row in held]), len(features), prior)
    return ToxicityModel(tuple(features), tuple(weights.tolist()), float(offset))


def fit_non_negative(
    rows: list[np.ndarray], positive: np.ndarray, n_features: int, prior: float, steps: int = 300, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative positive-unlabelled logistic risk.

    ``rows`` has the feature numbers of each text, ``positive`` marks confirmed ones.
    """
    if not rows:
        return np.zeros(n_features), -30.0
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows)
    n_positive, n_others = positive.sum(), (~positive).sum()
    theta, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[column], len(rows))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope = np.where(positive, -prior * p / n_positive, p / n_others)
        if clean_risk >= 0:
            slope += np.where(positive, prior * (p - 1) / n_positive, 0)
        else:  # the risk of clean texts can't be negative: step back
            slope = -slope
        gradient = np.append(np.bincount(column, slope[row], n_features) + 1e-5 * theta[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], theta[-1]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Null and empty texts get the score of a text without any feature. Other columns
    pass through; columns named ``score`` and ``predicted`` are replaced.
    """
    weights = dict(zip(model.features, model.weights, strict=True))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ahocorasick.Automaton()
        for feature in weights:
            finder.add_word(feature, feature)
        if weights:
            finder.make_automaton()
        for texts in batches:
            out = []
            for text in texts:
                words = "$^".join(dict.fromkeys(_tokens(text)))
                held = {feature for _, feature in finder.iter(f"^{words}$")} if weights else ()
                z = model.offset + math.fsum(weights[f] for f in held)
                out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            yield pd.Series(out, dtype=float)

    # Non-deterministic, so that a later filter on the verdict doesn't score every text again.
    scored = F.pandas_udf(scores, "double").asNondeterministic()
    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def learning_fold(doc_id: Column) -> Column:
    """Two thirds of all ids, fixed by a checksum; the others are held out to measure the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out from training."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels, learning_fold(F.col("doc_id")))
    return score(docs, model).select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), "score", "predicted")
