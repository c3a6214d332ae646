"""The language model against counts made word by word."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import language_model as lm

def fold():
    part = F.col("doc_id") % 5
    return F.when(part == 0, lm.OTHER).when(part == 1, lm.HELD).when(part > 1, lm.COUNTED)



def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]


def by_hand(texts, order, weight):
    """``n_tokens, n_known, base_score, score`` of each text, all weights being ``weight``."""
    training = [words(text) for k, text in enumerate(texts) if k % 5]
    counts = Counter()
    for tokens in training:
        padded = ["<s>"] * (order - 1) + tokens
        for at in range(order - 1, len(padded)):
            counts.update(tuple(padded[at - n : at + 1]) for n in range(order))
    single = {gram: n for gram, n in counts.items() if len(gram) == 1}
    total, known = sum(single.values()), len(single)
    contexts = Counter()
    for gram, n in counts.items():
        contexts[gram[:-1]] += n if len(gram) > 1 else 0
    contexts[()] = total
    out = []
    for text in texts:
        tokens = words(text)
        padded = ["<s>"] * (order - 1) + tokens
        base = sum(math.log10((single.get((w,), 0) + 0.1) / (total + 0.1 * (known + 1))) for w in tokens)
        score = 0
        for at in range(order - 1, len(padded)):
            likely = 1 / (known + 1)
            for n in range(order):
                gram = tuple(padded[at - n : at + 1])
                if contexts[gram[:-1]]:
                    likely = weight * counts[gram] / contexts[gram[:-1]] + (1 - weight) * likely
            score += math.log10(likely)
        out.append((len(tokens), sum((w,) in single for w in tokens), base, score))
    return out


@pytest.fixture(scope="module")
def sample():
    chance = random.Random(3)
    made = [" ".join(chance.choices(["the", "The", "of", "ä", "x\ty", "rare%d" % k, "a\n\nb"], k=chance.randint(0, 30))) for k in range(60)]
    return made + [None, "", " \n", "the of the", "the of the", "ONLY here", "w " * 300_000, "u" * 1_000_000]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_counts_made_by_hand(texts, sample, order, monkeypatch):
    def equal_weights(cells, order, n_known):
        weights = np.full((order, 65), 0.3)
        weights[:, 0] = 0
        return weights

    monkeypatch.setattr(lm, "learn_weights", equal_weights)
    # Columns of the operator's own names must not disturb it.
    docs = texts(sample).withColumn("fold", F.lit("x")).withColumn("block", F.lit(1)).repartition(3)
    rows = lm.score_documents(docs, fold(), order, block_tokens=200, slice_tokens=50_000).collect()
    got = {r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows}
    assert len(rows) == len(sample)
    for key, expected in enumerate(by_hand(sample, order, 0.3)):
        assert got[key] == pytest.approx(expected, rel=1e-9)


def test_weights_recover_the_mixture_that_made_the_tokens():
    # In bucket 5, a context says 1/2 for its word; the word comes so in 3 of 4 cases, else at random.
    steps = lm._STEPS + 1
    cells = {((5, steps),): 750 + 250 // 2, ((5, 0),): 125}
    weights = lm.learn_weights(cells, 1, n_known=9)
    likelihood = [875 * math.log(w / 2 + (1 - w) / 10) + 125 * math.log((1 - w) / 10) for w in np.arange(0.001, 1, 0.001)]
    assert weights[0][5] == pytest.approx(0.001 * (1 + int(np.argmax(likelihood))), abs=0.005)
    assert weights[0][0] == 0


def test_context_helps_on_texts_that_were_held_out(texts):
    chance, follows = random.Random(5), {}
    names = [f"w{k}" for k in range(200)]
    for name in names:
        follows[name] = chance.choices(names, k=3)

    def text():
        out = [chance.choice(names)]
        for _ in range(60):
            out.append(chance.choice(follows[out[-1]]))
        return " ".join(out)

    scored = lm.score_documents(texts([text() for _ in range(400)]), fold()).filter(F.col("fold") == lm.OTHER)
    sums = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert sums[1] / sums[2] > sums[0] / sums[2] + 1


def test_tables_without_rows_training_texts_or_ids(spark, texts):
    assert lm.score_documents(texts([]), fold()).count() == 0
    alone = lm.score_documents(texts(["a b"]), fold()).first()
    assert (alone["n_tokens"], alone["n_known"], alone["train_tokens"], alone["score"]) == (3, 0, 0, 0.0)
    unnamed = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    rows = lm.score_documents(unnamed, fold()).collect()
    assert sorted((r["doc_id"] or 0, r["fold"], r["train_tokens"]) for r in rows) == [(0, lm.OTHER, 6), (2, lm.COUNTED, 6), (2, lm.COUNTED, 6)]
