"""Find benchmark items in documents by latent semantic retrieval, also when reworded.

Benchmark items are cut into short passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus. A randomised singular value decomposition,
computed by Spark over these passages, gives the latent space to search in. Every
document is then read in overlapping windows; one that holds enough of the benchmark's
vocabulary to be like its lightest passage is projected and compared with all passages by
cosine, whatever other words stand around. Candidates
are checked on the words themselves: the longest common subsequence of item and
document, and, where that leaves doubt, whether the item's answer (its end) is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import WordHasher, documents, map_batches

#: Words are hashed into so many terms.
TERMS = 1 << 18
RANK = 256
PASSAGE, STRIDE = 24, 12
MIN_COSINE = 0.65
#: A window is projected if its benchmark terms have this share of the lightest passage's weight. One of
#: the windows over a copied passage has half of it, and a lighter one can't reach ``MIN_COSINE``.
MIN_SHARED_WEIGHT = MIN_COSINE**2
#: Windows projected at a time; so few stay in the processor's cache.
WINDOWS = 50
#: Common subsequence, as a share of the item, that proves a copy by itself or with the answer.
SURE, LIKELY, ANSWER_WORDS = 0.8, 0.6, 6
#: Items searched for in one pass over the corpus; more of them take further passes.
ITEMS_PER_PASS = 20_000

_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACES = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def terms_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them as white space does."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_SPACES).split()


def term_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts in order, and where each text's begin."""
    hashes, bounds = WordHasher(_BREAKS)([(text or "").lower() for text in texts])
    return (hashes & np.uint64(TERMS - 1)).astype(np.int64), bounds


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term is, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                terms, bounds = term_numbers(batch.column(0).slice(start, 1000).to_pylist())
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                found += np.bincount(np.unique(owner * TERMS + terms) % TERMS, minlength=TERMS)
            n += batch.num_rows
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": np.append(term, -1), "n": np.append(found[term], n)})

    # Each task sends one row for each of its terms, whose number is fixed.
    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(TERMS + 1, np.int64)
    frequencies[rows["term"].to_numpy()] = rows["n"].to_numpy()  # -1, the number of documents, is the last
    return frequencies[:-1], int(frequencies[-1])


def randomised_svd(passages: DataFrame, idf: np.ndarray, rank: int = RANK, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The terms in use and the leading right singular vectors of the TF-IDF matrix, terms by rank.

    ``passages(terms)`` holds the term numbers of each row of the matrix. A random range is
    multiplied by the matrix and its transpose in each round; tasks return sums of the size
    of the range, never their rows.
    """
    used = np.array([row[0] for row in passages.select(F.explode("terms").alias("t")).distinct().orderBy("t").collect()], np.int64)
    if not len(used):
        return used, np.zeros((0, 0), np.float32)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(used), min(rank, len(used)))))[0]
    weight = idf[used]
    for _ in range(rounds):
        shared = passages.sparkSession.sparkContext.broadcast((used, weight, basis))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            used, weight, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for terms in batch.column(0).to_pylist():
                    column = np.searchsorted(used, terms)
                    values = weight[column] / np.linalg.norm(weight[column])
                    np.add.at(total, column, np.outer(values, values @ basis[column]))
            held = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array(list(total[held]), pa.list_(pa.float64()))], names=["term", "sums"]
            )

        product = np.zeros_like(basis)
        for row in passages.select("terms").mapInArrow(multiply, "term long, sums array<double>").toLocalIterator():
            product[row["term"]] += row["sums"]
        basis = np.linalg.qr(product)[0]
    return used, basis.astype(np.float32)


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if match := places.get(word):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark passages in latent space, with the items they are from."""

    item_ids: list
    items: list[list[bytes]]
    owner: np.ndarray
    latent: np.ndarray
    idf: np.ndarray
    row_of_term: np.ndarray
    basis: np.ndarray
    lightest: float

    def candidates(self, terms: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, first word)`` of windows whose projection is close to a passage of the item."""
        sizes = np.diff(bounds)
        windows = np.where(sizes > 0, np.maximum(1, -(-(sizes - PASSAGE) // STRIDE) + 1), 0)
        text = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = bounds[text] + within * STRIDE
        ends = np.minimum(starts + PASSAGE, bounds[text + 1])
        row = self.row_of_term[terms]
        known = np.flatnonzero(row >= 0)
        row, weight = row[known], self.idf[terms[known]]
        first, last = np.searchsorted(known, starts), np.searchsorted(known, ends)
        total = np.append(0, np.cumsum(weight**2, dtype=np.float64))
        close = np.flatnonzero((last > first) & (total[last] - total[first] >= MIN_SHARED_WEIGHT * self.lightest))
        for a in range(0, len(close), WINDOWS):
            own = close[a : a + WINDOWS]
            # Each window's known words, filled up to a common number with words of no weight.
            place = first[own, None] + np.arange(PASSAGE)
            inside = place < last[own, None]
            place = np.where(inside, place, 0)
            vectors = np.matmul((weight[place] * inside)[:, None, :], self.basis[row[place]])[:, 0]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            window, passage = np.nonzero(vectors @ self.latent.T >= MIN_COSINE)
            for k, item in np.unique(np.stack([own[window], self.owner[passage]], 1), axis=0).tolist():
                yield int(text[k]), item, int(starts[k] - bounds[text[k]])

    def matches(self, texts: list[str | None]) -> dict[tuple[int, int], float]:
        """For each ``(text, item)`` where the text holds the item, the share of its words found in order."""
        found: dict[tuple[int, int], float] = {}
        tokens: dict[int, list[bytes]] = {}
        for text, k, start in self.candidates(*term_numbers(texts)):
            if found.get((text, k), 0) == 1:
                continue
            if text not in tokens:
                tokens = {text: terms_of(texts[text])}
            item = self.items[k]
            near = tokens[text][max(0, start - len(item)) : start + PASSAGE + len(item)]
            share = common_subsequence(item, near) / len(item)
            if share >= SURE or (share >= LIKELY and self._answered(item, near)):
                found[text, k] = max(share, found.get((text, k), 0))
        return found

    @staticmethod
    def _answered(item: list[bytes], near: list[bytes]) -> bool:
        answer = item[-ANSWER_WORDS:]
        return any(
            common_subsequence(answer, near[k : k + len(answer) + 2]) >= SURE * len(answer) for k in range(len(near))
        )


def _passages(item_id: list, text: list) -> dict[str, list]:
    out: dict[str, list] = {"item_id": [], "terms": []}
    terms, bounds = term_numbers(text)
    for key, first, last in zip(item_id, bounds.tolist(), bounds[1:].tolist(), strict=False):
        for start in range(first, max(first + 1, last - STRIDE), STRIDE):
            if len(part := terms[start : min(start + PASSAGE, last)]):
                out["item_id"].append(key)
                out["terms"].append(part.tolist())
    return out


def build_index(items: DataFrame, frequencies: np.ndarray, n_documents: int) -> PassageIndex | None:
    """Index ``items(item_id, text)``, at most ``ITEMS_PER_PASS`` rows; nothing if none has words."""
    idf = np.log((n_documents + 1) / (frequencies + 1)).astype(np.float32) + 0.01
    passages = map_batches(items.select("item_id", "text"), _passages, "item_id long, terms array<long>")
    used, basis = randomised_svd(passages, idf)
    if not len(used):
        return None
    rows = [row for row in items.select("item_id", "text").collect() if terms_of(row["text"])]
    row_of_term = np.full(TERMS, -1, np.int32)
    row_of_term[used] = np.arange(len(used))
    owner, latent, weights = [], [], []
    for k, row in enumerate(rows):
        for terms in _passages([row["item_id"]], [row["text"]])["terms"]:
            vector = idf[terms] @ basis[row_of_term[terms]]
            owner.append(k)
            weights.append(float((idf[terms] ** 2).sum()))
            latent.append(vector / max(np.linalg.norm(vector), 1e-9))
    texts = [terms_of(row["text"]) for row in rows]
    return PassageIndex(
        [row["item_id"] for row in rows], texts, np.array(owner), np.array(latent, np.float32), idf, row_of_term, basis, min(weights)
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` for each item of ``benchmark(item_id, text)`` that a document holds.

    ``similarity`` is the share of the item's words found in order. Null and empty texts
    on either side match nothing; items with a null id are left out. Repeated rows give
    one row for each pair. Without matches, or with an empty table, the result is empty.
    """
    items = benchmark.select("item_id", "text").filter(F.col("item_id").isNotNull())
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    frequencies, n_documents = document_frequencies(docs)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    for number in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        index = build_index(own, frequencies, n_documents)
        if index is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(vars(index))

        def search(doc_id: list, text: list, shared=shared) -> dict[str, list]:
            index = PassageIndex(**shared.value)
            rows = [(doc_id[n], k, share) for (n, k), share in index.matches(text).items()]
            return {
                "doc_id": [key for key, _, _ in rows],
                "item_id": [index.item_ids[k] for _, k, _ in rows],
                "similarity": [share for _, _, share in rows],
            }

        found = found.unionByName(map_batches(docs.select("doc_id", "text"), search, "doc_id long, item_id long, similarity double"))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
