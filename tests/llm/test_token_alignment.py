"""Aligned tokens against the tokenizers' own ids, merged byte by byte."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stowage.llm import token_alignment
from stowage.llm.packing import byte_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def merged():
    """A function from a text to its groups of ids, made by stepping through both id lists."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        bytes_a = {i: token for token, i in byte_tokens(file.read())[0].items()}

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        whole = f" {text}".encode()
        if b"".join(map(bytes_a.get, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            return []
        out, own_a, own_b, end_a, end_b = [], [], [], 0, 0
        while a or b:
            if end_a <= end_b:
                own_a.append(a.pop(0))
                end_a += len(bytes_a[own_a[-1]])
            else:
                own_b.append(b.pop(0))
                end_b += len(bytes_b(own_b[-1]))
            if end_a == end_b:
                out.append((own_a, own_b))
                own_a, own_b = [], []
        return out

    return groups


def odd_texts():
    chance = random.Random(7)
    parts = [" ", "\n", "\r", "\t", "a", "the", "'s", "é", "12", ".", " ", "漢", "😀", ";", "\x1c", "▁", "{", "<s>", "<|endoftext|>", "<0x0A>"]
    return [None, "", " ", "the cat", "the cat"] + ["".join(chance.choices(parts, k=chance.randint(1, 15))) for _ in range(300)]


def test_equals_ids_merged_byte_by_byte(texts, merged):
    sample = odd_texts()
    docs = texts(sample).withColumn("links", F.lit("x")).withColumn("n_a", F.lit(1))
    aligned = token_alignment.aligned_tokens(docs, *FILES)
    size_b = 32_000
    expected = [merged(text) for text in sample]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rated = token_alignment.with_link_counts(aligned, token_alignment.link_counts(aligned), size_b)
    rows = {r["doc_id"]: r for r in rated.collect()}
    for key, groups in enumerate(expected):
        row, links = rows[key], [(a[-1], b[-1]) for a, b in groups]
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert row["n_groups"] == len(groups)
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "ab" * 500_000, "a\n" * 500_000], ids=["blanks", "word", "lines"])
def test_a_million_characters_are_aligned_whole(texts, text):
    row = token_alignment.aligned_tokens(texts([text]), *FILES).first()
    assert row["n_groups"] == len(row["links"]) == row["groups"].count("|") > 0
    assert row["n_a"] >= row["n_groups"] and row["n_b"] >= row["n_groups"]


def test_a_table_without_rows_gives_none(texts):
    aligned = token_alignment.aligned_tokens(texts([]), *FILES)
    assert token_alignment.with_link_counts(aligned, token_alignment.link_counts(aligned), 32_000).count() == 0
