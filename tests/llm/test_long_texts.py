"""Texts of a million characters: white space, one word, and very many lines."""

import os
import zlib

import numpy as np
import pytest

from stowage.llm import line_dedup, packing

SHARED = "a line that several documents hold"


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "a" + "\t" * 1_000_000, "\n" * 1_000_000 + "b c"], ids=["blanks", "tabs", "breaks"])
def test_long_white_space_is_packed_with_the_tokenizers_ids(texts, text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
    rows = packing.pack_documents(texts([text, "a"]), path).filter("doc_id = 0").orderBy("piece").collect()
    assert sum(row["length"] for row in rows) == len(ids)
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : row["start"] + row["length"]].tobytes())


def test_a_document_of_very_many_lines_is_split_once(texts):
    own = [f"line {k}" for k in range(100_000)]
    rows = line_dedup.drop_shared_lines(texts(["\n".join([SHARED, *own, SHARED]), SHARED, f"{SHARED}\nx"])).orderBy("doc_id").collect()
    assert rows[0]["text"] == "\n".join(own)
    assert [(row["n_lines"], row["n_dropped"]) for row in rows] == [(100_002, 2), (1, 1), (2, 0)]
