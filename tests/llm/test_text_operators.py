"""Operators on texts against brute force, on small rows made up here and on the sample tables."""

import random

import duckdb
import numpy as np
import pytest

from stowage.llm import decontamination, licenses, line_dedup, line_quality, packing, personal_data
from stowage.llm.common import WordHasher

ODD_TEXTS = [None, "", "\n", "  \t ", "one", "É À z", "a b c d e", "x" * 5000, "same words here " * 400, "same words here " * 400]


def test_word_hashes_tell_words_apart():
    texts = ["The the\tTHE", None, "été É", "a\x0bb\x0cc", "ab ba"]
    hashes, bounds = WordHasher()(texts)
    words = [w for t in texts for w in (t or "").encode().lower().split()]
    assert len(hashes) == len(words) and np.diff(bounds).tolist() == [3, 0, 2, 3, 2]
    assert len(set(hashes.tolist())) == len(set(words))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_shared_lines_equal_the_statement(spark, sf, table):
    got = {tuple(r) for r in line_dedup.shared_line_report(spark, sf(table)).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf(table)}/documents.parquet'")
    assert got == set(con.execute(line_dedup.SHARED_LINE_REPORT_SQL).fetchall())


def test_shared_line_stays_in_the_last_document(texts):
    line = "this line is long enough to count"
    kept = line_dedup.drop_shared_lines(texts([f"a\n {line.upper()}\nb", line, f"{line}\t\n{line}", "short\nshort"]))
    assert {r.doc_id: (r.text, r.n_dropped) for r in kept.collect()} == {
        0: ("a\nb", 1), 1: ("", 1), 2: (f"{line}\t\n{line}", 0), 3: ("short\nshort", 0)
    }


def _shingles(text):
    words = (text or "").encode().lower().split()
    k = min(5, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def test_repeated_windows():
    def brute(words):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})

    rng = random.Random(2)
    for _ in range(50):
        text = " ".join(rng.choice("abc") for _ in range(rng.randrange(30)))
        assert line_quality.repeated_window_words(WordHasher(fold=False)([text])[0]) == brute(text.split())


def test_quality_measures_and_boilerplate(spark):
    notice = "this notice stands on every page of the host and says nothing at all " * 3
    own = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(40)]
    rows = [(k, f"{text}\n#*$ x\n#*$ x", "h") for k, text in enumerate(own)]
    rows += [(100 + k, f"{notice}\n{' '.join(f'u{k}{j}' for j in range(12))}", "h") for k in range(40)]
    got = {r.doc_id: r for r in line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].n_words == 64 and got[0].n_symbols == 6 and got[0].n_dup_lines == 1 and got[0].kept
    assert got[100].n_boilerplate_words == 42 and not got[100].kept


def test_boilerplate_is_relative_to_the_host(spark):
    notice = " ".join(f"n{k}" for k in range(200))
    rows = [(k, f"{notice if k < 40 else f'own{k}'}\n" + " ".join(f"w{k}x{j}" for j in range(60)), None) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share, depleted in ((0.19, 40), (0.2, 0)):
        got = line_quality.line_quality(docs, max_share=share).collect()
        assert len(got) == 200 and sum(not r.kept for r in got) == depleted


def test_personal_data_plain_and_disguised():
    # Invented contact data.
    text = "mail a.b@c-d.example.com, 10.0.0.256 10.1.2.3, 4111 1111 1111 1111, +1 (555) 010-9999 x@y"
    spans = personal_data.plain_spans(text)
    assert {k: [text[a:b] for a, b in v] for k, v in spans.items()} == {
        "email": ["a.b@c-d.example.com"], "ip": ["10.1.2.3"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"],
    }
    for disguised in (
        "jane.doe [at] mail [dot] example.com",
        "jane at mail dot example dot com",
        "jаne@mail.example.com".replace("@", " (at) "),
        "plus one five five five zero one zero nine nine nine nine",
        "+１５５５０１０９９９９",
    ):
        text = f"Write to: {disguised} , now"
        plain = personal_data.plain_spans(text)
        found = [text[a:b] for v in personal_data.disguised_spans(text, plain).values() for a, b in v]
        assert found == [disguised], (disguised, found)
    calm = "We met at home. One two steps, plus dot."
    assert not any(personal_data.disguised_spans(calm, personal_data.plain_spans(calm)).values())


@pytest.mark.parametrize("disguised", [
    # Invented contact data.
    "+four, nine, one, five, one, two, three, four, five, six, seven",
    "+49 151 five 234567",
    "jane  [  at  ]  mail.example.com",
    "jane@mail [\ndot\n] example",
    "+49 151 ²345678",
])
def test_unrelated_characters_change_no_personal_data(disguised):
    found = []
    for text in (f"Write to: {disguised} ; it's new", f"Write to: {disguised} ; it’s new"):
        found.append(personal_data.disguised_spans(text, personal_data.plain_spans(text)))
    assert found[0] == found[1] and any(found[0].values())


def test_long_white_space_is_read_once():
    text = "one" + " " * 300_000 + "two"
    assert not any(personal_data.disguised_spans(text, personal_data.plain_spans(text)).values())


def test_licences(texts):
    mit = licenses.SENTENCES
    values = [
        "Prose without end\nLicensed under the Apache License, Version 2.0.",
        f"{mit['mit-grant']}:\n\n{mit['mit-condition']}.",
        f"{mit['mit-condition']}. {mit['mit-grant']}.",
        "Prose. All Rights Reserved.\nThis work is licensed under the GNU General Public License, version 3.",
    ]
    got = {r.doc_id: r.licences for r in licenses.recognise_licences(texts(values)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: ["GPL-3.0", "all-rights-reserved"]}


APACHE_HEADER = """Copyright 2020 Someone

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
MIT_TEXT = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2_TEXT = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3_TEXT = BSD_2_TEXT + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU_HEADER = """This {0} is free software; you can redistribute it and/or
modify it under the terms of the GNU {1} Public
License as published by the Free Software Foundation; either
version {2} of the License, or (at your option) any later version.
"""
ISC_TEXT = """Copyright (c) 2020 Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


@pytest.mark.parametrize(("licence", "text"), [
    ("Apache-2.0", APACHE_HEADER), ("MIT", MIT_TEXT), ("MIT", "Licensed under the MIT License."), ("BSD-2-Clause", BSD_2_TEXT),
    ("BSD-3-Clause", BSD_3_TEXT), ("GPL-2.0", GNU_HEADER.format("program", "General", "2")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General", "2.1")), ("ISC", ISC_TEXT), ("MPL-2.0", MPL_HEADER),
])
def test_licence_texts_wrapped_and_on_one_line(licence, text):
    commented = "".join(f" * {line}\n" for line in text.splitlines())
    for form in (text, " ".join(text.split()), commented):
        assert licenses.match_rules(licenses.sentence_ids(form)) == [licence], form


@pytest.mark.parametrize(("licences", "text"), [
    (["GPL-2.0", "MIT"], "// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\nimport x"),
    (["CC-BY-4.0"], "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (["CC-BY-4.0"], "Creative Commons Attribution 4.0 International License"),
    (["Unlicense"], "This is free and unencumbered software released into the public domain."),
    (["EPL-2.0"], "This program is made available under the\n * terms of the Eclipse Public License v. 2.0 which is available at\n"
                  " * http://www.eclipse.org/legal/epl-2.0."),
    (["MIT"], "Released under the MIT License."),
    ([], "Not released under the MIT License."),
])
def test_short_notices_whatever_the_white_space(licences, text):
    for form in (text, " " * 300_000 + text, text.replace("under ", "under" + " " * 5000)):
        assert licenses.match_rules(licenses.sentence_ids(form)) == licences


def test_advertising_clause_makes_a_licence_of_its_own():
    names = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]
    text = ".\n".join(licenses.SENTENCES[name] for name in names)
    assert licenses.match_rules(licenses.sentence_ids(text)) == ["BSD-4-Clause"]


@pytest.mark.parametrize(("text", "added"), [
    ("jane@mail.example dot com", "email:0:25"),  # made-up address and numbers
    ("+49 151 234567 eight nine", "phone:0:25"),
    ("+49 151 234567 one more time", ""),
    ("jane@mail.example is nine years old", ""),
])
def test_disguises_complete_plain_finds(text, added):
    plain = personal_data.plain_spans(text)
    assert personal_data._written(personal_data.disguised_spans(text, plain)) == added


def test_packing_is_gapless_and_keeps_every_token(spark, sf):
    import os
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    rows += [(9000 + k, t) for k, t in enumerate([*ODD_TEXTS, "a <|endoftext|> b\n\n  c's 12  \n", "日本語 🙂 naïve"])]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    total = 0
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        own = packed[packed.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == np.append(0, np.cumsum(own.length))[:-1].tolist() and own.length.sum() == len(ids)
        assert own.length.tolist()[1:] == [2048] * (len(own) - 1)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == np.append(0, np.cumsum(sequence.length))[:-1].tolist()
        assert sequence.length.sum() <= 2048
    assert packed.sequence_id.nunique() <= -(-total // 2048) + 1
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_short_pieces_fill_whole_sequences():
    assert sum(times for _, times in packing.plan_sequences({1: 10_000}, 2048)) == 5
    plan = packing.plan_sequences({1: 3000, 3: 2000, 2000: 1}, 2048)
    assert sum(times for _, times in plan) == -(-11_000 // 2048)
    assert sum(len(chosen) * times for chosen, times in plan) == 5001


def test_leaks_are_found_reworded_too(spark, sf):
    documents = spark.read.parquet(f"{sf('sf0.01')}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf('sf0.01')}/benchmark.parquet")
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    host = documents.first().text.split()
    reworded = []
    for item, text in items:
        words = text.split()
        words[2::8] = ["changed"] * len(words[2::8])
        reworded.append((10_000 + item, " ".join(host[:37] + words + host[37:90])))
    odd = [(20_000, None), (20_001, "")]
    docs = documents.unionByName(spark.createDataFrame(reworded + odd, "doc_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    exact = {(d.doc_id, i) for d in documents.collect() for i, text in items if text in (d.text or "")}
    assert exact <= got
    assert sum((10_000 + i, i) in got for i, _ in items) >= 0.9 * len(items)
    assert len({d for d, _ in got if d < 10_000}) <= len({d for d, _ in exact}) + 3
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_between_rare_words_are_found(spark, texts):
    common = [f"common{k}" for k in range(40)]
    rng = random.Random(4)
    items = [(k, " ".join(rng.sample(common, 15))) for k in range(5)]
    docs = [" ".join(rng.sample(common, 30)) for _ in range(300)]
    docs += [" ".join([f"rare{n}x{k}" for k in range(n + 12)] + [items[0][1]] + [f"rare{n}y{k}" for k in range(30)]) for n in range(12)]
    found = decontamination.find_leaks(texts(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in found.filter("item_id = 0 AND similarity = 1").collect()} >= set(range(300, 312))
