"""Recognise licences in documents by the sentences they are written in.

Each sentence is normalised to its lower-case words and looked up among the known
licence sentences; semicolons and colons end a sentence too. The identifiers found, in
text order, are then matched against ordered rules: a licence is present where the
identifiers of its rule follow one another, with no more than ``MAX_GAP`` other sentences
between two of them. What one rule has used is not open to the rules after it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import documents, map_batches

MAX_GAP = 3
#: A known sentence of so many words may follow other words, such as a copyright line without a full stop.
FREE_WORDS = 10

_BY_FSF = "as published by the Free Software Foundation"
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} Public License"
_OR_LATER = "either version {} of the License, or (at your option) any later version"

#: Known sentences by identifier, as they stand in licence texts and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-terms": "shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1"
    " through 9 of this document",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the \"Software\"), to deal in the Software without restriction, including without"
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": f"{_GNU.format('General')} {_BY_FSF}, {_OR_LATER.format(3)}",
    "gpl2-free": f"{_GNU.format('General')} {_BY_FSF}, {_OR_LATER.format(2)}",
    "gpl2-only": f"{_GNU.format('General')} version 2 {_BY_FSF}",
    "gpl3-only": f"{_GNU.format('General')} version 3 {_BY_FSF}",
    "gpl-terms": f"{_GNU.format('General')} {_BY_FSF}",
    "lgpl-terms": f"{_GNU.format('Lesser General')} {_BY_FSF}",
    "lgpl-library-terms": f"{_GNU.format('Library General')} {_BY_FSF}",
    "lgpl21-free": f"{_GNU.format('Lesser General')} {_BY_FSF}, {_OR_LATER.format('2.1')}",
    "lgpl3-free": f"{_GNU.format('Lesser General')} {_BY_FSF}, {_OR_LATER.format(3)}",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"
    " of the GNU General Public License, supplemented by the additional permissions listed below",
    "agpl3-free": f"{_GNU.format('Affero General')} {_BY_FSF}, {_OR_LATER.format(3)}",
    "version-2": "version 2 of the License",
    "version-2.1": "version 2.1 of the License",
    "version-3": "version 3 of the License",
    "version-2-or-later": _OR_LATER.format(2),
    "version-2.1-or-later": _OR_LATER.format("2.1"),
    "version-3-or-later": _OR_LATER.format(3),
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
    " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by4-notice": "Licensed under CC BY 4.0",
    "cc-by-sa4-notice": "Licensed under CC BY-SA 4.0",
    "cc-by4-title": "Creative Commons Attribution 4.0 International License",
    "cc-by4-text": "Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa4-title": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-sa4-text": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "cc-by-nc4-title": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc4-text": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "unlicense-grant": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in"
    " source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl2-terms": "made available under the terms of the Eclipse Public License 2.0 which is available at"
    " http://www.eclipse.org/legal/epl-2.0",
    "epl2-terms-https": "made available under the terms of the Eclipse Public License 2.0 which is available at"
    " https://www.eclipse.org/legal/epl-2.0",
    "epl-terms": "made available under the terms of the Eclipse Public License v",
    "epl2-place": "2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    "epl2-place-https": "2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "reserved": "All rights reserved",
}

#: How short notices begin, and the names by which they call a licence.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "This work is licensed under",
    "This project is licensed under", "This software is licensed under",
]
NAMES = {
    "apache-notice": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "mit-notice": ["the MIT License"],
    "gpl2-notice": ["the GNU General Public License, version 2"],
    "gpl3-notice": ["the GNU General Public License, version 3"],
    "lgpl21-notice": ["the GNU Lesser General Public License, version 2.1"],
    "lgpl3-notice": ["the GNU Lesser General Public License, version 3"],
    "bsd2-notice": ["the BSD 2-Clause License"],
    "bsd3-notice": ["the BSD 3-Clause License"],
    "isc-notice": ["the ISC License"],
    "mpl2-short-notice": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "epl2-notice": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0"],
    "cc-by4-notice": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa4-notice": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc4-notice": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: Ordered rules: the licence and the sentences that state it, one after another.
RULES = [
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-terms"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("AGPL-3.0", ["agpl3-free"]),
    ("LGPL-3.0", ["lgpl3-notice"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("LGPL-3.0", ["lgpl3-free"]),
    ("LGPL-3.0", ["lgpl-terms", "version-3-or-later"]),
    ("LGPL-3.0", ["lgpl-terms", "version-3"]),
    ("LGPL-2.1", ["lgpl21-notice"]),
    ("LGPL-2.1", ["lgpl21-free"]),
    ("LGPL-2.1", ["lgpl-terms", "version-2.1-or-later"]),
    ("LGPL-2.1", ["lgpl-terms", "version-2.1"]),
    ("LGPL-2.0", ["lgpl-library-terms", "version-2-or-later"]),
    ("LGPL-2.0", ["lgpl-library-terms", "version-2"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl3-only"]),
    ("GPL-3.0", ["gpl-free"]),
    ("GPL-3.0", ["gpl-terms", "version-3-or-later"]),
    ("GPL-3.0", ["gpl-terms", "version-3"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-2.0", ["gpl2-only"]),
    ("GPL-2.0", ["gpl2-free"]),
    ("GPL-2.0", ["gpl-terms", "version-2-or-later"]),
    ("GPL-2.0", ["gpl-terms", "version-2"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-short-notice"]),
    ("MPL-1.1", ["mpl11-notice"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-notice"]),
    ("CC-BY-4.0", ["cc-by4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-text"]),
    ("CC-BY-4.0", ["cc-by4-title"]),
    ("CC-BY-4.0", ["cc-by4-text"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-text"]),
    ("Unlicense", ["unlicense-domain"]),
    ("Unlicense", ["unlicense-grant"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-terms"]),
    ("EPL-2.0", ["epl2-terms-https"]),
    ("EPL-2.0", ["epl-terms", "epl2-place"]),
    ("EPL-2.0", ["epl-terms", "epl2-place-https"]),
    ("all-rights-reserved", ["reserved"]),
]

#: A line that names licences by their short identifiers is a sentence for each of them.
_TAG = "SPDX-License-Identifier"
_TAG_LINE = re.compile(rf"{_TAG}:([^\n]*)")
_TAG_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9.-]*")
_TAG_ENDING = re.compile(r"-(?:only|or-later)$")
for _licence in sorted({licence for licence, _ in RULES} - {"all-rights-reserved"}):
    SENTENCES[f"tag-{_licence}"] = f"{_TAG} {_licence}"
    RULES.append((_licence, [f"tag-{_licence}"]))

_END = re.compile(r"[.!?;:](?=\s|$)|\n\s*\n")
_NOT_WORD = re.compile(r"[^0-9a-z]+")
_WORD = re.compile(r"[A-Za-z]")


def normalise(sentence: str) -> str:
    return _NOT_WORD.sub(" ", sentence.lower()).strip()


_BY_TEXT = {normalise(f"{opening} {name}"): known for known, names in NAMES.items() for name in names for opening in OPENINGS}
_BY_TEXT |= {normalise(text): name for name, text in SENTENCES.items()}
_TAIL = min(map(len, _BY_TEXT))
#: Known sentences by their last characters, the longest first.
_BY_TAIL: dict[str, list[str]] = {}
for _text in sorted(_BY_TEXT, key=len, reverse=True):
    _BY_TAIL.setdefault(_text[-_TAIL:], []).append(_text)


def _known(sentence: str) -> str | None:
    """The identifier of a sentence, of one that starts on a later line, or of a long one after other words."""
    lines = [line for line in map(normalise, sentence.split("\n")) if line]
    normal = " ".join(lines)
    for text in _BY_TAIL.get(normal[-_TAIL:], ()):
        if not normal.endswith(text):
            continue
        if text.count(" ") >= FREE_WORDS - 1 and f" {normal}"[-len(text) - 1] == " ":
            return _BY_TEXT[text]
        length = -1
        for line in reversed(lines):
            length += len(line) + 1
            if length >= len(text):
                break
        if length == len(text):
            return _BY_TEXT[text]
    return None


def _tag_sentences(line: re.Match) -> str:
    names = (_TAG_ENDING.sub("", name) for name in _TAG_NAME.findall(line[1]))
    return "\n\n" + "".join(f"{_TAG} {name}\n\n" for name in names)


def sentence_ids(text: str) -> list[tuple[int, str]]:
    """``(sentence number, identifier)`` of the known sentences of a text, in order."""
    found = []
    if _TAG in text:
        text = _TAG_LINE.sub(_tag_sentences, text)
    # Empty parts and the numbers of a list are no sentences.
    for number, sentence in enumerate(filter(_WORD.search, _END.split(text))):
        if name := _known(sentence):
            found.append((number, name))
    return found


def match_rules(ids: list[tuple[int, str]]) -> list[str]:
    """The licences whose rules the identifiers fulfil, sorted, each once."""
    licences = set()
    names, used = {name for _, name in ids}, [False] * len(ids)
    for licence, rule in RULES:
        if not names.issuperset(rule):
            continue
        for start, (last, name) in enumerate(ids):
            if name != rule[0] or used[start]:
                continue
            chain = [start]
            for k in range(start + 1, len(ids)):
                if len(chain) == len(rule) or ids[k][0] - last > MAX_GAP + 1:
                    break
                if ids[k][1] == rule[len(chain)] and not used[k]:
                    chain.append(k)
                    last = ids[k][0]
            if len(chain) == len(rule):
                licences.add(licence)
                for k in chain:
                    used[k] = True
    return sorted(licences)


def _recognise(doc_id: list, text: list) -> dict[str, list]:
    ids = [sentence_ids(value or "") for value in text]
    return {"doc_id": doc_id, "licences": [match_rules(x) for x in ids], "sentences": [[name for _, name in x] for x in ids]}


def recognise_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` for each row of ``docs(doc_id, text)``.

    ``licences`` is sorted and may be empty, as for a null text; ``sentences`` are the
    identifiers found, in text order. Repeated rows are judged each by itself.
    """
    return map_batches(docs.select("doc_id", "text"), _recognise, "doc_id long, licences array<string>, sentences array<string>")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences stated in every document; ``n_licences`` is 0 where none is."""
    return recognise_licences(documents(spark, source_dir)).withColumn("n_licences", F.size("licences").cast("long"))
