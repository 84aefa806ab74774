"""Licence notices, found by conditional compression.

Lines with a cue start candidate blocks.  Each block is compressed alone and
with each licence template as a raw zstandard dictionary; templates are ranked
by how much they shorten it.  The best one whose wording differs from the
block in neutral words at most is the licence.

Defined results: a null or empty text has no notices; a notice that fits no
template is reported as ``other``; repeated rows are scanned alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts
from chargeguard.session import table_path

ship_with_tasks(__name__)

#: A line with one of these may start a notice.
CUES = ("licens", "licence", "copyright", "rights reserved", "permission is hereby granted", "permission to use", "redistribution and use", "public domain", "spdx-")

#: Openings of notices that name their licence only on a later line, and a word that each needs.
OPENINGS = {
    "redistribute": re.compile(r"free\W+software\W+you\W+can\W+redistribute\W+it"),
    "mozilla": re.compile(r"source\W+code\W+form\W+is\W+subject"),
}

#: Words that may differ between a short notice and its template.
NEUTRAL = set(
    "a accompanying all an and are at available code content contents data distributed document file files for image images in international is it its license licence "
    "licensed licenced made material materials may of on or page program project published released repository see site software source "
    "terms text that the these this to under use used v version website with work works you".split()
)

#: Opening of the permission notice and conditions of common licences.
LONG_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
GNU_KINDS = (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General"))
GNU_VERSIONS = ("2", "2.1", "3")
#: Words that tell one licence from another, so they never may differ.
NAMES = {"affero", "general", "gnu", "lesser", "library", "mozilla"}
_GNU_NAME = "gnu (?:(?:lesser|library|affero) )?general public license"
#: What usually follows the terms in a file header, with any line breaks and comment signs between words.
GNU_REST = re.compile(
    (
        "(?: or at your option any later version)?"
        "(?:(?: [a-z0-9]+){1,6}? distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose)?"
        f"(?: see the {_GNU_NAME} for more details)?"
        f"(?: you should have received a copy of the {_GNU_NAME} along with(?: [a-z0-9]+){{1,4}}?"
        "(?= if not|[.]|$))?"
        "(?: if not(?: see https? (?:www )?gnu org licenses| write to the free software foundation(?: inc)?))?"
    ).replace(" ", r"\W++"),
    re.I,
)


def file_headers() -> list[tuple[str, str]]:
    """(licence, notice) as the GNU licences and the Mozilla one want them at the top of source files."""
    out = []
    for short, kind, versions in [*((*k, GNU_VERSIONS) for k in GNU_KINDS), ("LGPL", "Library General", ("2",))]:
        opening = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
        for version in versions:
            out.append((f"{short}-{version}", f"{opening} as published by the Free Software Foundation, either version {version} of the License"))
            out.append((f"{short}-{version}", f"{opening} version {version} as published by the Free Software Foundation"))
    mozilla = (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    )
    return out + [("MPL-2.0", f"{mozilla} {scheme}://mozilla.org/MPL/2.0/.") for scheme in ("http", "https")]


def spdx_names(licence: str) -> list[str]:
    """The identifiers that stand for a licence in SPDX lines."""
    if "GPL" not in licence:
        return [licence]
    name = licence if "." in licence else f"{licence}.0"
    return [name, f"{name}-only", f"{name}-or-later", f"{name}+"]


def templates() -> list[tuple[str, str]]:
    """(licence, notice): the long notices, file headers, and short ones by rule."""
    out = [*LONG_NOTICES.items(), *file_headers()]
    named = {"MIT": "MIT License", "ISC": "ISC License", "MPL-2.0": "Mozilla Public License, Version 2.0", "Apache-2.0": "Apache License, Version 2.0"}
    for clauses in (2, 3):
        named[f"BSD-{clauses}-Clause"] = f"BSD {clauses}-Clause License"
    for short, kind in GNU_KINDS:
        for version in GNU_VERSIONS:
            named[f"{short}-{version}"] = f"GNU {kind} Public License, version {version}"
    named |= {"EPL-1.0": "Eclipse Public License, Version 1.0", "EPL-2.0": "Eclipse Public License, Version 2.0"}
    named["BSL-1.0"] = "Boost Software License, Version 1.0"
    written = []
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("2.0", "3.0", "4.0"):
            named[f"CC-{terms}-{version}"] = f"CC {terms} {version}"
            long_terms = "-".join(CREATIVE_COMMONS[t] for t in terms.split("-"))
            written.append((f"CC-{terms}-{version}", f"Creative Commons {long_terms} {version} International License"))
    out += [(licence, f"This work is licensed under the {name}.") for licence, name in [*named.items(), *written]]
    out += [(licence, f"SPDX-License-Identifier: {name}") for licence in [*named, "Unlicense"] for name in spdx_names(licence)]
    return out + [("proprietary", "All rights reserved.")]


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+(?:[.-]\w+)*", text.lower())


def same_wording(template: list[str], block: list[str]) -> int:
    """Words of ``block`` up to the end of the notice, 0 if its wording differs."""
    matches = [m for m in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if m.size]
    if not matches:
        return 0
    different, a, b = [], 0, matches[0].b
    for m in [*matches, None]:
        to_a, to_b = (m.a, m.b) if m else (len(template), b)
        different += template[a:to_a] + block[b:to_b]
        if m:
            a, b = m.a + m.size, m.b + m.size
    telling = [w for w in different if w not in NEUTRAL]
    spared = len(template) // 20 if not any(w in NAMES or c.isdigit() for w in telling for c in w) else 0
    return b if len(telling) <= spared else 0


def notice_reader() -> Callable[[str], tuple[str, int, float]]:
    """A function from a block to its licence, the length of its notice, and the share of bytes saved."""
    plain = zstandard.ZstdCompressor(level=3).compress
    known = []
    for licence, notice in templates():
        held = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=3)
        known.append((licence, words_of(notice), len(notice), zstandard.ZstdCompressor(level=3, dict_data=held).compress))

    def read(block: str) -> tuple[str, int, float]:
        ranked = []
        for licence, words, length, compress in known:
            part = block[: length + length // 4 + 20].encode("utf-8", "replace")
            ranked.append((1 - len(compress(part)) / len(plain(part)), licence, words, length))
        for saved, licence, words, length in sorted(ranked, key=lambda r: -r[0]):
            if saved <= 0:
                break
            part = block[: length + length // 4 + 20]
            spans = [m.end() for m in re.finditer(r"\w+(?:[.-]\w+)*", part)]
            end = same_wording(words, words_of(part)[: len(spans)])
            if end:
                return licence, spans[end - 1], saved
        return "other", len(block.split("\n", 1)[0]), 0.0

    return read


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per notice: id, licence, start and end in the text, share of bytes that the template saves."""
    longest = max(len(notice) for _, notice in templates()) * 5 // 4 + 20

    def prepare():
        read = notice_reader()
        seen: dict[str, tuple[str, int, float]] = {}

        def scan(texts: list[str]) -> dict[str, list]:
            rows = []
            for text in texts:
                lower, found, free = text.lower(), [], 0
                if len(lower) != len(text):  # some letters grow in lower case
                    lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
                hits = {m.start() for cue in CUES if cue in lower for m in re.finditer(cue, lower)}
                hits |= {m.start() for word, opening in OPENINGS.items() if word in lower for m in opening.finditer(lower)}
                for hit in sorted(hits):
                    if hit < free:
                        continue
                    # The notice starts with the line or, in a long line, with the sentence.
                    sentence = lower.rfind(". ", free, hit)
                    start = max(free, lower.rfind("\n", free, hit) + 1, sentence + 2 if sentence >= 0 else 0)
                    block = text[start : start + longest]
                    if block not in seen:
                        if len(seen) > 20_000:
                            seen.clear()
                        seen[block] = read(block)
                    licence, length, saved = seen[block]
                    if "GPL" in licence:
                        length = GNU_REST.match(text, start + length).end() - start
                    free = max(start + length, hit + 1)
                    found.append({"licence": licence, "start": start, "end": start + length, "saved": saved})
                rows.append(found)
            return {"notice": rows}

        return scan

    found = map_texts(docs, text_col, [id_col], prepare, "notice array<struct<licence: string, start: int, end: int, saved: double>>")
    return found.select(id_col, F.explode("notice").alias("_notice")).select(id_col, "_notice.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(table_path(data_dir, "documents")))
