"""Notices in their usual wordings, and near misses."""

from __future__ import annotations

import textwrap

from chargeguard.llm.licences import LONG_NOTICES, find_notices, notice_reader, templates


def test_every_template_is_its_own_licence():
    read = notice_reader()
    for licence, notice in templates():
        found, end, _ = read(notice + "\nSome other text follows here, and more of it.")
        assert found == licence and notice[:end] in notice, notice


def test_wording_decides():
    read = notice_reader()
    cases = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0 by the authors": "CC-BY-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "other",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3",
        "This program is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3",
        "His driving licence had expired.": "other",
        "// SPDX-License-Identifier: MIT\n#include <stdio.h>": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "GPL-2",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: LicenseRef-Own": "other",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA-3.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "are made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        LONG_NOTICES["MIT"].replace("software", "programs", 1): "MIT",
    }
    assert {text: read(text)[0] for text in cases} == cases


def test_rows(spark):
    texts = [
        "Words before.\nReleased under the MIT License.\nWords after. All rights reserved.",
        f"İ {LONG_NOTICES['ISC']} tail",
        "no notice",
        "",
        None,
        "licence " * 20_000,
        "no notice",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = sorted(map(tuple, find_notices(docs).where("doc_id <> 5").collect()))
    assert [r[:2] for r in found] == [(0, "MIT"), (0, "proprietary"), (1, "ISC")]
    assert texts[0][found[0][2] : found[0][3]] == "Released under the MIT License"
    assert find_notices(docs.where("doc_id = 5")).count() > 0
    assert find_notices(docs.limit(0)).count() == 0


GNU_HEADER = (
    "This {what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version.\n"
    "This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.\n"
    "You should have received a copy of the GNU {kind} Public License along with this {what}. {end}"
)
SEE, WRITE = "If not, see <https://www.gnu.org/licenses/>.", "If not, write to the Free Software Foundation, Inc., 51 Franklin Street, Boston, USA."


def test_file_headers(spark):
    headers = [
        ("GPL-3", GNU_HEADER.format(what="program", colon=":", comma=",", kind="General", version="3", end=SEE)),
        ("GPL-2", GNU_HEADER.format(what="program", colon=";", comma=";", kind="General", version="2", end=WRITE)),
        ("LGPL-2.1", GNU_HEADER.format(what="library", colon=";", comma=";", kind="Lesser General", version="2.1", end=WRITE)),
        ("LGPL-2", GNU_HEADER.format(what="library", colon=";", comma=";", kind="Library General", version="2", end=WRITE)),
        ("AGPL-3", GNU_HEADER.format(what="program", colon=":", comma=",", kind="Affero General", version="3", end=SEE)),
        (
            "MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
            "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        ),
    ]
    want, rows = {}, []
    for licence, header in headers:
        for width in (60, 68, 72, 79, 1000):
            for sign in ("", "# ", " * ", "// "):
                lines = [line for part in header.split("\n") for line in [*textwrap.wrap(part, width), ""]]
                want[len(rows)] = [licence]
                rows.append((len(rows), "\n".join(["#!/bin/sh", *(sign + line for line in lines), "run()"])))
    found: dict[int, list[str]] = {i: [] for i in want}
    for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].append(r.licence)
    assert found == want
