"""Licence notices in the middle of other text. All texts are made up for the tests."""

import random

from estimark.llm.licences import TEMPLATES, licence_notices


def test_notices_inside_lines(spark):
    rnd = random.Random(3)
    rows, want = [], set()
    for name, notice in TEMPLATES:
        before, after = (" ".join(f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(1, 60))) for _ in range(2))
        want.add((len(rows), name))
        rows.append((len(rows), f"{before}. {notice} {after}"))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(2)
    found = {(r.doc_id, r.licence): r for r in licence_notices(docs).collect()}
    assert set(found) == want and all(r.dice == 1 for r in found.values())


def test_notices_with_company(spark):
    rows = [
        (1, "Some text. This work is licensed under the GNU General Public License, version 3. And more text, at length, about other things."),
        (2, "Released under the MIT License. See LICENSE."),
        (3, "// SPDX-License-Identifier: Apache-2.0"),
        (4, "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os"),
        (5, "The licence of this work is under review, and the terms of use are subject to the law."),
        (6, "SPDX-License-Identifier: Other"),
        (7, "one licensed under"), (8, "the mit license"),
    ]
    got = {(r.doc_id, r.licence) for r in licence_notices(spark.createDataFrame(rows, "doc_id LONG, text STRING").coalesce(1)).collect()}
    assert got == {(1, "GPL-3.0"), (2, "MIT"), (3, "Apache-2.0"), (4, "GPL-3.0")}
