"""Licence scan: the wording that files really carry, and inheritance by directory."""

import pytest

from cnvloom.llm import licences as L


@pytest.fixture(scope="module")
def known():
    return L.Licences(L.usual_titles(), L.usual_notices(), L.usual_texts(), 0.7)


TEXTS = dict(L.usual_texts())
GPL_HEADER = """#!/bin/sh
# tool - does things
#
# This program is free software{sep} you can redistribute it and/or modify
# it under the terms of the GNU {name} Public License as published by
# the Free Software Foundation; either version {v} of the License, or
# (at your option) any later version.
echo done
"""


@pytest.mark.parametrize("text, licence", [
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */", "GPL-2.0-only OR BSD-3-Clause"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("It is free: use it under version 2 of the GNU General Public License.", "GPL-2.0"),
    (GPL_HEADER.format(sep=";", name="General", v=2), "GPL-2.0"),
    (GPL_HEADER.format(sep=":", name="General", v=3), "GPL-3.0"),
    (GPL_HEADER.format(sep=":", name="Affero General", v=3), "AGPL-3.0"),
    (GPL_HEADER.format(sep=";", name="Lesser General", v="2.1"), "LGPL-2.1"),
    ("Released under the GPLv3", "GPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
    ("  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", "Apache-2.0"),
    ("Copyright 2020 Someone\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file", "Apache-2.0"),
    ("Photo by A. Person, CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("/*\n * " + TEXTS["BSD-2-Clause"].replace("\n", "\n * ") + "*/\nint main;", "BSD-2-Clause"),
    ("/*\n * " + TEXTS["BSD-3-Clause"].replace("\n", "\n * ") + "*/\nint main;", "BSD-3-Clause"),
    ("You need a driving license and permission of the owner. The license costs 3 coins.", None),
    ("", None),
])
def test_statements_in_files(known, text, licence):
    assert known.stated(text, False)[0] == licence


@pytest.mark.parametrize("licence", sorted(TEXTS))
def test_licence_files_are_told_apart_without_their_titles(known, licence):
    body = "\n".join(["Copyright 2021 A Company and others", *TEXTS[licence].split("\n")[6 if len(TEXTS[licence]) > 5000 else 2:]])
    name, score = known.stated(body, True)
    assert name == licence and score > 0.9
    assert known.stated(TEXTS[licence], True)[0] == licence


def test_every_template_can_be_found():
    for _, text in L.usual_titles() + L.usual_notices():
        assert any(w.startswith(L.ANCHORS) for w in L.words(text))
        assert any(h in text.lower() for h in L.HINTS)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b/x.txt", "text"), (3, "p/a/COPYING", "intro\nLicensed under CC BY-NC 4.0.\n"),
            (4, "p/y", None), (5, "q/z", "no licence at all"), (6, "p/a/own", "Words first. Licensed under the Apache License, Version 2.0. more"),
            (7, None, "Released under the MIT License."), (8, "LICENSES.txt", ""), (9, "", ""), (4, "p/y", None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, licence string")
    out = L.scan_licences(df)
    assert out.count() == len(rows)
    got = {r.doc_id: (r.licence, r.inherited_from) for r in out.collect()}
    assert got == {1: ("MIT", None), 2: ("CC-BY-NC-4.0", "p/a"), 3: ("CC-BY-NC-4.0", None), 4: ("MIT", "p"), 5: (None, None),
                   6: ("Apache-2.0", None), 7: ("MIT", None), 8: (None, None), 9: (None, None)}
    assert L.scan_licences(df.limit(0)).collect() == []
