from loanbook.llm.licenses import _FULL_TEXTS, scan_licenses


def test_notices_and_inheritance(spark):
    rows = [
        (1, "LICENSE", "The project.\n  Licensed under the Apache License, Version 2.0.\nThanks"),
        (2, "a/one.py", "print(1)"),
        (3, "a/b/LICENSE.txt", "text\n" * 5 + "Released under the MIT License."),
        (4, "a/b/c/two.py", ""),
        (5, "a/b/c/three.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"),
        (6, "ab/four.py", "a licence to drive is needed here, as everybody in this long sentence about cars knows"),
        (7, None, None),
        (8, "a/b", "Licensed under CC BY-NC 4.0."),
        (8, "a/b", "Licensed under CC BY-NC 4.0."),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, path string, text string, license string")
    found = {r.doc_id: (r.license, r.origin, r.license_folder) for r in scan_licenses(files).collect()}
    assert found == {
        1: ("Apache-2.0", "own", None),
        2: ("Apache-2.0", "inherited", ""),
        3: ("MIT", "own", None),
        4: ("MIT", "inherited", "a/b"),
        5: ("GPL-3.0-only", "own", None),
        6: ("Apache-2.0", "inherited", ""),
        7: (None, None, None),
        8: ("CC-BY-NC-4.0", "own", None),
    }
    assert scan_licenses(files).count() == 9
    assert scan_licenses(files.limit(0)).count() == 0


def test_headers_full_texts_and_identifiers(spark):
    gpl = """# Copyright (C) 2020 Some Body
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import this
"""
    files = {
        "a/header.py": (gpl, "GPL-3.0-or-later"),
        "b/tag.c": ("/* SPDX-License-Identifier: MIT */\nint x;", "MIT"),
        "c/tag.c": ("// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\n", "GPL-2.0-only WITH Linux-syscall-note"),
    }
    for path in _FULL_TEXTS.glob("*.txt"):
        files[f"{path.stem}/LICENSE"] = ("Copyright 2021 Some Body\n\n" + path.read_text("utf-8"), path.stem)
        files[f"{path.stem}/code.py"] = ("print(1)", path.stem)
    rows = spark.createDataFrame([(k, p, t) for k, (p, (t, _)) in enumerate(files.items())], "doc_id bigint, path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == {p: name for p, (_, name) in files.items()}
