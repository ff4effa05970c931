"""License notices in made-up texts: exact, changed, embedded and absent ones."""

import random

from stratum.llm.license_scan import NOTICES, license_texts, scan_licenses


def prose(rng, n):
    """``n`` made-up words, hardly any of them twice."""
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(n))


def test_every_notice_is_found_in_any_setting(spark):
    wordings = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = []
    for k, (_, text) in enumerate(wordings):
        rows.append((2 * k, f"Some words.\n{text}.\nMore words.", None))
        rows.append((2 * k + 1, f"{'long line of prose ' * 300}{text.upper()} {'and on it goes ' * 300}", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((r["doc_id"], r["license"]) for r in scan_licenses(docs).collect())
    assert got == [(2 * k + n, name) for k, (name, _) in enumerate(wordings) for n in (0, 1)]


def test_notices_in_varied_prose_on_one_line(spark):
    rng = random.Random(3)
    wordings = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [(k, f"{prose(rng, 80)} {text} {prose(rng, 80)}") for k, (_, text) in enumerate(wordings)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(k, name) for k, (name, _) in enumerate(wordings)]
    assert all(rows[r["doc_id"]][1].index(wordings[r["doc_id"]][1]) == r["position"] and r["share"] == 1 for r in got)


def test_a_line_that_lists_all_licenses(spark):
    line = "; ".join(text for texts in NOTICES.values() for text in texts)
    got = scan_licenses(spark.createDataFrame([(1, line)], "doc_id long, text string")).collect()
    assert [r["license"] for r in got] == [name for name, texts in NOTICES.items() for _ in texts]


def test_notices_wrapped_over_lines(spark):
    rng = random.Random(4)
    wrapped = [
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"),
        ("BSD-3-Clause", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."),
        ("MPL-2.0", " * This Source Code Form is subject to the terms of the Mozilla Public\r\n * License, v. 2.0. If a copy"),
        ("Apache-2.0", "#   Licensed\n#   under the\n#\n#   Apache License,\n#   Version 2.0"),
    ]
    rows = [(k, f"{prose(rng, 50)}\n{text}\n{prose(rng, 50)}") for k, (_, text) in enumerate(wrapped)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["share"]) for r in got) == [(k, name, 1.0) for k, (name, _) in enumerate(wrapped)]


def test_published_texts_and_headers(spark):
    rng = random.Random(5)
    gnu = """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU {}General Public License as published by
    the Free Software Foundation, either version {} of the License, or
    (at your option) any later version."""
    known = [*license_texts().items(), ("GPL-3.0", gnu.format("", 3)), ("GPL-2.0", gnu.format("", 2)), ("AGPL-3.0", gnu.format("Affero ", 3))]
    known += [("LGPL-2.1", gnu.format("Lesser ", 2.1)), ("LGPL-3.0", gnu.format("Lesser ", 3))]
    rows = [(k, f"{prose(rng, 60)}\n{text}\n{prose(rng, 60)}") for k, (_, text) in enumerate(known)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(k, name) for k, (name, _) in enumerate(known)]


def test_changed_wording_is_reported(spark):
    text = "This work is licensed under the GNU Public License, version 3."
    (row,) = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row["license"], row["position"], row["differences"]) == ("GPL-3.0", 0, ["-general"])


def test_older_versions_and_relatives_keep_their_names(spark):
    known = [
        ("LGPL-2.0", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either\nversion 2 of the License, or (at your option) any later version."),
        ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2"),
        ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
        ("GPL-1.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version."),
        ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
        ("CC-BY-SA-2.5", "licensed under a Creative Commons Attribution-ShareAlike 2.5 License"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
        ("Apache-1.1", "/* The Apache Software License,\n * Version 1.1 */"),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ]
    docs = spark.createDataFrame([(k, f"Some words. {text} More of them.") for k, (_, text) in enumerate(known)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in scan_licenses(docs).collect())
    assert got == [(k, name) for k, (name, _) in enumerate(known)]


def test_prose_with_the_words_of_a_notice(spark):
    texts = [
        "The album was released in 2010 under the label of an MIT graduate who holds a license.",
        "All members have voting rights and the front seats are reserved for guests.",
        "Licensed under the Apache License, Version 7.0",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file",
        "This work is licensed under the GNU Affero Public License, version 2",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert scan_licenses(docs).collect() == []


def test_other_texts(spark):
    rows = [(1, None), (2, ""), (3, "A driving licence is needed to drive on public roads here."), (None, "All rights reserved"), (None, "All rights reserved")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in got] == [None, None]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
