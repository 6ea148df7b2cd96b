"""Licence scans against a reading word by word."""

from __future__ import annotations

import random
import re

from vitrine.llm.licenses import PHRASES, scan_licenses


def test_phrases_equal_reading_word_by_word(spark):
    rng = random.Random(9)
    pieces = ["under the", "MIT", "License", "mit license.", "Apache", "version", "2.0", "cc-by", "NC", "é", "by", "a,b", "Kit"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(pieces, k=rng.randrange(60)))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, "...")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(p, label) for label, phrase in PHRASES.items() for p in range(len(words))
              if words[p:p + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices(spark):
    rows = [(1, "x y. This work is licensed under the GNU General Public License, version 3. z"), (2, "the public version of a license"),
            (3, "Licensed under CC BY-NC 4.0."), (4, "gnu general public license version 3"), (5, "nothing here")]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "gpl-3", 2: "", 3: "cc-by-nc", 4: "gpl-3", 5: ""}


def test_standard_headers(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    rows = [(1, header.format("General", 3)), (2, header.format("General", 2)), (3, header.format("Affero General", 3)),
            (4, header.format("Lesser General", 2.1)), (5, "Licensed under CC BY 4.0."), (6, "nothing here"),
            (7, "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "gpl-3", 2: "gpl-2", 3: "agpl-3", 4: "lgpl", 5: "cc-by", 6: "", 7: "isc"}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
