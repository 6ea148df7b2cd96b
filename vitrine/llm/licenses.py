"""Licence notices in documents, with native Spark expressions only.

Every document keeps the places of the words that occur in licence notices.  Phrases that
name a licence are read off these places.  Whole notices are matched through an index of
their rarest words: a rare licence word at place p that a notice has at place t suggests
that the notice begins at p - t; words that agree on the beginning add up, and a notice
counts if its mandatory key phrase stands where it should.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

#: Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: (label, notice, its mandatory key phrase), in words as the scan sees them.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "licensed under the bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "dedicated to the public domain under cc0 1 0", "under cc0"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3",
     "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2",
     "gnu general public license as published by the free software foundation either version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license as published by the free software foundation"),
    ("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation either version 3",
     "gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "for any purpose with or without fee"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("epl-2", "under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("bsl-1", "distributed under the boost software license version 1 0", "boost software license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _places(hits: Column, phrase: str) -> Column:
    """Places where the words of ``phrase`` stand one after the other."""
    words = phrase.split()

    def begins(x: Column, i: Column) -> Column:
        found = x["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            after = F.get(hits, i + k)
            found = found & F.coalesce((after["word"] == word) & (after["pos"] == x["pos"] + k), F.lit(False))
        return found

    return F.transform(F.filter(hits, begins), lambda x: x["pos"])


def scan_licenses(docs: DataFrame, share: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) per document.

    ``n_base`` counts the places of all phrases of ``PHRASES``, ``first_word`` and
    ``last_word`` are the first and last of them (words counted from 0).  ``labels`` adds
    the notices of which at least ``share`` of the rare words, by weight, stand in place;
    ``score`` is the best such share.  Null and empty texts have no words and no labels
    (an empty string).  Ids may repeat or be null; an empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "licenses")
    vocabulary = sorted({w for text in (*PHRASES.values(), *(n for _, n, _ in NOTICES), *(k for *_, k in NOTICES)) for w in text.split()})
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    located = F.transform("words", lambda w, i: F.struct(i.alias("pos"), F.lower(w).alias("word")))
    files = scratch.save(words.select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
        F.filter(located, lambda x: x["word"].isin(vocabulary)).alias("hits")), "files")

    total = files.count()
    seen = {r["word"]: r["n"] for r in files.select(F.explode(F.array_distinct(F.transform("hits", lambda x: x["word"]))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    idf = {w: math.log((total + 1) / n) for w, n in seen.items()}

    postings, needed, rare = [], [], set()
    for number, (label, notice, key) in enumerate(NOTICES):
        before = f" {notice} ".index(f" {key} ")
        needed.append((number, len(notice[:before].split()), key))
        highest = max(idf.get(w, 0.0) for w in notice.split())
        own = [(w, t) for t, w in enumerate(notice.split()) if idf.get(w, 0.0) >= max(highest / 2, 1e-9)]
        weight = sum(idf[w] for w, _ in own)
        rare |= {w for w, _ in own}
        postings += [(w, number, label, t, idf[w] / weight) for w, t in own]
    index = files.sparkSession.createDataFrame(postings, "word string, notice int, label string, place int, part double")

    def notice_begins(number: int, offset: int, key: str) -> Column:
        return F.transform(_places(F.col("hits"), key), lambda p: F.struct(
            F.lit(number).alias("notice"), (p - offset).alias("begin")))

    keys = F.concat(*[notice_begins(*one) for one in needed])
    matched = (files.select("row", "hits", keys.alias("keys")).where("size(keys) > 0")
               .select("row", "keys", F.explode(F.filter("hits", lambda x: x["word"].isin(sorted(rare)))).alias("hit"))
               .select("row", "keys", "hit.pos", "hit.word").join(F.broadcast(index), "word")
               .withColumn("begin", F.col("pos") - F.col("place"))
               .where(F.array_contains("keys", F.struct("notice", "begin")))
               .groupBy("row", "notice", "label", "begin").agg(F.sum("part").alias("part")).where(F.col("part") >= share)
               .groupBy("row").agg(F.collect_set("label").alias("noticed"), F.least(F.max("part"), F.lit(1.0)).alias("score")))

    places = {label: _places(F.col("hits"), phrase) for label, phrase in PHRASES.items()}
    based = files.select("row", "id", "n_words", *[p.alias(f"at_{i}") for i, p in enumerate(places.values())])
    every = F.concat(*[F.col(f"at_{i}") for i in range(len(places))])
    base = F.filter(F.array(*[F.when(F.size(f"at_{i}") > 0, label) for i, label in enumerate(places)]), lambda x: x.isNotNull())
    return (based.select("row", "id", "n_words", every.alias("every"), base.alias("base")).join(matched, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.size("every").cast("long").alias("n_base"),
                    F.array_min("every").cast("long").alias("first_word"), F.array_max("every").cast("long").alias("last_word"),
                    F.array_join(F.sort_array("base"), ",").alias("base_labels"),
                    F.array_join(F.sort_array(F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
