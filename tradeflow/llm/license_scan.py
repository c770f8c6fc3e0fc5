"""Licence notices in files, found through a positional index of rare words.

Notices are licence texts, file headers and short mentions, each with a key phrase
that must be present.  The index posts the rarest words of every key phrase, by inverse
document frequency over all files, with their places.  Each occurrence of such a word
in a file says where a notice would begin if it were that word's.  A notice is laid over
the file where all its rare words say the same, and stands if its whole key phrase does.
Since every place of a key phrase holds all its words, no place is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Notice:
    """A licence notice in plain lower-case words, with its mandatory phrase."""
    label: str
    text: str
    key: str


# Notices whose every place is counted.
BASE_NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
# Notices that only add labels: openings of licence texts, standard file headers and
# mentions.
MORE_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
           "distribute this software for any purpose with or without fee is hereby granted"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation either version 3 of the license "
                    "or at your option any later version",
           "gnu general public license as published by the free software foundation either version 3"),
    Notice("gpl-2", "this work is licensed under the gnu general public license version 2",
           "gnu general public license version 2"),
    Notice("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation either version 2 of the license "
                    "or at your option any later version",
           "gnu general public license as published by the free software foundation either version 2"),
    Notice("agpl-3", "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
                     "published by the free software foundation either version 3 of the license",
           "gnu affero general public license"),
    Notice("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
                   "published by the free software foundation", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
                    "was not distributed with this file", "mozilla public license"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)
# Words of each key phrase that the index posts.
RARE_WORDS = 3


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and any other characters.
    Only A-Z matter to the notices, which are ASCII."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_rarity(files: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every notice word over all files."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    found = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    # Counted in the same pass: one row per file with a null word.
    rows = (files.select(plain_words(F.col("text")).alias("words"))
            .select(F.explode(F.concat(found, F.array(F.lit(None).cast("string")))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("files")).collect())
    files_with = {r["word"]: r["files"] for r in rows}
    total = files_with.get(None, 0)
    return {w: math.log((total + 1) / (files_with.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _index(notices: tuple[Notice, ...], base: int, rarity: dict[str, float]) -> tuple[Column, list[Column], list[str]]:
    """The notices as a constant array; for each rank of rarity the postings (word, its
    place in the key phrase, number of the notice); and all words posted.  The first
    ``base`` notices are counted."""
    entries, postings = [], [[] for _ in range(RARE_WORDS)]
    for number, notice in enumerate(notices):
        key, words = notice.key.split(), notice.text.split()
        rare = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:RARE_WORDS]
        for rank, posted in enumerate(postings):
            # A shorter phrase posts its last word again.
            posted.append((key[rare[min(rank, len(rare) - 1)]], rare[min(rank, len(rare) - 1)], number))
        total = sum(rarity[w] for w in words)
        entries.append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(number < base).alias("base"), F.array(*map(F.lit, key)).alias("key"),
            F.lit(next(i for i in range(len(words)) if words[i:i + len(key)] == key)).alias("key_at"),
            F.array(*[F.struct(F.lit(i).alias("at"), F.lit(w).alias("word"), F.lit(rarity[w] / total).alias("share"))
                      for i, w in enumerate(words)]).alias("words")))
    lists = [F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).alias("at"), F.lit(number).alias("number"))
                       for w, at, number in posted]) for posted in postings]
    return F.array(*entries), lists, sorted({w for posted in postings for w, _, _ in posted})


def _begins(hits: Column, postings: Column, notices: int) -> Column:
    """Where notices would begin by the words of one rank, each place and notice as
    one number."""
    return F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(postings, lambda p: (p["word"] == h["word"]) & (p["at"] <= h["place"])),
        lambda p: (h["place"] - p["at"]).cast("long") * notices + p["number"])))


def _matches(words: Column, begins: Column, index: Column, notices: int) -> Column:
    """Lay each notice over the file where its rare words agree, and keep the places
    where the whole key phrase stands."""
    laid = F.transform(begins, lambda b: F.struct(F.element_at(index, (b % notices + 1).cast("int")).alias("notice"),
                                                  F.floor(b / notices).cast("int").alias("start")))
    standing = F.filter(laid, lambda m: F.slice(words, m["start"] + 1, F.size(m["notice"]["key"])) == m["notice"]["key"])

    def share(match: Column) -> Column:
        held = F.filter(match["notice"]["words"], lambda w: F.get(
            words, match["start"] - match["notice"]["key_at"] + w["at"]).eqNullSafe(w["word"]))
        return F.aggregate(held, F.lit(0.0), lambda total, w: total + w["share"])

    return F.transform(standing, lambda m: F.struct(
        m["notice"]["label"].alias("label"), m["notice"]["base"].alias("base"), m["start"].alias("start"),
        F.least(share(m), F.lit(1.0)).alias("share")))


def scan_licenses(files: DataFrame, base: tuple[Notice, ...] = BASE_NOTICES,
                  more: tuple[Notice, ...] = MORE_NOTICES) -> DataFrame:
    """Add licence columns to every row of ``files`` (column text).

    ``n_words``; ``n_base``, the places of the base notices' key phrases;
    ``first_word`` and ``last_word``, the smallest and largest of their starts
    in words from 0, else null; ``base_labels`` and ``labels``, distinct, sorted
    and joined by commas; ``score``, the best share of a notice, weighted by
    rarity, that a file holds.  A null text counts as empty: no words, no
    labels, score 0.  Repeated rows give repeated results, an empty table none.
    Other columns stay unless they have one of these names.
    """
    notices = base + more
    rarity = word_rarity(files, notices)
    index, postings, posted = _index(notices, len(base), rarity)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    # Other columns travel in one struct, where their names meet none of those below.
    others = F.struct(*[F.col(f"`{c}`") for c in files.columns if c not in names]).alias("others")

    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(posted), F.struct(i.alias("place"), w.alias("word")))),
                    lambda h: h.isNotNull())
    begins = reduce(F.array_intersect, [_begins(F.col("hits"), p, len(notices)) for p in postings])
    labels = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    return (files.select(others, plain_words(F.col("text")).alias("words"))
            .select("others", "words", hits.alias("hits"))
            .select("others", "words", begins.alias("begins"))
            .select("others", F.size("words").cast("long").alias("n_words"),
                    _matches(F.col("words"), F.col("begins"), index, len(notices)).alias("matches"))
            .select("others", "n_words", "matches", F.filter("matches", lambda m: m["base"]).alias("counted"))
            .select("others.*", "n_words", F.size("counted").cast("long").alias("n_base"),
                    F.array_min("counted.start").cast("long").alias("first_word"),
                    F.array_max("counted.start").cast("long").alias("last_word"),
                    labels("counted").alias("base_labels"), labels("matches").alias("labels"),
                    F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score")))
