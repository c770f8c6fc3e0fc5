"""Corpus operators against plain Python versions, on texts made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm.decontaminate import benchmark_matches
from tradeflow.llm.license_scan import scan_licenses
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.quality import fit_quality, quality_score
from tradeflow.llm.samples import labelled_sample
from tradeflow.llm.work import WorkFolder

DOCS = "doc_id long, text string, extra string"


def made_up_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", "é É"]
    for _ in range(12):
        base = made_up_text(rng, rng.randrange(30, 300)).split()
        for edits in (0, 0, 1, 2, 4, 7, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    texts.append(made_up_text(rng, 40_000))
    rows = list(enumerate(texts, start=3))
    rows.append(rows[10])  # a repeated row
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    got = near_duplicate_groups(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS), WorkFolder(spark, "test")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted(
        (i, len(sets[i]), find(i), find(i) == i) for i, _ in rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS), WorkFolder(spark, "test")).count() == 0


def test_license_places_match_a_word_by_word_scan(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    texts = [None, "", "mit", "Under THE MIT-License, under the mit license", "CC BY-NC cc by nc nc",
             "the the Apache License, Version 2.0 under the MIT license", "under the émit license",
             "Redistribution and use in source and binary forms", "word " * 30_000 + "cc by nc"]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == (min(places, default=[None])[0], max(places, default=[None])[0])
        assert rows[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1
    assert rows[7].labels == "bsd"


def test_standard_file_headers_are_labelled(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
           "option) any later version.")
    headers = {"gpl-3": gpl.format("", 3), "gpl-2": gpl.format("", 2), "lgpl": gpl.format("Lesser ", 3), "agpl-3": gpl.format("Affero ", 3),
               "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                      "hereby granted", "": "the GNU General Store is under public licence, free software, version 3"}
    # Columns with names that the scan uses for its own steps.
    files = spark.createDataFrame([(f"# code\n{t}\n# more", want, 1, "x", 2, 3) for want, t in headers.items()],
                                  "text string, words string, hits int, others string, matches int, begins int")
    found = scan_licenses(files)
    assert found.columns[:6] == files.columns
    rows = found.collect()
    assert [r.labels for r in rows] == [r.words for r in rows]
    assert all(r.score > 0.9 for r in rows if r.words[:3] == "gpl")


def test_benchmark_passages_are_found_with_other_numbers_and_names(spark):
    question = ("A farmer named Ada sells 12 crates of apples and then 12 crates of pears to the market, "
                "how many crates does the farmer sell on that day")
    other = question.replace("12", "31").replace("Ada", "Bob")
    uneven = question.replace("12", "31", 1)
    rng = random.Random(1)
    fill = made_up_text(rng, 60)
    docs = [(1, f"{fill}. {question}. {fill}", ""), (2, f"{fill}. {other}. {fill}", ""), (3, f"{fill}. {uneven}.", ""),
            (4, fill, ""), (5, None, ""), (6, "", ""), (7, question.upper(), ""), (7, question.upper(), "")]
    items = spark.createDataFrame([(9, question), (8, question), (10, None), (11, "")], "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in benchmark_matches(spark.createDataFrame(docs, DOCS), items).collect()}
    # Document 3 has one number changed, and 22 words in a row that are not.
    assert got == {1: [8], 2: [8], 3: [8], 7: [8]}


def test_a_slot_holds_a_decimal_or_a_name_of_several_words(spark):
    question = "Tell me how far a train from Paris gets in 4 hours at full speed"
    other = question.replace("Paris", "New York").replace("4", "1,203.5")
    texts = [question, other, other.replace("gets", "came"), f"We asked: {other}, and more.", question.replace("Paris", "paris, france")]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert sorted(r.doc_id for r in benchmark_matches(docs, items).collect()) == [0, 1, 3]


def test_a_repeated_value_must_stay_repeated_within_a_window(spark):
    items = spark.createDataFrame([(1, "we paid 12 coins for bread and then 12 coins for the milk")], "item_id long, text string")
    texts = ["we paid 31 coins for bread and then 31 coins for the milk", "we paid 31 coins for bread and then 12 coins for the milk"]
    docs = spark.createDataFrame([(i, f"so {t} today", "") for i, t in enumerate(texts)], DOCS)
    assert [r.doc_id for r in benchmark_matches(docs, items).collect()] == [0]


def test_short_benchmark_items_are_found_in_longer_documents(spark):
    items = spark.createDataFrame([(1, "How many moons does Mars have in total"), (2, "7 apples cost 3 dollars"), (3, "Name it")],
                                  "item_id long, text string")
    fill = made_up_text(random.Random(2), 40)
    texts = [f"{fill}. How many moons does Mars have in total? {fill}", f"{fill}, How many moons does Mars have in total",
             f"{fill}. How many moons does Venus have in total? {fill}", f"{fill}. 7 apples cost 3 dollars. {fill}",
             f"{fill}. 8 apples cost 4 dollars. {fill}", "8 apples cost 4 dollars", f"{fill} name it {fill}", fill]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.item_ids for r in benchmark_matches(docs, items).collect()}
    assert got == {0: [1], 1: [1], 2: [1], 3: [2], 5: [2], 6: [3]}
    assert benchmark_matches(docs, items.where("item_id = 3")).count() == 1
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_copies_of_items_made_mostly_of_numbers_are_found(spark):
    item = "Order from least to greatest: 12, 7, 45, 3, 90, 11, 62, 5, 33, 18"
    fill = made_up_text(random.Random(3), 40)
    texts = [f"{fill}. {item}. {fill}", item, f"{fill}. {item.replace('4', '8').replace('1', '2')}. {fill}", fill]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id: r.matched_windows for r in benchmark_matches(docs, items).collect()} == {0: 3, 1: 3}


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text = made_up_text(rng, rng.randrange(5, 80))
        rows.append((i, text if i % 2 else " ".join(w + rng.choice(["!!", "$$"]) for w in text.split()), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality(labelled_sample(table, table.where("doc_id < 300"), "label", 200))
    scored = table.where("doc_id >= 300").select("label", quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == (r.label == 1) for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("a" * 200_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model, F.col("text"))).collect())


@pytest.mark.parametrize("labels", [[], [None], [1, 1]])
def test_quality_without_both_classes(spark, labels):
    table = spark.createDataFrame([(i, "some text", x) for i, x in enumerate(labels)], "doc_id long, text string, label int")
    model = fit_quality(labelled_sample(table, table, "label", 200))
    assert spark.range(1).select(quality_score(model, F.lit("some text"))).first()[0] >= 0.5


@pytest.mark.parametrize("texts", [["a"], ["a b"], ["a b c"], ["a b c d"], ["a b", "c " * 1_600_000], ["x", None, "x"]])
def test_groups_of_texts_with_few_words(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, WorkFolder(spark, "test")).collect()}
    want = {i: (0 if t is None else 1, texts.index(t) if t else i) for i, t in enumerate(texts)}
    assert got == want
