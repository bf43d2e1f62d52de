"""Trained operators by held-out accuracy, and operators on vectors and tool calls by brute force."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskstream.llm import licences, toxicity, vectors
from riskstream.llm.chat import link_tool_calls

# Toxicity


def made_up_texts(count, seed):
    """Made-up texts for the test, half of them with an insult among ordinary syllables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "re", "mi", "so", "lu", "ne"]) for _ in range(rng.randint(1, 3)))
    texts = []
    for i in range(count):
        words = [word() for _ in range(rng.randint(15, 120))]
        if i % 2:
            for _ in range(1 + len(words) // 30):
                words[rng.randrange(len(words))] = rng.choice(["idiot", "stupid", "moron", "clown"])
        texts.append((i, " ".join(words), i % 2))
    return texts


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    known, held_out = made_up_texts(400, 1), made_up_texts(200, 2)
    docs = spark.createDataFrame(known, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = model.score([text for _, text, _ in held_out])
    assert np.mean((scores >= 0.5) == [toxic == 1 for *_, toxic in held_out]) >= 0.95
    # An unseen spelling shares most n-grams with a known word.
    plain, misspelt = model.score(["ta remi so lune tare miso", "ta remi so stupidd lune tare"])
    assert plain < 0.5 < misspelt
    scored = odd_docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert len(scored) == 10 and all(0 <= r.s < 0.5 for r in scored)
    assert no_docs.select(toxicity.toxicity_score(F.col("text"), model)).count() == 0


def test_toxicity_of_long_texts_without_spaces():
    # Made up for the test: random characters, and an insult at any place of a long text.
    rng = random.Random(3)
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    plain = lambda size: "".join(rng.choices(letters, k=size))
    insulted = lambda size, at: plain(at) + "\u6efe\u86cb\u50bb\u74dc\u7b28" + plain(size - at)
    known = [insulted(n, rng.randrange(n)) if i % 2 else plain(n) for i in range(400) for n in [rng.randint(50, 600)]]
    model = toxicity.train(known, [i % 2 for i in range(400)])
    scores = model.score([insulted(8000, 4000 + at) for at in range(0, 130, 5)] + [plain(8000) for _ in range(26)])
    assert scores[:26].min() >= 0.5 > scores[26:].max()


def test_toxicity_without_labels_finds_nothing():
    assert toxicity.train(["you idiot"], [1]).score(["you idiot", ""]).max() < 0.5


def plain_passages(texts):
    """Owner and n-gram buckets of every passage, found one n-gram at a time."""
    found = {}
    for owner, text in enumerate(texts):
        words = text.lower().split()
        chunks = [words[i : i + toxicity.PASSAGE_WORDS] for i in range(0, len(words), toxicity.PASSAGE_WORDS)]
        whole, begin = f" {' '.join(words)} ", 0
        for number, chunk in enumerate(chunks):
            size = len(" ".join(chunk)) + 1 + (number == len(chunks) - 1)
            for offset in range(size):
                for n in toxicity.GRAM_SIZES:
                    gram = whole[begin + offset : begin + offset + n]
                    if len(gram) < n or " " in gram[1:-1]:
                        continue
                    mixed = 0
                    for c in gram:
                        mixed = (mixed ^ ord(c)) * 0x01000193 % 2**32
                    for cut in (0, 1) if size > toxicity.PASSAGE_CHARS else (0,):
                        piece = (offset + cut * toxicity.PASSAGE_CHARS // 2) // toxicity.PASSAGE_CHARS
                        found.setdefault((cut, owner, number, piece), set()).add((mixed ^ mixed >> 15) % toxicity.BUCKETS)
            begin += size
    return [(key[1], sorted(found[key])) for key in sorted(found)]


def test_passages_equal_those_found_one_by_one():
    # Made up for the test: empty and blank texts, spaces of other kinds, short, long and repeated words.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aB\u00e9\u6f22", k=rng.choice([1, 2, 5, 9, 127, 128, 300])))
    texts = ["", " ", "a", "a b", "\u3000ab\u2003 abc\n", "same same same", "", *[" ".join(word() for _ in range(rng.randrange(60))) for _ in range(30)]]
    for some in (texts, [""], [*texts, *["abc"] * 40_000]):  # the last has more passages than keys of 32 bits can number
        grams, starts, owner = toxicity.passages(some)
        assert [(o, g.tolist()) for o, g in zip(owner, np.split(grams, starts[1:]), strict=False)] == plain_passages(some)


def test_passages_take_little_memory():
    # Made up for the test: as many characters as are scored at a time.
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 10))) for _ in range(400)) for _ in range(100)]
    tracemalloc.start()
    try:
        toxicity.passages(texts)
        assert tracemalloc.get_traced_memory()[1] < 110 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


# Licences


@pytest.fixture(scope="module")
def licence_model():
    ordinary = [f"ordinary words about {a} and the {b} of this work" for a in "abcdefgh" for b in "stuvwxyz"]
    return licences.train(ordinary)


def test_licence_families(spark, licence_model, odd_docs, no_docs):
    # Made up for the test: notices between other words, one unknown licence, and no notice.
    texts = {
        1: ("Some text.\nReleased under the MIT License.\nMore text.", [(1, "mit", True)]),
        2: ("Copyright 2020 someone. Licensed under the Apache License, Version 2.0, see the file", [(0, "apache", True)]),
        3: ("Licensed under CC BY-NC 4.0.\n\nThis work is licensed under the GNU General Public License, version 3.",
            [(0, "cc-by-nc", True), (2, "gpl", True)]),
        4: ("Use of this text is governed by a proprietary license.", [(0, "unknown", False)]),
        5: ("He works under the bridge with a version of this", []),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id bigint, text string")
    got = licences.find_licences(docs, licence_model).collect()
    expected = {(i, *found) for i, (_, notices) in texts.items() for found in notices}
    assert {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in got} == expected
    assert licences.find_licences(odd_docs.union(no_docs), licence_model).count() == 0


@pytest.mark.parametrize(
    "text, family",
    # Made-up notices for the test.
    [
        ("SPDX-License-Identifier: MIT", "mit"),
        ("License: MIT", "mit"),
        ("ISC License", "isc"),
        ("CC0 1.0 Universal", "cc0"),
        ("Copyright (c) 2020 Jane Doe", "unknown"),
        ("Licensed under the Zebra licence", "unknown"),
    ],
)
def test_short_licence_wordings(licence_model, text, family):
    assert [found[:2] for found in licence_model.find(text, 0.6)] == [(0, family)]


def test_licences_across_and_inside_lines(spark, licence_model):
    header = (
        "This program is free software: you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License"
    )
    # Made up for the test: a wrapped header, notices in a line of thousands of words, and two equal lines.
    filler = "ordinary words about the other things " * 500
    texts = {
        1: (f"Some text.\n{header}\n\nMore text.", [(1, "gpl")]),
        2: (f"{filler}Released under the MIT License. {filler}Licensed under CC BY 4.0.", [(0, "mit"), (0, "cc-by")]),
        3: ("Released under the MIT License.\nReleased under the MIT License.", [(0, "mit"), (1, "mit")]),
        4: ("The price of this.\nAll rights reserved.", [(1, "unknown")]),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id bigint, text string")
    got = licences.find_licences(docs, licence_model).collect()
    expected = {(i, *found, found[1] != "unknown") for i, (_, notices) in texts.items() for found in notices}
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in got) == sorted(expected)


# Embeddings


@pytest.mark.parametrize("part", [1024, 4])
def test_vector_groups_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    rng = np.random.default_rng(17)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.1).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]  # copies
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, [1.0, 2.0]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None)]
    got = vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    single = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i < 300 or i == 400}
    label = {i: k for i, _, k in rows}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = {
        i: {j for j in single if j != i and label[i] is not None and label[i] == label[j] and cosine(single[i], single[j]) >= 0.98}
        if i in single else set()
        for i in label
    }
    reach = {i: i for i in label}
    for _ in label:
        reach = {i: min([reach[i], *(reach[j] for j in links[i])]) for i in label}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links[i]), reach[i]) for i in label}
    assert sum(map(len, links.values())) > 400


@pytest.mark.parametrize("part", [1024, 90])
def test_dense_groups_of_vectors_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    rng = np.random.default_rng(3)
    spread = np.repeat([0.01, 0.1, 0.3], 220)[:, None]
    made = (rng.normal(size=64) + rng.normal(size=(660, 64)) * spread).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)] + [(1000 + i, made[i].tolist(), 0) for i in range(0, 660, 5)]
    got = vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    exact = np.array([v for _, v, _ in rows], np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    near = exact @ exact.T >= 0.98
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _, _ in rows])
    reach = ids.copy()
    for _ in range(30):
        reach = np.minimum(reach, np.where(near, reach, 10**6).min(axis=1))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), reach, strict=True)
    }
    assert (near.sum(axis=1) > 400).sum() > 440


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vectors.group_near_vectors(empty).count() == 0


# Tool calls

CALLS = "conv_id bigint, turn bigint, call_id string, after string, tool string, arguments string"
RESULTS = "conv_id bigint, turn bigint, call_id string, content string"
TOOLS = "tool string, parameters array<struct<name: string, type: string, required: boolean>>"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls and results for the test.
    chain = [(1, 9 - i, f"c{i}", f"c{i - 1}", "t", '{"b":1, "a":[1]}') for i in range(9)]
    cycle = [(2, 0, "x", "y", "t", '{"b":"1"}'), (2, 1, "y", "x", "t", '{"b":1,"z":0}'), (2, 2, "z", "y", "u", "{}")]
    odd = [(3, 0, "p", None, "t", '{"b":1} x'), (3, 1, "p", None, "t", "{}"), (None, 0, "q", None, "t", "{}"), (3, 2, "r", "gone", "t", None)]
    calls = spark.createDataFrame(chain + cycle + odd, CALLS)
    results = spark.createDataFrame([(1, 5, "c0", "late"), (1, 2, "c0", "soon"), (1, 2, "none", "?"), (3, 1, None, "?")], RESULTS)
    tools = spark.createDataFrame([("t", [("b", "integer", True), ("a", "array", False)])], TOOLS)
    rows = link_tool_calls(calls, results, tools).collect()
    assert [(r.call_id, r.depth) for r in rows if r.conv_id == 1] == [(f"c{i}", i) for i in range(9)]
    found = {(r.conv_id, r.call_id): r for r in rows}
    assert found[1, "c0"].message == '{"arguments":{"a":[1],"b":1},"id":"c0","name":"t","result":"soon"}'
    assert {k: (r.depth, r.errors) for k, r in found.items() if k[0] != 1} == {
        (2, "x"): (None, ["type:b"]),
        (2, "y"): (None, ["unknown:z"]),
        (2, "z"): (None, ["unknown tool"]),
        (3, "p"): (0, ["not an object"]),
        (3, "r"): (0, ["not an object"]),
    }
    assert [k for k, r in found.items() if r.answered] == [(1, "c0")]
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0
