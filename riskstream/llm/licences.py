"""Licence notices in documents: a trained classifier of word windows, confirmed by templates.

A softmax regression on words and word pairs names the licence family of a window of text. It learns
from the notices below, each varied at random, and from ordinary paragraphs of the corpus. Its
probabilities are calibrated on examples that it did not learn from; wording of a licence that fits no
family sufficiently is unknown. A finding is confirmed if the window has most of the word pairs of one
of its family's notices.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.samples import hash_sample, sampled_texts

NONE, UNKNOWN = "none", "unknown"

#: Longer notices by licence family. ``unknown`` has terms that belong to none of the others.
NOTICES = {
    "agpl": [
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL, version 2 or later.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without written permission.",
        "Licensed under the terms of our commercial licence agreement.",
        "Use of this text is governed by a proprietary license.",
        "Released under a custom license, see the publisher for terms.",
        "This work is dedicated to the public domain.",
        "Copyright (c) 2020",
        "Copyright 1999 by the authors",
        "© 2015",
    ],
}

#: What the licences of a family are called in the short notices of ``FORMS``.
NAMES = {
    "agpl": ["AGPL-3.0-only", "AGPLv3", "GNU Affero General Public"],
    "apache": ["Apache-2.0", "Apache", "Apache License, Version 2.0"],
    "bsd": ["BSD-3-Clause", "BSD 2-Clause", "BSD"],
    "cc-by": ["CC-BY-4.0", "CC BY 3.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC-BY-SA-4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0-1.0", "CC0"],
    "gpl": ["GPL-3.0-only", "GPL-2.0-or-later", "GPLv3", "GNU General Public"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.1-only", "LGPLv3", "GNU Lesser General Public"],
    "mit": ["MIT"],
    "mpl": ["MPL-2.0", "Mozilla Public"],
}
FORMS = [
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licence: {}",
    "{} License",
    "{} licence",
    "Licensed under {}",
    "Licensed under the {} license",
    "Released under the {} License",
    "Distributed under the terms of the {} licence",
    "Lizenz: {}",
    "Lizenziert unter der {} Lizenz",
    "Publié sous licence {}",
    "Publicado bajo la licencia {}",
]

#: Ordinary sentences with words that notices have too.
LURES = [
    "She renewed her driving licence last week",
    "The bar lost its liquor license after the fight",
    "He needs a license to fish in the lake",
    "The court heard a dispute about copyright",
    "He asked for permission to leave the room early",
    "The new version of the software is free to download",
    "The general public may use the library on Sundays",
    "Apache helicopters flew over the source of the river",
    "She studied at MIT and works for the Mozilla project",
    "The members reserved all the rooms, and the rights of the others were ignored",
]

#: Words that are left out where words of notices in any order stand for ordinary text.
TELLING = set("license licence licensed lizenz lizenziert licencia copyright © reserved spdx cc0 gplv3 lgplv3 agplv3".split())

#: Words in a window: as many as the longest notice has, and as a short one has.
WINDOW = 32
SHORT_WINDOW = 5

_WORD = re.compile(r"\w+|©")


def grams(paragraph: str) -> list[str]:
    """The words and word pairs of a paragraph, in lower case."""
    words = _WORD.findall(paragraph.lower())
    return [*words, *map(" ".join, zip(words, words[1:], strict=False))]


def pairs(paragraph: str) -> set[str]:
    return {g for g in grams(paragraph) if " " in g}


def _notices(family: str) -> list[str]:
    return NOTICES[family] + [form.format(name) for name in NAMES.get(family, []) for form in FORMS]


TEMPLATES = {family: [p for n in _notices(family) if (p := pairs(n))] for family in NOTICES}


class LicenceModel:
    """``known``: n-grams; ``weights``: what each adds to the logits of the families; ``bias``: the rest."""

    def __init__(self, families: list[str], known: list[str], weights: np.ndarray, bias: np.ndarray):
        self.families, self.bias = families, bias
        words = sorted({w for g in known for w in g.split()})
        self.number = {w: i for i, w in enumerate(words, 1)}
        weight_of = dict(zip(known, weights, strict=True))
        nothing = np.zeros(len(families))
        self.word_weights = np.array([nothing, *(weight_of.get(w, nothing) for w in words)])
        keys = {self._key(*(self.number[w] for w in g.split())): weight_of[g] for g in known if " " in g}
        self.pair_keys = np.array([-1, *sorted(keys)])
        self.pair_weights = np.array([nothing, *(keys[k] for k in sorted(keys))])
        none = families.index(NONE)
        self.most_of_word, self.most_of_pair, self.most_of_bias = (
            np.delete(w - w[..., [none]], none, axis=-1).max(axis=-1) for w in (self.word_weights, self.pair_weights, bias)
        )

    def _key(self, first, second):
        return first * (len(self.number) + 1) + second

    def _numbers(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the words and of the pairs in the weights; the last word has no pair."""
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        place = np.zeros(len(words), np.int64)
        known = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        keys = self._key(numbers[known], numbers[known + 1])
        at = np.searchsorted(self.pair_keys, keys).clip(max=len(self.pair_keys) - 1)
        place[known] = np.where(self.pair_keys[at] == keys, at, 0)
        return numbers, place

    def find(self, text: str, least: float) -> list[tuple[int, str, float, float]]:
        """Line, family, probability and share of the best matching notice of each notice in ``text``.

        Every line of up to ``WINDOW`` words is classified by itself, and so is every window of
        ``WINDOW`` and of ``SHORT_WINDOW`` words, across line breaks. Of windows that overlap in what
        they have of a notice the one with most of it counts. A line has each family once, and
        unknown terms only if it has no other.
        """
        lines = [_WORD.findall(line) for line in text.lower().split("\n")]
        words = list(chain.from_iterable(lines))
        if not words:
            return []
        ends = np.cumsum([len(line) for line in lines])
        starts = np.r_[0, ends[:-1]]
        short = (ends > starts) & (ends - starts <= WINDOW)
        spans = [(starts[short], ends[short])]
        for size in (SHORT_WINDOW, WINDOW):
            first = np.arange(max(len(words) - size, 0) + 1)
            spans.append((first, np.minimum(first + size, len(words))))
        a, b = (np.concatenate(x) for x in zip(*spans, strict=True))
        numbers, places = self._numbers(words)
        none, least_margin = self.families.index(NONE), -np.log(len(self.families))
        # No family can have more than the sum of the most that any has of each n-gram.
        most = _inside(self.most_of_word[numbers], self.most_of_pair[places], a, b) + self.most_of_bias
        likely = np.flatnonzero(most > least_margin)
        if not len(likely):
            return []
        a, b = a[likely], b[likely]
        chances = _softmax(_inside(self.word_weights[numbers], self.pair_weights[places], a, b) + self.bias)
        likely = np.flatnonzero(chances[:, none] < 0.5)
        chances = chances[likely]
        chances[:, none] = 0
        found = []
        for i, chance in zip(likely.tolist(), chances, strict=True):
            best = int(np.argmax(chance))
            family = self.families[best] if chance[best] >= least else UNKNOWN
            begin, end = int(a[i]), int(b[i])
            own = list(map(" ".join, zip(words[begin:end], words[begin + 1 : end], strict=False)))
            shared = [(len(notice.intersection(own)), notice) for notice in TEMPLATES[family]]
            most, first, last = _closest(own, max(shared, key=lambda x: x[0])[1])
            at = [begin + first, begin + last]
            if not most:
                weight = self.word_weights[[self.number.get(w, 0) for w in words[begin:end]]]
                at = [begin + int(np.argmax(weight[:, best] - weight[:, none]))]
            match = max(n / len(notice) for n, notice in shared)
            found.append((-most, at[-1] - at[0], -float(chance[best]), at[0], at[-1], family, match))
        taken, families_of, rows = np.zeros(len(words), bool), {}, []
        for _, _, chance, first, last, family, match in sorted(found):
            line, last_line = np.searchsorted(ends, [first, last], side="right").tolist()
            has = families_of.get(line, set())
            if taken[first : last + 1].any() or family in has or (family == UNKNOWN and has):
                continue
            taken[first : last + 1] = True
            for covered in range(line, last_line + 1):
                families_of.setdefault(covered, set()).add(family)
            rows.append((line, family, -chance, match))
        return sorted(r for r in rows if r[1] != UNKNOWN or families_of[r[0]] == {UNKNOWN})


def _closest(own: list[str], notice: set[str]) -> tuple[int, int, int]:
    """How much of a notice is found together, and its first and last word: each of its pairs counts
    once, and others in between count against it, so that a stray pair does not belong to it."""
    best, score, start, seen = (0, 0, 0), 0, 0, set()
    for place, pair in enumerate(own):
        if score <= 0:
            score, start, seen = 0, place, set()
        score += 1 if pair in notice and pair not in seen else -1
        seen.add(pair)
        if score > best[0]:
            best = (score, start, place + 1)
    return best


def _inside(words: np.ndarray, pairs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sums over the words, and over the pairs, that lie in each window."""
    words, pairs = (np.concatenate([np.zeros_like(x[:1]), np.cumsum(x, axis=0)]) for x in (words, pairs))
    return words[end] - words[first] + pairs[end - 1] - pairs[first]


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _window(words: list[str], rng: np.random.Generator, around: list[str]) -> str:
    """``WINDOW`` words at most: a part of the notice if it is longer, else the notice, a few words lost
    if it has many, and, half the time, other words before and after it."""
    words = [w for w in words if len(words) < 8 or rng.random() > 0.08]
    cut = int(rng.integers(max(len(words) - WINDOW, 0) + 1))
    words = words[cut : cut + WINDOW]
    if around and rng.random() < 0.5:
        other = around[rng.integers(len(around))].split()
        room = int(rng.integers(WINDOW - len(words) + 1))
        before = int(rng.integers(room + 1))
        cut = int(rng.integers(len(other) + 1))
        words = [*other[max(0, cut - before) : cut], *words, *other[cut : cut + room - before]]
    return " ".join(words)


def train(ordinary: list[str], copies: int = 200, steps: int = 300, seed: int = 11) -> LicenceModel:
    """Fit the classifier on ``copies`` variants of the notices of each family, on windows of ``ordinary``
    paragraphs, of which those that match a notice are left out, and on each word of a notice by
    itself or among others in any order, which is no notice. Short notices with a word of the corpus for a name are unknown. It knows
    the n-grams of the notices and those that many examples share, but words of ordinary paragraphs, such
    as the German "mit", only in pairs. Every fifth example only calibrates."""
    rng = np.random.default_rng(seed)
    long = [pairs(n) for family in NOTICES.values() for n in family if len(pairs(n)) > 1]
    usual = [p for p in ordinary if TELLING.isdisjoint(g := grams(p)) and all(len(n.intersection(g)) < 0.4 * len(n) for n in long)]
    names = sorted({w for p in usual for w in _WORD.findall(p)}) or ["Example"]
    families = [NONE, *NOTICES]
    own = {g for family in NOTICES for n in _notices(family) for g in grams(n)}
    examples = []
    for p in usual:
        at, words = 0, p.split()
        while at < len(words):
            size = int(rng.choice([2, SHORT_WINDOW, WINDOW]))
            examples.append((" ".join(words[at : at + size]), 0))
            at += size
    examples = [examples[i] for i in rng.permutation(len(examples))[: 20 * copies]]
    loose = sorted({g for g in own if " " not in g} - TELLING)
    examples += [(" ".join(rng.choice(loose, rng.integers(2, 12))), 0) for _ in range(5 * copies)]
    examples += [(p, 0) for p in ["", *sorted(g for g in own if " " not in g)]]
    examples += [(_window(p.split(), rng, usual), 0) for p in LURES for _ in range(copies // 20)]
    for number, family in enumerate(NOTICES, 1):
        notices = _notices(family)
        for i in range(copies):
            notice = notices[i % len(notices)]
            if family == UNKNOWN and i % 2:
                name = " ".join(rng.choice(names, rng.integers(1, 4)))
                notice = FORMS[i // 2 % len(FORMS)].format(name)
            examples.append((_window(notice.split(), rng, usual), number))
    features, labels = [grams(p) for p, _ in examples], np.array([y for _, y in examples])
    counts = Counter(g for found in features for g in set(found))
    known = own | {g for g, _ in counts.most_common(1000)} | {g for p in LURES for g in grams(p)}
    known = sorted(known - {w for p in usual for w in _WORD.findall(p.lower())})
    place = {g: i for i, g in enumerate(known)}
    matrix = np.zeros((len(examples), len(known)), np.float32)
    for row, found in enumerate(features):
        np.add.at(matrix[row], [place[g] for g in found if g in place], 1)
    learnt = np.arange(len(examples)) % 5 != 0
    goal = np.eye(len(families), dtype=np.float32)[labels]
    # No notice is the usual case, and weighs more than all families together.
    share = np.where(labels == 0, 3 * len(NOTICES), 1) / np.bincount(labels, minlength=len(families)).clip(1)[labels]
    weights, bias = np.zeros((len(known), len(families)), np.float32), np.zeros(len(families), np.float32)
    x, y, s = matrix[learnt], goal[learnt], (share[learnt] / share[learnt].sum())[:, None].astype(np.float32)
    speed, slow = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        error = (_softmax(x @ weights + bias) - y) * s
        speed = 0.9 * speed - 0.5 * (x.T @ error + 1e-5 * weights)
        slow = 0.9 * slow - 0.1 * error.sum(axis=0)
        weights, bias = weights + speed, bias + slow
    kept, truth = matrix[~learnt] @ weights + bias, labels[~learnt]
    loss = lambda scale: -(share[~learnt] * np.log(_softmax(scale * kept)[np.arange(len(truth)), truth] + 1e-9)).sum()
    scale = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
    return LicenceModel(families, known, scale * weights, scale * bias)


def fit_licences(docs: DataFrame, sample_docs: int = 300, max_chars: int = 10_000) -> LicenceModel:
    """Train with the paragraphs of up to ``sample_docs`` documents of at most ``max_chars``
    characters as ordinary ones, in hash order of their ids. Of more than ten paragraphs a document, on
    average, a sample by hash is used."""
    chosen = hash_sample(docs.where("doc_id is not null").select("doc_id"), sample_docs)
    texts = sorted(r.text for r in sampled_texts(docs, chosen, max_chars).select("text").collect())
    paragraphs = [p for text in texts for p in text.split("\n")]
    by_hash = sorted(range(len(paragraphs)), key=lambda i: (crc32(paragraphs[i].encode()), i))
    return train([paragraphs[i] for i in sorted(by_hash[: 10 * sample_docs])])


def find_licences(docs: DataFrame, model: LicenceModel, least: float = 0.6, least_match: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, family, probability, template_match, confirmed`` for every licence notice
    in ``docs``, at the paragraph (line, counted from 0) where it starts. The family is ``unknown`` below a
    probability of ``least``; it is confirmed if the paragraph holds the share ``least_match`` of a
    notice's word pairs. Null and empty texts have no paragraphs; repeated rows are repeated."""
    schema = "doc_id bigint, paragraph int, family string, probability double, template_match double, confirmed boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for found in model.find(text.as_py(), least):
                    rows.append((doc_id, *found, found[1] != UNKNOWN and found[3] >= least_match))
            if rows:
                types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch(columns, names=[c.split()[0] for c in schema.split(", ")])

    texts = docs.where("text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, schema)
