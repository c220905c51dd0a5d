"""Licence notices and the sparse n-gram classifier trained on them.

The notices are short texts as authors write them. Variants with words left
out and foreign words around them make up the training set. The n-grams are
single words and pairs; an L1 penalty leaves most weights at zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

#: Licence families and the usual wordings of their notices: short ones, the
#: headers that source files carry, first sentences of full texts, and SPDX names.
NOTICES = {
    "All-rights-reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD": [
        "Released under the BSD License",
        "Licensed under the 3-clause BSD license",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is available under a Creative Commons Attribution 4.0 International",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU GPL license, version 2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3",
        "Released under the GNU LGPL license",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": [
        "This file is licensed under the Mozilla Public License, version 2.0",
        "Released under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
#: Texts with the words of notices that are none.
NO_NOTICES = [
    "he lost his driving license on the way to work", "a fishing license is needed for this lake", "the license plate of the car", "they were licensed to sell food in the park",
    "the general public is invited to version two of the show", "this work is released today", "under the bridge and by the river", "she took poetic license with the story",
]
#: Most notices have a word with one of these stems, and one of an unknown family is only known by it.
STEMS = r"licen[cs]"
#: Share of a notice's n-grams that a paragraph must hold to confirm it.
LEAST_OVERLAP = 0.7
NONE = "none"
UNKNOWN = "unknown"


def ngrams(text: str) -> set[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))}


def cue_words() -> list[str]:
    """Words of which every confirmed notice without a stem has one.

    A paragraph that holds ``LEAST_OVERLAP`` of a notice's n-grams holds one of
    any others that are more than the rest. The longest are taken, as they are
    rare elsewhere, and of each its longest word."""
    found = set()
    for text in (t for texts in NOTICES.values() for t in texts if not re.search(STEMS, t.lower())):
        grams = sorted(ngrams(text), key=lambda g: (-len(g), g))
        found.update(max(g.split(), key=len) for g in grams[: int((1 - LEAST_OVERLAP) * len(grams)) + 1])
    return sorted(found)


@dataclass
class LicenceModel:
    classes: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    least_probability: float


def _examples(notices: dict[str, list[str]], rng: np.random.Generator, variants: int = 12) -> list[tuple[set[str], str]]:
    filler = " ".join(NO_NOTICES).split()
    found = []
    for family, texts in [*notices.items(), (NONE, NO_NOTICES)]:
        for text in texts:
            for turn in range(variants):
                words = [w for w in text.split() if turn == 0 or rng.random() > 0.08]
                around = list(rng.choice(filler, 6)) if turn % 2 else []
                found.append((ngrams(" ".join([*around[:3], *words, *around[3:]])), family))
    return found


def _fit(examples: list[tuple[set[str], str]], classes: list[str], steps: int = 300, rate: float = 2.0, penalty: float = 2e-4) -> tuple[dict[str, list[float]], np.ndarray]:
    """Multinomial logistic regression by proximal gradient steps."""
    names = sorted(set().union(*(grams for grams, _ in examples)))
    column = {name: n for n, name in enumerate(names)}
    rows = np.zeros((len(examples), len(names)))
    for n, (grams, _) in enumerate(examples):
        rows[n, [column[g] for g in grams]] = 1
    truth = np.eye(len(classes))[[classes.index(label) for _, label in examples]]
    weights, bias = np.zeros((len(names), len(classes))), np.zeros(len(classes))
    for _ in range(steps):
        logits = rows @ weights + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (truth - chance / chance.sum(axis=1, keepdims=True)) / len(rows)
        weights += rate * rows.T @ error
        bias += rate * error.sum(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
    return {name: [float(x) for x in weights[n]] for name, n in column.items() if weights[n].any()}, bias


def _confidence(grams: set[str], weights: dict[str, list[float]], bias: np.ndarray) -> np.ndarray:
    logits = bias + sum((np.array(weights[g]) for g in grams if g in weights), np.zeros(len(bias)))
    chance = np.exp(logits - logits.max())
    return chance / chance.sum()


def train(seed: int = 0) -> LicenceModel:
    """Fit the classifier and the least probability that names a family.

    Each family in turn is left out of training; what the others' model makes
    of its notices shows how sure it is of a licence it has never seen. The
    limit parts these from the notices of known families.
    """
    rng = np.random.default_rng(seed)
    classes = [*NOTICES, NONE]
    weights, bias = _fit(_examples(NOTICES, rng), classes)
    known = [_confidence(ngrams(t), weights, bias)[classes.index(f)] for f, texts in NOTICES.items() for t in texts]
    unseen = []
    for family in NOTICES:
        others = {f: texts for f, texts in NOTICES.items() if f != family}
        part, part_bias = _fit(_examples(others, rng, 4), [*others, NONE], steps=150)
        unseen += [_confidence(ngrams(t), part, part_bias)[:-1].max() for t in NOTICES[family]]
    limits = np.unique([*known, *unseen])
    errors = [np.mean(np.array(known) < x) * 5 + np.mean(np.array(unseen) >= x) for x in limits]
    return LicenceModel(classes, weights, [float(x) for x in bias], float(limits[int(np.argmin(errors))]))
