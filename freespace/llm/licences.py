"""Licence notices in texts, by the Dice coefficient over word bigrams.

Each line of a text, each paragraph of several lines, and each run of words about as long as
a notice is compared with licence notices: twice the bigrams both have, divided by all bigrams
of either. So a notice is found within a sentence, too. The coefficient can't reach the
threshold if the sizes differ too much, so most notices are ruled out by size alone, and runs
of words are compared only where enough of a notice's bigrams stand close together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notices as authors write them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
THRESHOLD = 0.8
#: Words after lower-casing: letters, or numbers with their points, as in version numbers.
WORD = r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"
PYTHON_WORD = r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*"


def notice_bigrams(notice: str) -> list[str]:
    words = re.findall(PYTHON_WORD, notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def telling_words(notices: list[list[str]], threshold: float) -> list[str]:
    """Words of which a text must hold one to match any notice.

    A match at ``threshold`` has at least ``threshold / (2 - threshold)`` of the notice's
    bigrams, so of one more than it may lack it has one. Of each notice, those with the
    longest words are picked, and the longest word of each stands for it.
    """
    found = set()
    for pairs in notices:
        longest = sorted((max(p.split(), key=lambda w: (len(w), w)) for p in pairs), key=lambda w: (-len(w), w))
        found.update(longest[:len(pairs) - math.ceil(threshold / (2 - threshold) * len(pairs) - 1e-9) + 1])
    return sorted(w for w in found if not any(v in w and v != w for v in found))


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _dice(pairs: Column, template: Column) -> Column:
    return 2.0 * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(F.array_distinct(pairs)) + template["n"])


def _best_run(pairs: Column, at: Column, template: Column) -> Column:
    """The highest coefficient of a template and a run of a text's bigrams, or null.

    ``at`` has the places in ``pairs`` of the template's bigrams. Runs begin at one of them, if
    enough others follow, and end at another. None is shorter than ``shortest``, unless the text
    ends: the beginning of a notice that goes on differently is no match.
    """
    starts = F.filter(at, lambda a, i: F.get(at, i + template["need"] - 1) - a < template["longest"])
    # Copies of a notice and of what follows it are compared once.
    pieces = F.array_distinct(F.transform(starts, lambda a: F.concat_ws("\n", F.slice(pairs, a + 1, template["longest"]))))

    def best(piece: Column) -> Column:
        least = F.least(template["shortest"], F.size(piece))
        return F.array_max(F.transform(piece, lambda p, i: F.when(
            (i + 1 == least) | ((i + 1 > least) & F.array_contains(template["pairs"], p)), _dice(F.slice(piece, 1, i + 1), template),
        )))

    return F.array_max(F.transform(F.transform(pieces, lambda p: F.split(p, "\n")), best))


def licence_notices(text: Column, notices: dict[str, list[str]] = NOTICES, threshold: float = THRESHOLD) -> Column:
    """array<struct<dice, licence>> of the licences whose notices are found in a text, in the order of ``notices``.

    Every licence with a notice that a line, a paragraph or a run of words matches at ``threshold``
    or better is named once, with its best match; those alike in wording (versions of one licence)
    may both be, the nearer with the higher ``dice``. A null or empty text has none.
    """
    known = [(licence, notice_bigrams(n), len(re.findall(PYTHON_WORD, n.lower())) - 1) for licence, texts in notices.items() for n in texts]
    least, most = threshold / (2 - threshold), (2 - threshold) / threshold
    sizes = [len(pairs) for _, pairs, _ in known]
    every = sorted({p for _, pairs, _ in known for p in pairs})
    templates = F.array(*(
        F.struct(
            F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("n"), F.array(*map(F.lit, pairs)).alias("pairs"),
            F.lit(math.ceil(least * len(pairs) - 1e-9)).alias("need"),
            F.lit(math.ceil(threshold * length - 1e-9)).alias("shortest"), F.lit(math.floor(most * length + 1e-9)).alias("longest"),
        ) for licence, pairs, length in known
    ))
    telling = telling_words([pairs for _, pairs, _ in known], threshold)

    def may_match(part: Column) -> Column:
        return reduce(or_, (F.contains(part, F.lit(w)) for w in telling))

    def bigrams(parts: Column) -> Column:
        words = F.transform(parts, lambda u: F.regexp_extract_all(u, F.lit(WORD), F.lit(0)))
        # Repeated bigrams count once, so a notice has no fewer words than bigrams.
        return F.transform(F.filter(words, lambda w: F.size(w) > least * min(sizes)), _pairs)

    def compared(p: Column) -> Column:
        near = F.filter(templates, lambda t: (F.size(p) >= least * t["n"]) & (F.size(p) <= most * t["n"]))
        return F.transform(near, lambda t: F.struct(_dice(p, t).alias("dice"), t["licence"].alias("licence")))

    def searched(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda h: h["pair"].isin(every))
        return _with(hits, lambda hits: F.transform(F.filter(templates, lambda t: F.size(hits) >= t["need"]), lambda t: F.struct(
            _with(F.filter(hits, lambda h: F.array_contains(t["pairs"], h["pair"]))["at"], lambda at: _best_run(pairs, at, t)).alias("dice"),
            t["licence"].alias("licence"),
        )))

    def in_text(t: Column) -> Column:
        parts = F.concat(F.split(t, "\n"), F.filter(F.split(t, r"\n\s*\n"), lambda p: F.contains(F.trim(p), F.lit("\n"))))
        whole = F.filter(F.transform(bigrams(F.filter(parts, may_match)), F.array_distinct), lambda p: F.size(p) <= most * max(sizes))
        matches = F.concat(F.flatten(F.transform(whole, compared)), F.flatten(F.transform(bigrams(F.array(t)), searched)))
        return F.filter(matches, lambda s: s["dice"] >= threshold)

    # Each step reads the one value below it, so that no part of the text is taken apart twice.
    texts = F.filter(F.array(F.lower(F.coalesce(text.cast("string"), F.lit("")))), may_match)
    matches = F.filter(F.transform(texts, in_text), lambda m: F.size(m) > 0)
    return F.flatten(F.transform(matches, lambda m: F.filter(
        F.transform(F.array(*map(F.lit, notices)), lambda name: F.struct(
            F.array_max(F.filter(m, lambda s: s["licence"] == name))["dice"].alias("dice"), name.alias("licence"),
        )), lambda s: s["dice"].isNotNull(),
    )))
