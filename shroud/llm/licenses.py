"""Find licence notices and name their family.

A logistic regression over word pairs and words tells the families apart.  It
is trained on short notices of each family and on ordinary text, and a
paragraph that no family explains well enough is of unknown licence.  A
prediction counts as confirmed if the paragraph also shares most word pairs
with one notice of that family, names the same licence and version, and
doesn't deny it.  Text is only touched by column expressions.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.spans import let, scan, trie_alternation

# Short notices by which works declare their licence.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "This software is released under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "gpl-2.0": ["This program is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "agpl-3.0": ["This program is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0", "Distributed under the AGPLv3 or later."],
    "epl-2.0": ["This program is made available under the terms of the Eclipse Public License, version 2.0", "Licensed under the Eclipse Public License, version 2.", "SPDX-License-Identifier: EPL-2.0"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-3.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license", "SPDX-License-Identifier: MIT"],
    "bsd": ["Released under the BSD License.", "Licensed under the 3-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": ["This source code is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["This work is in the public domain.", "Dedicated to the public domain under CC0 1.0"],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}
# Short forms, and sentences of the licence texts and of the headers they ask for.
WORDING = {
    "apache-2.0": ["you may not use this file except in compliance with the License", "Apache License Version 2.0, January 2004", "Distributed under Apache 2.0"],
    "gpl-3.0": ["Distributed under the GPLv3 or later.", "Released under GPL-3.0", "either version 3 of the License, or (at your option) any later version", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl-2.0": ["Distributed under the GPLv2 or later.", "Released under GPL-2.0", "either version 2 of the License, or (at your option) any later version", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "lgpl": ["Distributed under the LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "Released under LGPLv3"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
    ],
    "mpl-2.0": ["If a copy of the MPL was not distributed with this file, You can obtain one at", "Distributed under MPL 2.0", "Mozilla Public License Version 2.0"],
    "cc-by-4.0": ["This text is available under CC BY 4.0.", "available under the Creative Commons Attribution 4.0 License"],
    "cc-by-sa-4.0": ["This text is available under CC BY-SA 4.0.", "available under the Creative Commons Attribution-ShareAlike 4.0 License"],
    "cc-by-nc-4.0": ["This text is available under CC BY-NC 4.0.", "available under the Creative Commons Attribution-NonCommercial 4.0 License"],
    "public-domain": ["Released under CC0 1.0", "This is free and unencumbered software released into the public domain.", "has waived all copyright and related rights to the work"],
}
NOTICES = {family: [*some, *WORDING.get(family, [])] for family, some in NOTICES.items()}
UNKNOWN = "unknown"
FOLDS = 5
# Notices of licences and versions that are none of the families.
OTHERS = [
    "Licensed under CC BY 3.0.",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License",
    "Licensed under CC BY-ND 4.0.",
    "Licensed under CC BY-NC-SA 4.0.",
    "Licensed under the Apache License, Version 1.1.",
    "This source code is subject to the terms of the Mozilla Public License, version 1.1.",
    "This manual is licensed under the GNU Free Documentation License, version 1.3.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Released under the Artistic License 2.0",
    "Distributed under the Boost Software License, Version 1.0.",
]
# Sentences that use the words of notices without granting a licence.
ORDINARY = [
    "The driver showed an expired license to the officer.",
    "Voters have rights and duties.",
    "A table was reserved under this name for all of them.",
    "The work is under way and the next version follows.",
    "The general public may visit the library.",
    "Licensed doctors work in this house.",
    "Copyright law was reformed again.",
    "The terms of the contract are subject to change.",
    "This text is available in all shops and any person may use it free of charge.",
    "He obtained a copy of the file and was permitted to sell it without the list.",
    "If you can, take one with you, as that has to be done and must not go into your house.",
    "The following files came with the project.",
    "In January 2004 either one of the authors published a program later, except in 1991, 2007 and 2020.",
    "3 of 29 copies met the conditions above, and 2 were granted.",
    "The documentation shall be distributed in this form, including an international notice.",
    "They provided related parts of it, the option to modify it and the foundation of the code.",
    "The software was released in June and is used by a person or two at the source.",
]
# A paragraph with one of these is reported even if it fits no family.
MENTION = r"(?i)licen[cs]e|copyright|rights reserved|public domain"
# Words that tell licences apart, beside versions and names that hold one, like gplv3.
NAMES = ["affero", "apache", "artistic", "attribution-noncommercial", "attribution-sharealike", "boost", "bsd", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa", "cc0", "eclipse", "european", "gnu", "isc", "lesser", "lgpl", "mit", "mozilla", "mpl"]
VERSIONS = [f"{major}{minor}" for major in range(1, 6) for minor in ("", ".0", ".1", ".2", ".3", ".4", ".5")]
DENIED = r"(?i)\b(?:not|never|no longer|neither|nor|[a-z]+n't)\s+(?:[a-z]+\s+){0,2}(?:licen[cs]ed|released|distributed|published|available|covered|provided|offered)\s+(?:[a-z]+\s+)?(?:under|by|in)\b"
TOKEN = r"[a-z0-9.\-]*[a-z0-9]"


def _grams(text: str) -> list[str]:
    words = re.findall(TOKEN, text.lower())
    return [*dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))])]


def _deciding(words: list[str]) -> list[str]:
    """Those of ``words`` that tell licences apart."""
    return [w for w in words if w in NAMES or w in VERSIONS or re.fullmatch(r"[a-z]+(?:v|-)[0-9][a-z0-9.\-]*", w)]


def _native_grams(text: Column) -> Column:
    """The distinct words and word pairs of a paragraph."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    pairs = lambda w: F.transform(F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda x, i: F.concat_ws(" ", F.get(w, i), x))
    return let(words, lambda w: F.array_distinct(F.concat(w, pairs(w))))


def _telling() -> str:
    """A pattern of all words that notices have and ordinary text has not; every notice has one."""
    ordinary = {w for t in ORDINARY for w in re.findall(TOKEN, t.lower())}
    words = {w for some in NOTICES.values() for t in some for w in re.findall(TOKEN, t.lower())} - ordinary
    return rf"(?i){MENTION[4:]}|(?<![a-z0-9])(?:{trie_alternation(sorted(words))})(?![a-z0-9])"


class Classifier:
    """Multinomial logistic regression over word n-grams with an unknown class."""

    def __init__(self, steps: int = 600, ridge: float = 1e-3):
        self.families = [UNKNOWN, *NOTICES]
        rows = [(_grams(t), 0) for t in ORDINARY + OTHERS]
        for k, notices in enumerate(NOTICES.values(), 1):
            for text in notices:
                rows.append((_grams(text), k))
                # Parts of a notice that other families share say little: they count as unknown.
                if len(text.split()) > 4:
                    rows.append((_grams(" ".join(text.split()[:2])), 0))
        self.grams = sorted({g for some, _ in rows for g in some})
        at = {g: i for i, g in enumerate(self.grams)}
        x = np.zeros((len(rows), len(self.grams) + 1))
        x[:, -1] = 1
        for r, (some, _) in enumerate(rows):
            x[r, [at[g] for g in some]] = 1
        y = np.eye(len(self.families))[[k for _, k in rows]]

        def fitted(some: np.ndarray) -> np.ndarray:
            w = np.zeros((x.shape[1], len(self.families)))
            for _ in range(steps):
                w -= 0.5 * (x[some].T @ (_softmax(x[some] @ w) - y[some]) / len(rows) * 4 + ridge * w)
            return w

        self.weights = fitted(np.ones(len(rows), bool))
        # Calibration: the temperature that suits notices which the weights haven't seen.
        part, scores = np.arange(len(rows)) % FOLDS, np.zeros(y.shape)
        for k in range(FOLDS):
            scores[part == k] = x[part == k] @ fitted(part != k)
        loss = lambda t: -np.log((_softmax(scores / t) * y).sum(axis=1) + 1e-12).mean()
        self.temperature = float(min(np.linspace(0.25, 4, 31), key=loss))

    def scores(self, found: Column) -> Column:
        """Score per family of an array of n-grams that all are in ``grams``."""
        table = F.from_json(F.lit(str({g: [round(float(v), 4) for v in row] for g, row in zip(self.grams, self.weights / self.temperature)}).replace("'", '"')), f"map<string,array<double>>")
        start = F.array(*[F.lit(float(v)) for v in self.weights[-1] / self.temperature])
        return F.aggregate(found, start, lambda sums, g: F.zip_with(sums, F.element_at(table, g), lambda a, b: a + b))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def scan_licences(docs: DataFrame, least: float = 0.5, alike: float = 0.6) -> DataFrame:
    """The licence notices of every document.

    Returns per row of ``docs`` its ``doc_id`` and ``notices``: ``line`` (from
    0), ``family``, ``probability``, ``similarity`` (word n-grams shared with
    the nearest notice of the family) and ``confirmed``, which also asks for
    the same names and versions as in that notice, and for no denial.  A paragraph is a run
    of lines that aren't blank.  Each of its lines that is a confirmed notice by
    itself counts as one; the others are judged together, since a notice may
    be wrapped, and have the line of the first word that notices use.  If they
    mention a licence but fit no family with probability ``least``, the family
    is ``unknown`` and not confirmed.  A missing or empty text has no notices;
    repeated rows each give a row.
    """
    model = Classifier()
    vocabulary = F.array(*map(F.lit, model.grams))
    names = F.array(*map(F.lit, model.families))
    templates = [[], *([{"grams": _grams(t), "names": _deciding(_grams(t))} for t in some] for some in NOTICES.values())]
    notices = F.from_json(F.lit(json.dumps(templates)), "array<array<struct<grams:array<string>,names:array<string>>>>")
    family_names = [sorted({w for t in some for w in t["names"]}) for some in templates]
    own_names = F.from_json(F.lit(json.dumps(family_names)), "array<array<string>>")
    every_name = F.array(*map(F.lit, sorted({*NAMES, *VERSIONS, *(w for some in family_names for w in some)})))

    telling = _telling()

    def judge(line: Column, together: bool = False) -> Column:
        def with_grams(grams: Column) -> Column:
            def with_scores(scores: Column) -> Column:
                top = F.array_max(scores)
                share = 1 / F.aggregate(scores, F.lit(0.0), lambda total, s: total + F.exp(s - top))
                best = F.when(share >= least, F.array_position(scores, top).cast("int") - 1).otherwise(0)

                def with_best(k: Column) -> Column:
                    # Several lines may hold more than the notice, so only what the notice has counts.
                    shared = lambda n: F.size(F.array_intersect(n["grams"], grams)) / F.size(n["grams"] if together else F.array_union(n["grams"], grams))
                    # The notice's names are all there, and no name of another licence is.
                    fits = lambda n, names: (F.size(F.array_except(n["names"], names)) == 0) & (F.size(F.array_except(names, F.get(own_names, k))) == 0)
                    near = let(
                        F.array_intersect(grams, every_name),
                        lambda names: F.array_max(F.transform(F.get(notices, k), lambda n: F.struct(fits(n, names).alias("fits"), shared(n).alias("similarity")))),
                    )
                    return let(
                        near,
                        lambda n: F.struct(
                            line["line"].alias("line"),
                            F.get(names, k).alias("family"),
                            share.alias("probability"),
                            F.coalesce(n["similarity"], F.lit(0.0)).alias("similarity"),
                            F.coalesce(n["fits"] & (n["similarity"] >= alike) & ~line["text"].rlike(DENIED), F.lit(False)).alias("confirmed"),
                        ),
                    )

                return let(best, with_best)

            return let(model.scores(F.array_intersect(grams, vocabulary)), with_scores)

        return let(_native_grams(line["text"]), with_grams)

    def of_paragraph(text: Column, first: Column) -> Column:
        lines = F.transform(F.split(text, "\n"), lambda t, i: F.struct((first + i).cast("int").alias("line"), t.alias("text")))

        def with_own(lines: Column, own: Column) -> Column:
            others = F.filter(lines, lambda x: ~F.exists(own, lambda n: n["line"] == x["line"]))
            start = lambda o: F.get(F.filter(o, lambda x: x["text"].rlike(telling)), 0)["line"]
            joined = let(others, lambda o: F.struct(start(o).alias("line"), F.array_join(F.transform(o, lambda x: x["text"]), "\n").alias("text")))
            rest = F.filter(F.array(joined), lambda x: x["line"].isNotNull())
            fits = lambda x: F.filter(F.array(judge(x, True)), lambda n: (n["family"] != UNKNOWN) | x["text"].rlike(MENTION))
            return F.concat(own, F.flatten(F.transform(rest, fits)))

        own = lambda ls: F.filter(F.transform(F.filter(ls, lambda x: x["text"].rlike(telling)), lambda x: judge(x)), lambda n: n["confirmed"])
        return let(lines, lambda ls: let(own(ls), lambda o: with_own(ls, o)))

    # Paragraphs and the blank lines between them, so that line numbers can be summed up.
    pieces = F.regexp_extract_all("text", F.lit(r"(?:[^\S\n]*+[^\s][^\n]*+\n?)++|(?:[^\S\n]*+\n)++|[^\S\n]++"), 0)
    ends = lambda ps: scan(F.transform(ps, lambda t: F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))))
    numbered = lambda ps: let(ends(ps), lambda e: F.transform(ps, lambda t, i: F.struct(t.alias("text"), F.when(i > 0, F.get(e, i - 1)).otherwise(0).alias("first"))))
    hits = let(pieces, lambda ps: F.filter(numbered(ps), lambda x: x["text"].rlike(telling)))
    found = F.when(F.col("text").rlike(telling), F.array_sort(F.flatten(F.transform(hits, lambda x: of_paragraph(x["text"], x["first"])))))
    kind = "array<struct<line:int,family:string,probability:double,similarity:double,confirmed:boolean>>"
    return docs.select("doc_id", F.coalesce(found, F.array().cast(kind)).alias("notices"))
