"""Licences of files: notices matched to templates, and inheritance from folders above.

A notice in a file, or a licence file, is compared with licence templates by the
cosine of sparse TF-IDF vectors. Close relatives, such as two versions of a licence,
are told apart by the words and numbers that name them. Files without a notice take the
licence of the nearest folder at or above them that has a licence file.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices
from civicops.operators.joins import broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: GNU licences: identifier, title, version.
GNU = (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
       ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
       ("AGPL-3.0", "GNU Affero General Public License", "3"))
#: Creative Commons licences: the letters and the title of each.
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met")
BSD_CONDITIONS = (f"{BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Notices by SPDX licence identifier, as they stand in file headers and at the start of licence files.
NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    # The grant alone stands in both BSD licences; the one with three clauses is the usual one.
    ("BSD-3-Clause", f"{BSD_GRANT}."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((name, text) for name, title, version in GNU for text in (
        f"{title}, version {version}.", f"This work is licensed under the {title}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")),
    *((f"CC-{letters}-4.0", text) for letters, title in CREATIVE_COMMONS for text in (
        f"Licensed under CC {letters} 4.0.", f"This work is licensed under a Creative Commons {title} 4.0 International License.")),
)
#: The notices, and the line that names each of their licences by its identifier.
TEMPLATES = (*NOTICES, *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)))
#: Words that name a licence: a text is like a template only if it has all of these, and all numbers, that the template has.
NAMES = frozenset("mit apache bsd isc mozilla mpl gnu gpl lgpl agpl cc creative spdx".split())
#: Words that make another licence of one: a text that has one of these is like no template without it.
VARIANTS = frozenset("lesser affero endorse sa nc nd sharealike noncommercial noderivatives".split())
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
#: Terms in less than this share of the texts weigh no more than those at it, whatever the number of texts.
LEAST_SHARE = 0.001
#: Terms in a row that are searched for wherever a template has them, however common they are.
PHRASE = 3
#: Of templates whose cosine is this close to the highest, the longest tells most about the text.
CLOSE = 0.05
#: Base names, without an ending, of files that license their folder.
LICENSE_FILES = ("license", "licence", "copying")


def terms(text: str) -> Counter:
    return Counter(TERM.findall(text.lower()))


def marks(found: Iterable[str]) -> frozenset[str]:
    """The terms that name a licence, its variant or its version, 2.0 being the same as 2."""
    return frozenset(t.removesuffix(".0") for t in found if t in NAMES or t in VARIANTS or t[0].isdigit())


class Matcher:
    """Finds notices in texts. ``seen`` has the number of texts with each template term, of ``total`` texts."""

    def __init__(self, templates: Sequence[tuple[str, str]], seen: dict[str, int], total: int):
        self.foreign = 1 - math.log(LEAST_SHARE)
        self.weights = {t: 1 - math.log(max(n / max(total, 1), LEAST_SHARE)) for t, n in seen.items()}
        self.unit = [(name, self.vector(terms(text)), marks(terms(text)), len(TERM.findall(text.lower()))) for name, text in templates]
        self.words, self.runs = ahocorasick.Automaton(), ahocorasick.Automaton()
        places: dict[tuple[str, ...], list[tuple[int, int, int]]] = {}  # of each searched run: template, place there, template's length
        for number, (_, text) in enumerate(templates):
            row = TERM.findall(text.lower())
            for at, term in enumerate(row):
                if len(term) > 3 and term in NAMES or term.startswith("licen"):
                    self.words.add_word(term, term)
                if at <= max(len(row) - PHRASE, 0):
                    places.setdefault(tuple(row[at:at + PHRASE]), []).append((number, at, len(row)))
        for run, where in places.items():
            self.runs.add_word(f" {' '.join(run)} ", (len(run), where))
        self.words.make_automaton()
        self.runs.make_automaton()

    def vector(self, counts: Counter) -> dict[str, float]:
        """Unit vector of term counts; a term that no template has counts as a rare one."""
        found = {t: n * self.weights.get(t, self.foreign) for t, n in counts.items()}
        size = math.sqrt(sum(v * v for v in found.values())) or 1.0
        return {t: v / size for t, v in found.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The template most like a part of the text, and their cosine.

        Parts are the lines with a word that licences are named by, neighbouring ones also
        together, and for each template as many terms as it has, laid over every place that
        shares a run of terms with it, so that what stands before and after a notice does not matter.
        """
        low, cosines = text.lower(), {}

        def compare(part: Sequence[str], numbers: Iterable[int]) -> None:
            named, mine = marks(part), None
            for number in numbers:
                _, unit, needed, _ = self.unit[number]
                if needed <= named and not (named - needed) & VARIANTS:
                    mine = mine or self.vector(Counter(part))
                    cosines[number] = max(cosines.get(number, 0.0), sum(v * mine.get(t, 0.0) for t, v in unit.items()))

        row = TERM.findall(low)
        joined, at, count, windows = f" {' '.join(row)} ", 0, 0, set()
        for end, (size, where) in self.runs.iter(joined) if len(self.runs) else ():
            count, at = count + joined.count(" ", at, end), end
            windows.update((max(count - size - place, 0), count - size - place + length, number) for number, place, length in where)
        for start, end, number in windows:
            compare(row[start:end], (number,))
        if ends := {end for end, _ in self.words.iter(low)} if len(self.words) else ():
            breaks = [m.start() for m in re.finditer("\n", low)]
            ends = sorted({bisect_left(breaks, end) for end in ends})
            lines, runs = low.split("\n"), [[ends[0], ends[0]]]
            for e in ends[1:]:
                if e <= runs[-1][1] + 1:
                    runs[-1][1] = e
                else:
                    runs.append([e, e])
            for a, b in runs:
                for part in {"\n".join(lines[a:b + 1]), *lines[a:b + 1]}:
                    compare(TERM.findall(part), range(len(self.unit)))
        if not cosines:
            return None, 0.0
        least = max(cosines.values()) - CLOSE
        number = max((n for n, c in cosines.items() if c >= least), key=lambda n: (self.unit[n][3], cosines[n], -n))
        return self.unit[number][0], min(cosines[number], 1.0)


def term_counts(files: DataFrame, text_col: str, wanted: list[str]) -> tuple[dict[str, int], int]:
    """In how many texts each wanted term stands, over all texts, and the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_terms, found = frozenset(wanted), Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                found.update(all_terms.intersection(TERM.findall((text or "").lower())))
                found[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    rows = files.select(text_col).mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in rows}  # one row per template term
    return counts, counts.pop("", 0)


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES,
                  min_cosine: float = 0.7, keep: Sequence[str] = ()) -> DataFrame:
    """One row per file: ``path, license, cosine, own, inherited_from`` and the columns in ``keep``.

    ``own`` tells whether the file has a notice itself. Otherwise the licence comes
    from the licence file of the nearest folder at or above the file, which
    ``inherited_from`` names; without one, ``license`` is null. Of several licence
    files in a folder, the one most like its template counts, then the first by
    licence. Null texts have no notice, null paths no folder. Rows may repeat.
    """
    wanted = sorted({t for _, text in templates for t in terms(text)})
    seen, total = term_counts(files, text_col, wanted)
    rows = files.select(F.col(path_col).cast("string").alias("path"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)],
                        F.col(text_col).alias("text"))
    kept = [c for c in rows.columns if c.startswith("keep_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, seen, total)
        for part in slices(batches):
            found = [matcher.best(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
            found = [f if f[1] >= min_cosine else (None, f[1]) for f in found]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["path", *kept, "notice", "cosine"])

    types = dict(rows.dtypes)
    # The result, without texts, is read for the folders and for the files.
    marked = rows.mapInArrow(run, ", ".join([f"{c} {types[c]}" for c in ["path", *kept]] + ["notice string", "cosine double"])).checkpoint()
    marked = marked.withColumn("folder", F.regexp_replace("path", "/?[^/]*$", ""))
    base = F.lower(F.regexp_extract("path", r"([^/.]*)(\.[^/]*)?$", 1))
    licensed = (marked.where(F.col("notice").isNotNull() & base.isin(*LICENSE_FILES)).groupBy(F.col("folder").alias("source"))
                .agg(F.min(F.struct((-F.col("cosine")).alias("rank"), F.col("notice").alias("license"))).alias("best"))
                .select("source", "best.license"))
    parts = F.split("folder", "/")
    above = (marked.where("folder IS NOT NULL").select("folder").distinct()
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")).dropDuplicates(["folder", "above"]))
    nearest = (above.join(broadcast_if_small(licensed, 100_000), F.col("above") == F.col("source")).groupBy(F.col("folder").alias("of"))
               .agg(F.max(F.struct("depth", "source", "license")).alias("near")))
    own = F.col("notice").isNotNull()
    # The longer key makes both sides shuffle anew, so adaptive execution can split a folder with very many files.
    nearest = nearest.select(F.concat("of", F.lit("/")).alias("below"), "near")
    return (marked.join(nearest, F.concat("folder", F.lit("/")) == F.col("below"), "left")
            .select("path", *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
                    F.coalesce("notice", "near.license").alias("license"), "cosine", own.alias("own"),
                    F.when(~own, F.col("near.source")).alias("inherited_from")))
