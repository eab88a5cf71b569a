"""Licences of files: stated in the file, or inherited from the nearest directory that has one.

A file states its licence in one of these ways; the first that applies counts:

1. an ``SPDX-License-Identifier`` line;
2. the title of a licence among its first words;
3. for licence files (LICENSE, COPYING), being the text of a licence as a whole;
4. holding a whole short licence, as source files do;
5. a notice, such as the standard header of a licence;
6. the name of the GNU General Public License, without a version, among its first words.

All but the first compare TF-IDF vectors by their cosine. Titles, short licences and notices
are laid over the text wherever an anchor word of theirs stands in it, so a passage as long
as the template is compared with it, across line breaks and comment marks. Words that tell
versions and variants of a licence apart have to agree.

Licence files speak for their directory and all below it; a file without a statement of its
own takes that of its nearest ancestor.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm.tables import written

#: GNU licences: identifier, the words of its name, and its versions.
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
       ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]
#: Creative Commons licences: the part of the identifier, and the words for it.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
#: Titles at the head of a licence.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0 Universal License"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Zlib", "zlib License"),
]
#: Without a version, that licence leaves the choice to the user.
ANY_GPL = ("GPL-1.0-or-later", "GNU General Public License")
#: Sentences that put a work under a licence. The first BSD sentence alone counts as the form with three clauses.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Licensed under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Words that set variants of a licence apart; a passage must hold those of the template and no others.
VARIANTS = set("affero lesser library nc nd noncommercial noderivatives sa sharealike".split())
#: Every title, notice and short licence holds a word that starts with one of these.
ANCHORS = ("cc", "gpl", "lgpl", "agpl", "licen", "permission", "redistribution", "unencumbered")
#: Texts without any of these hold no anchor that matters.
HINTS = ("licen", "gpl", "permission", "redistribution", "unencumbered", "cc by", "cc-by")
TITLE_WITHIN, SHORT_WORDS = 12, 400
WORD = re.compile(r"[a-z]+?(?=v\d)|[a-z]+|\d+(?:\.\d+)*")
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)")
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([-._].*)?$"


def words(text: str) -> list[str]:
    """Lower-case words and numbers; ``v2.0``, ``version 2`` and ``2.0`` give the same number."""
    found = (re.sub(r"(\.0)+$", "", w) if w[0].isdigit() else w for w in WORD.findall(text.lower()))
    return ["license" if w == "licence" else w for w in found if w != "v"]


def usual_titles() -> list[tuple[str, str]]:
    gnu = [(f"{short}-{v if '.' in v else v + '.0'}", f"GNU {name} Public License Version {v}") for short, name, versions in GNU for v in versions]
    return TITLES + gnu


def usual_notices() -> list[tuple[str, str]]:
    """``NOTICES`` and those of the GNU and Creative Commons families, which follow from their names."""
    out = NOTICES + [(ANY_GPL[0], f"licensed under the {ANY_GPL[1]}")]
    for short, name, versions in GNU:
        for v in versions:
            full = f"{short}-{v if '.' in v else v + '.0'}"
            out += [(full, f"licensed under the GNU {name} Public License, version {v}"),
                    (full, f"under version {v} of the GNU {name} Public License"),
                    (full, f"under the {short}v{v}"),
                    (full, f"redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
                           f"the Free Software Foundation; either version {v} of the License, or (at your option) any later version")]
    for part, name in CREATIVE_COMMONS:
        for v in ("3.0", "4.0"):
            out += [(f"CC-{part}-{v}", f"CC {part} {v}"), (f"CC-{part}-{v}", f"Creative Commons {name} {v} International License")]
    return out


def usual_texts() -> list[tuple[str, str]]:
    """Identifier and full text of the usual licences."""
    found = (package_files("cnvloom.llm") / "licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt"))


class _Template:
    def __init__(self, name: str, own: list[str], weigh):
        self.name, self.size, self.vector = name, len(own), weigh(Counter(own))
        self.anchors = [(w, k) for k, w in enumerate(own) if w.startswith(ANCHORS)]
        self.variants = VARIANTS.intersection(own)
        self.numbers = {w for w in own if w[0].isdigit()} if len(own) < 60 else set()


class Licences:
    """Templates ready for comparison. Words that no template holds have the weight 1."""

    def __init__(self, titles: list[tuple[str, str]], notices: list[tuple[str, str]], texts: list[tuple[str, str]], least: float):
        groups = [[(n, words(t)) for n, t in group] for group in (titles, notices, texts)]
        held = Counter(w for group in groups for _, own in group for w in set(own))
        count = sum(map(len, groups))
        self.idf, self.least = {w: math.log(1 + count / n) for w, n in held.items()}, least
        self.titles, self.notices, self.texts = ([_Template(n, own, self._weigh) for n, own in group] for group in groups)
        self.any_gpl = _Template(ANY_GPL[0], words(ANY_GPL[1]), self._weigh)
        self.short = [t for t in self.texts if t.size <= SHORT_WORDS]

    def _weigh(self, bag: Counter) -> dict[str, float]:
        vector = {w: n * self.idf.get(w, 1.0) for w, n in bag.items()}
        norm = math.sqrt(sum(v * v for v in vector.values())) or 1.0
        return {w: v / norm for w, v in vector.items()}

    def _laid_over(self, own: list[str], places: dict[str, list[int]], templates: list[_Template], least: float, within: float = math.inf):
        """Best template over any passage: those with a version first, then by score, length and name."""
        best = None
        for t in templates:
            # What the text lacks altogether limits the cosine of all its passages.
            if sum(v * v for w, v in t.vector.items() if w in places) < least * least or not t.numbers <= places.keys():
                continue
            starts = {max(0, p - k) for w, k in t.anchors for p in places.get(w, ()) if p - k <= within}
            for passage in {tuple(own[s:s + t.size]) for s in starts}:
                if VARIANTS.intersection(passage) != t.variants or not t.numbers.issubset(passage):
                    continue
                score = sum(v * t.vector.get(w, 0.0) for w, v in self._weigh(Counter(passage)).items())
                rank = (not t.numbers, -round(score, 9), -t.size, t.name)
                if score >= least and (best is None or rank < best[0]):
                    best = rank, t.name, min(1.0, score)
        return best and best[1:]

    def _whole(self, own: list[str], least: float):
        vector = self._weigh(Counter(own))
        scores = [(-sum(v * vector.get(w, 0.0) for w, v in t.vector.items()), t.name) for t in self.texts]
        score, name = min(scores, default=(0.0, ""))
        return (name, min(1.0, -score)) if -score >= least else None

    def stated(self, text: str, licence_file: bool) -> tuple[str | None, float | None]:
        """Licence that a text states, and how closely it matches."""
        low = text.lower()
        if not licence_file and not any(h in low for h in HINTS):
            return None, None
        if named := IDENTIFIER.search(text):
            return " ".join(named[1].split()), 1.0
        own, places = words(text), {}
        for k, w in enumerate(own):
            places.setdefault(w, []).append(k)
        strict = (1 + self.least) / 2
        return (self._laid_over(own, places, self.titles, 0.95, TITLE_WITHIN)
                or licence_file and self._whole(own, strict)
                or self._laid_over(own, places, self.short, strict)
                or self._laid_over(own, places, self.notices, self.least)
                or self._laid_over(own, places, [self.any_gpl], 0.95, TITLE_WITHIN) or (None, None))


def _scan(known: Licences):
    is_licence = re.compile(LICENCE_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.stated(t or "", bool(is_licence.match((p or "").rpartition("/")[2])))
                     for p, t in zip(batch["path"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["path"], pa.array([n for n, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], names=["id", "path", "stated", "score"])
    return run


def scan_licences(files: DataFrame, least: float = 0.7, more_notices: list[tuple[str, str]] = (),
                  more_texts: list[tuple[str, str]] = (), id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``id_col, path, licence, score, inherited_from`` of every file.

    ``licence`` is null where neither the file nor a directory above it states one.
    ``more_notices`` and ``more_texts`` add templates, each an identifier and its wording, which must
    hold a word that starts with one of ``ANCHORS``. A directory with
    several licence files has the best match, the first name on a tie. Files with a null
    path state their own licence but inherit none; null texts state none.
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    known = Licences(usual_titles(), usual_notices() + list(more_notices), usual_texts() + list(more_texts), least)
    found = rows.mapInArrow(_scan(known), f"id {kind}, path string, stated string, score double")
    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    found = written(found.withColumn("folder", folder), "stated-licences")
    own = (found.filter(F.col("stated").isNotNull() & name.rlike(LICENCE_FILE)).groupBy("folder")
           .agg(F.min(F.struct((-F.col("score")).alias("s"), "stated"))["stated"].alias("given")))
    # Each directory is looked up once, however many files it holds.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    ancestors = found.filter("stated is null and path is not null").select("folder").distinct().withColumn("above", F.explode(F.array_distinct(above)))
    near = (ancestors.join(own.withColumnRenamed("folder", "above"), "above").groupBy("folder")
            .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")))
    out = found.join(near, "folder", "left")
    inherits = F.col("stated").isNull() & F.col("path").isNotNull()
    return out.select(F.col("id").alias(id_col), "path", F.when(inherits, F.col("near.given")).otherwise(F.col("stated")).alias("licence"),
                      "score", F.when(inherits, F.col("near.above")).alias("inherited_from"))
