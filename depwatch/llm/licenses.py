"""Licences of files, from their own notices or the nearest directory above.

Passages that talk about licensing are compared with licence templates by the
cosine of sparse TF-IDF vectors, wherever they stand in a file.  A file without
a notice of its own inherits from the licence file (LICENSE, COPYING, ...) in
the nearest directory above it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
       "distribution.")
GNU = [("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
       ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Usual wordings of notices and short licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"EPL-{v}", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   f"License v{v} which accompanies this distribution") for v in ("1.0", "2.0")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work under CC0 1.0 Universal, public domain dedication."),
    *((f"{kind}-{v if '.' in v else v + '.0'}", text.format(name, v)) for kind, name, v in GNU for text in (
        "This work is licensed under the GNU {} Public License, version {}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
        "version.")),
    *((f"CC-{kind}-{v}", text.format(kind, name, v)) for kind, name in CREATIVE_COMMONS.items() for v in ("3.0", "4.0")
      for text in ("This work is licensed under a Creative Commons {1} {2} International License, CC {0} {2}.",
                   "Licensed under CC {0} {2}.")),
]
#: What tells licences of one family apart: a template wins only where it and the passage agree on each of these.
MARKS = [("GPL", re.compile(rb"\blesser\b|\blibrary\W+general\b|\bLGPL", re.I)),
         ("GPL", re.compile(rb"\baffero\b|\bAGPL", re.I)),
         ("BSD", re.compile(rb"\bendorse\b", re.I)),
         ("CC-BY", re.compile(rb"\bNC\b|non-?commercial", re.I)),
         ("CC-BY", re.compile(rb"\bSA\b|share-?alike", re.I)),
         ("CC-BY", re.compile(rb"\bND\b|no-?deriv", re.I))]
VERSION = re.compile(rb"(?:\bv|version|PLv?|CC0|\bBY|\bNC|\bSA|\bND|licen[sc]e|apache|attribution|alike|commercial|"
                     rb"derivatives|derivs)\W{0,5}([0-9]+(?:\.[0-9]+)?)", re.I)
CUE = re.compile(rb"licen[sc]e|copyright|permission|permitted|redistribut|free software|public domain"
                 rb"|disclaimer|neither the name|endorse", re.I)
TERM = re.compile(rb"[a-z]+|[0-9]+(?:\.[0-9]+)*")
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
#: Lines of a passage between one that mentions licensing and the next.
GAP = 3


def terms(text: bytes) -> list[bytes]:
    return TERM.findall(text.lower())


def versions(text: bytes) -> set[str]:
    """The licence versions that a text names; version 2 is 2.0."""
    return {v if "." in v else f"{v}.0" for v in (x.decode() for x in VERSION.findall(text))}


def passages(text: bytes) -> Iterator[tuple[int, bytes]]:
    """(number of the first line, passage) for each run of lines in which licensing is mentioned again and again."""
    if not CUE.search(text):
        return
    lines = text.split(b"\n")
    cues = [k for k, line in enumerate(lines) if CUE.search(line)]
    first = cues[0]
    for this, following in zip(cues, [*cues[1:], len(lines) + GAP + 1]):
        if following - this > GAP:
            yield first, b"\n".join(lines[first:this + 1])
            first = following


class Templates:
    """TF-IDF vectors of the templates; a term outside their vocabulary weighs as much as their mean term."""

    def __init__(self, templates: list[tuple[str, str]], files: int, files_with: dict[str, int]):
        self.names = [name for name, _ in templates]
        counted = [Counter(terms(text.encode())) for _, text in templates]
        words = sorted(set().union(*counted))
        self.column = {w: k for k, w in enumerate(words)}
        self.rarity = np.array([np.log((1 + files) / (1 + files_with.get(w.decode(), 0))) + 0.1 for w in words])
        self.other = float(self.rarity.mean())
        vectors = np.array([[c[w] for w in words] for c in counted]) * self.rarity
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.marks = np.array([[bool(m.search(text.encode())) for _, m in MARKS] for _, text in templates])
        self.elsewhere = np.array([[family not in name for family, _ in MARKS] for name in self.names])
        self.versions = [v[1] if (v := re.search(r"-(\d+\.\d+)$", name)) else None for name in self.names]

    def nearest(self, passage: bytes) -> tuple[str, float]:
        """Licence and cosine of the most similar template that agrees with the passage in MARKS and version."""
        vector, rest = np.zeros(len(self.column)), 0.0
        for word, n in Counter(terms(passage)).items():
            if word in self.column:
                vector[self.column[word]] = n * self.rarity[self.column[word]]
            else:
                rest += (n * self.other) ** 2
        cosines = self.vectors @ vector / max(float(vector @ vector + rest) ** 0.5, 1e-9)
        named, marks = versions(passage), [bool(m.search(passage)) for _, m in MARKS]
        agree = (self.elsewhere | (self.marks == marks)).all(axis=1) & [v is None or v in named for v in self.versions]
        cosines = np.where(agree, cosines, 0.0)
        return self.names[int(cosines.argmax())], float(cosines.max())


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  min_cosine: float = 0.6) -> DataFrame:
    """(path, licence, cosine, found_in) of every file.

    ``files`` has path (parts divided by slashes) and text.  ``licence`` is that
    of the most similar notice in the file (``found_in`` is then the path
    itself), else that of the nearest licence file in a directory above
    (``found_in`` is its path), else null.  Ties go to the earlier passage, or
    to the first path.  A null text has no notice, a null path inherits nothing.
    Files that share a path and a text give equal rows; of different texts under
    one path, the most similar notice holds for all.
    """
    vocabulary = {w for _, text in templates for w in terms(text.encode())}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["path", "line", "passage", "term", "files"], [pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int64()]
        emit = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names)
        files_with: Counter = Counter()
        for batch in batches:
            rows = []
            for path, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or b""
                files_with.update(vocabulary.intersection(terms(text)))
                files_with[b""] += 1
                rows += [(path, line, passage, None, None) for line, passage in passages(text)]
            yield emit(rows)
        # How many files hold each template term: one row for each term and task.
        yield emit([(None, None, None, w.decode(), n) for w, n in files_with.items()])

    rows = stored(files.select("path", F.col("text").cast("binary").alias("text"))
                  .mapInArrow(found, "path string, line long, passage binary, term string, files long"), "passages")
    counts = {r["term"]: r["n"] for r in rows.where("term is not null").groupBy("term").agg(F.sum("files").alias("n")).collect()}
    index = Templates(templates, counts.get("", 0), counts)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [index.nearest(p) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b[0] for b in best], pa.string()),
                 pa.array([b[1] for b in best], pa.float64())], ["path", "line", "licence", "cosine"])

    notices = stored(
        rows.where("term is null and path is not null").select("path", "line", "passage")
        .mapInArrow(compared, "path string, line long, licence string, cosine double").where(F.col("cosine") >= min_cosine)
        .groupBy("path").agg(F.max_by(F.struct("licence", "cosine"), F.struct("cosine", -F.col("line"))).alias("best"))
        .select("path", "best.*"), "notices")

    directory = lambda path: F.regexp_extract(path, r"^(.*/)?", 0)
    name = F.regexp_extract("path", r"[^/]*$", 0)
    above = (notices.where(name.rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("above"))
             .agg(F.min(F.struct("path", "licence", "cosine")).alias("inherited")))
    # Directories are joined once each, however many files they hold.
    folders = files.where(F.col("path").isNotNull()).select(directory(F.col("path")).alias("folder")).distinct()
    parts = F.split(F.col("folder"), "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    nearest = stored(folders.withColumn("above", F.explode(levels)).join(above, "above")
                     .groupBy("folder").agg(F.max_by("inherited", F.length("above")).alias("inherited")), "inherited")
    return (files.select("path", directory(F.col("path")).alias("folder"))
            .join(notices, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "inherited.licence").alias("licence"),
                    F.coalesce("cosine", "inherited.cosine").alias("cosine"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("inherited.path")).alias("found_in")))
