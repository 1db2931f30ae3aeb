"""Licences of files: notices compared with templates, then inheritance.

The notice of a file is its lines that speak of a licence; of a licence file it
is the whole text.  Lines that only name a copyright holder do not count.
Notices and templates (one-line notices, standard headers and the full licence
texts) become sparse TF-IDF vectors, and the template with the highest cosine
names the licence.  A file without a notice of its own takes the licence of the
nearest directory above it that has a licence file; if that file's licence is
not recognised, the file has none.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.jaccard_join import small_side
from pitchside.llm.url_rules import LOWER, UPPER
from pitchside.session import run_dir, save_table, ship_package

#: The header that the GNU licences propose for source files.
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License
along with this {work}.  If not, see <https://www.gnu.org/licenses/>."""

#: Notices that stand for a licence; several may stand for the same one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use "
     "this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files, to deal in the Software without restriction."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
     "terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
     "modification, are permitted provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((name, GNU_HEADER.format(work=work, kind=kind, version=version)) for name, work, kind, version in (
        ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"),
        ("LGPL-2.1", "library", "Lesser ", "2.1"), ("LGPL-3.0", "library", "Lesser ", "3"))),
    *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in
      sorted(package_files("pitchside.llm").joinpath("licences").iterdir(), key=lambda f: f.name)),
)
#: A line with one of these belongs to a notice.
CUE = r"(?i)\b(licen[cs]ed?|spdx|copyright|redistribut\w+|permission is hereby|creative commons)\b"
#: A line that only names a copyright holder.
HOLDER = (r"(?im)^\W*(copyright|\(c\)|©)(?!.*(licen[cs]|spdx|redistribut|permission|creative commons))"
          r".*$")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
#: Such a file rules its directory even if its licence is not recognised; license.py does not.
LICENCE_TEXT = r"(?i)(^|/)[^/.]+(\.(txt|md|rst|html?))?$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"[\p{L}\d]+(?:[.-][\p{L}\d]+)*"),
                                F.lit(0))


def notices(path: Column, text: Column) -> Column:
    """The texts to compare: the lines that speak of a licence, and the whole
    text of a licence file."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), HOLDER, "")
    lines = F.array_join(F.filter(F.split(text, "\n"), lambda x: x.rlike(CUE)), "\n")
    return F.array_remove(F.array_distinct(F.array(
        lines, F.when(F.coalesce(path.rlike(LICENCE_FILE), F.lit(False)), text).otherwise(F.lit("")))), "")


def notice_terms(path: Column, text: Column) -> Column:
    """The distinct terms of each notice."""
    return F.transform(notices(path, text), lambda x: F.array_distinct(terms(x)))


def match_notices(found: DataFrame, templates=TEMPLATES, threshold: float = 0.65) -> DataFrame:
    """``found`` with its column notices (terms of each) replaced by licence and
    score, both NULL where no notice is close enough to a template; a row's best
    notice counts, ties go to the first template.

    Rare terms of the templates weigh more.  Terms that no template has make a
    notice longer at the highest weight, so text of another kind scores low.
    Of a template, the lines that speak of a licence are one more template.
    """
    spark = found.sparkSession
    ship_package(spark)
    own = spark.createDataFrame(list(enumerate(t for _, t in templates)), "template int, text string")
    rows = [(templates[r.template][0], words) for r in sorted(
        own.select("template", notice_terms(F.lit("LICENSE"), F.col("text")).alias("notices")).collect())
        for words in r.notices]
    names = [name for name, _ in rows]
    uses = Counter(term for _, words in rows for term in words)
    place = {term: k for k, term in enumerate(uses)}
    highest = math.log(len(rows) + 1) + 1
    idf = highest - np.log(np.array(list(uses.values()), float))
    weights = np.zeros((len(place), len(rows)))
    for k, (_, words) in enumerate(rows):
        at = [place[term] for term in words]
        weights[at, k] = idf[at] ** 2 / np.sqrt((idf[at] ** 2).sum())

    @F.pandas_udf("struct<licence: string, score: double>")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for texts in batch:
                licence, score = None, 0.0
                for words in texts:
                    at = [place[term] for term in words if term in place]
                    if at:
                        length = math.sqrt((idf[at] ** 2).sum() + (len(words) - len(at)) * highest ** 2)
                        scores = weights[at].sum(axis=0) / length
                        if scores.max() > score:
                            licence, score = names[scores.argmax()], float(scores.max())
                out.append((licence, score) if score >= threshold else (None, None))
            yield pd.DataFrame(out, columns=["licence", "score"]).astype({"score": "Float64"})

    return found.withColumn("best", best("notices")).select(
        *[c for c in found.columns if c != "notices"], "best.licence", "best.score")


def parent(path: Column) -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates=TEMPLATES, threshold: float = 0.65) -> DataFrame:
    """The licence of every file (doc_id, path, text).

    Returns doc_id, path, licence, score and inherited_from: the licence file
    in the nearest directory above whose licence the file takes, NULL if the
    notice is its own.  Files with neither have a NULL licence, as have those
    whose nearest licence file is not recognised.  Of several licence files in a
    directory the first recognised path counts.  A NULL path has no directory, a
    NULL text no notice.
    """
    target = run_dir(files.sparkSession, "licences")
    match_notices(files.select("doc_id", "path", notice_terms(F.col("path"), F.col("text")).alias("notices")),
                  templates, threshold).write.parquet(target)
    named = files.sparkSession.read.parquet(target)
    directories = (named.where(F.col("path").rlike(LICENCE_FILE)
                               & (F.col("licence").isNotNull() | F.col("path").rlike(LICENCE_TEXT)))
                   .groupBy(parent(F.col("path")).alias("directory"))
                   .agg(F.min(F.when(F.col("licence").isNotNull(), F.struct("path", "licence", "score")))
                        .alias("file")))  # NULL if none is recognised
    steps = F.split(parent(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/")
                                           .alias("directory")))
    nearest = (named.where("licence IS NULL AND path IS NOT NULL")
               .select(parent(F.col("path")).alias("home")).distinct()
               .withColumn("path", F.concat("home", F.lit("/x")))
               .select("home", F.explode(above).alias("a"))
               .join(directories, F.col("a.directory") == F.col("directory"))
               .groupBy("home").agg(F.max(F.struct("a.depth", "file")).getField("file").alias("file")))
    nearest = small_side(save_table(nearest, "inherited-licences"))  # a row for each directory
    return (named.join(nearest, F.col("licence").isNull() & (parent(F.col("path")) == F.col("home")),
                       "left")
            .select("doc_id", "path", F.coalesce("licence", "file.licence").alias("licence"),
                    F.coalesce("score", "file.score").alias("score"),
                    F.col("file.path").alias("inherited_from")))
