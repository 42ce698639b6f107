"""The licence of every file: from its own notice, or from the licence file of a folder above it.

A declared SPDX identifier is taken as it is, and so is the title of a licence whose full text is not in
`licence_texts`. Other lines that speak of a licence, and licence files as a whole too, are compared with the full texts, standard headers and short notices of known licences by the
cosine of their word weights: one plus the logarithm of a word's frequency, so that a short notice is
not close to a long text for its common words alone, times the inverse document frequency over all
notices found. A file without a notice of its own takes the licence of the nearest folder that has a
licence file.
"""

from __future__ import annotations

import functools
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paleoframe.operators.common import materialize

_GNU_HEADER = """This {what} is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This {what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} for more details.

You should have received a copy of the GNU {name}
along with this {what}{end}"""
_GNU_ENDS = {
    ":": ".  If not, see <https://www.gnu.org/licenses/>.",
    ";": "; if not, write to the Free Software Foundation, Inc.,\n51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
}
_GNU = [
    ("GPL-2.0", "General Public License", "2", "program"),
    ("GPL-3.0", "General Public License", "3", "program"),
    ("AGPL-3.0", "Affero General Public License", "3", "program"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "Lesser General Public License", "3", "library"),
    ("LGPL-3.0", "Lesser General Public License", "3", "program"),
]
#: Licences by SPDX identifier, with short notices and standard headers that files carry.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
] + [(licence, _GNU_HEADER.format(name=name, version=version, what=what, mark=mark, end=end))
     for licence, name, version, what in _GNU for mark, end in _GNU_ENDS.items()]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
_NOTICE_LINE = (r"[Ll]icen[cs]e|LICEN[CS]E|SPDX|\bCC[ -]BY|\bCC0|[Rr]edistribution and use|Mozilla Public"
                r"|[Pp]ermission to use|[Pp]ermission is hereby granted|free and unencumbered")
#: Every such line has one of these, which are found much faster than the pattern.
_NOTICE_PARTS = ("icen", "ICEN", "SPDX", "CC", "edistribution and use", "Mozilla Public", "ermission to use",
                 "ermission is hereby granted", "free and unencumbered")
#: Licences told by the title of their text, which is otherwise close to that of a related licence.
TITLES = {
    "AGPL-3.0": r"(?i)gnu affero general public license\s+version 3, \d+ \w+ 2007",
    "CC-BY-NC-4.0": r"(?i)attribution-noncommercial 4\.0 international",
}
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID = r"[\w(](?:[\w.+:()-]*[\w+)])?"
_SPDX = rf"{_SPDX_TAG}[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


@functools.cache
def licence_texts() -> dict[str, str]:
    """The full text of every licence known here, by SPDX identifier."""
    folder = resources.files("paleoframe.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def notice_templates(spark: SparkSession) -> DataFrame:
    """licence and notice of the licences known here.

    Texts and headers are there twice: whole, and as the lines that are picked from a source file.
    """
    whole = [*NOTICES, *licence_texts().items()]
    picked = [(licence, "\n".join(line for line in text.split("\n") if re.search(_NOTICE_LINE, line))) for licence, text in whole]
    return spark.createDataFrame(sorted({*whole, *(p for p in picked if p[1])}), "licence string, notice string")


def _declared(text: Column) -> Column:
    """The SPDX identifier or expression that a text declares, or null.

    GNU licences are named without `-only` and `-or-later`, and known identifiers in their usual case.
    """
    found = F.regexp_replace(F.regexp_extract(text, _SPDX, 1), r"(GPL-\d+\.\d+)(-only|-or-later|\+)", "$1")
    usual = F.create_map(*[F.lit(x) for licence in [*licence_texts(), *TITLES] for x in (licence.lower(), licence)])
    return F.when(text.contains(_SPDX_TAG) & (found != ""), F.coalesce(F.try_element_at(usual, F.lower(found)), found))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def matched_notices(texts: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """same, licence and score of the closest template for every text (columns same, notice and files).

    `same` identifies a text and `files` tells how many files have it. A text below `least` matches
    nothing; of equally close licences the first by name is taken.
    """
    def weight(n: str) -> Column:
        return (F.log(n) + 1) * rare

    # All words of a text stay in one task, where they are counted and compared without being shuffled again.
    words = texts.repartition("same").select("same", "files", F.explode(_words(F.col("notice"))).alias("word")).groupBy(
        "same", "files", "word").agg(F.count("*").alias("n"))
    own = templates.select("licence", F.md5("notice").alias("template"), F.explode(_words(F.col("notice"))).alias("word")).groupBy(
        "licence", "template", "word").agg(F.count("*").alias("n"))
    total = texts.agg(F.sum("files")).first()[0] or 0
    common = words.groupBy("word").agg(F.sum("files").alias("in_files"))
    rare = F.log((F.lit(total) + 1) / (F.coalesce("in_files", F.lit(0)) + 1)) + 1
    template = own.join(common, "word", "left").select("licence", "template", "word", rare.alias("rare"), weight("n").alias("t"))
    template = template.withColumn("t", F.col("t") / F.sqrt(F.sum(F.col("t") ** 2).over(Window.partitionBy("licence", "template"))))
    length = words.join(common, "word").groupBy("same").agg(F.sqrt(F.sum(weight("n") ** 2)).alias("length"))
    close = (words.join(F.broadcast(template), "word").groupBy("same", "licence", "template")
             .agg(F.sum((F.log("n") + 1) * F.col("rare") * F.col("t")).alias("dot"))
             .join(length, "same").withColumn("score", F.round(F.col("dot") / F.col("length"), 9)).where(F.col("score") >= least))
    return close.groupBy("same").agg(F.min(F.struct((-F.col("score")).alias("s"), "licence")).alias("m")).select(
        "same", "m.licence", (-F.col("m.s")).alias("score"))


def file_licences(files: DataFrame, templates: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """doc_id, path, licence, score, found_in and licence_path of every file.

    `files` has doc_id, path and text. found_in is `notice`, `licence file`, `folder` (inherited;
    licence_path tells from where) or null if there is no licence. Null text has no notice, a null
    path inherits nothing, and of several licence files in one folder the closest match counts.
    """
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = F.array_join(F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(_NOTICE_LINE)), "\n")
    speaks = functools.reduce(lambda a, b: a | b, [F.col("text").contains(part) for part in _NOTICE_PARTS])
    titled = F.when(is_licence & speaks, F.coalesce(*[F.when(F.col("text").rlike(title), licence) for licence, title in TITLES.items()]))
    # The text itself is read once; of most files only the names go on.
    slim = materialize(files.select(
        F.col("doc_id").cast("long"), "path", is_licence.alias("is_licence"), F.coalesce(_declared(F.col("text")), titled).alias("declared"),
        F.when(speaks, F.when(lines != "", lines)).alias("notice"), F.when(is_licence, F.col("text")).alias("whole"))
        .withColumns({c: F.when(F.col("declared").isNull(), F.col(c)) for c in ("notice", "whole")})
        # Files without a notice get keys of their own, so that they do not meet in one task.
        .withColumns({f"same_{c}": F.coalesce(F.md5(c), F.xxhash64("doc_id", "path").cast("string")) for c in ("notice", "whole")}))
    # Files with the same notice are compared once.
    compared = slim.select(F.inline(F.array(*[F.struct(F.col(f"same_{c}").alias("same"), F.col(c).alias("notice")) for c in ("notice", "whole")])))
    notices = materialize(compared.where("notice is not null").groupBy("same", "notice").agg(F.count("*").alias("files")))
    matched = materialize(matched_notices(notices, templates or notice_templates(files.sparkSession), least))
    for c in ("notice", "whole"):
        slim = slim.drop(c).join(matched.select(F.col("same").alias(f"same_{c}"), F.struct("score", "licence").alias(c)), f"same_{c}", "left")
    # A notice says less than the whole text that it stands in.
    slim = slim.withColumn("closest", F.coalesce("whole", "notice")).select("*", "closest.score", "closest.licence")
    known = (slim.withColumn("folder", _folder(F.col("path")))
             .withColumn("score", F.when(F.col("declared").isNotNull(), 1.0).otherwise(F.col("score")))
             .withColumn("licence", F.coalesce("declared", "licence")))

    # Every folder with files looks upwards once, so no folder's licence meets all files below it.
    licensed = known.where("is_licence and licence is not null").groupBy("folder").agg(
        F.min(F.struct((-F.col("score")).alias("s"), "licence", "path")).alias("l")).select(F.col("folder").alias("above"), "l")
    steps = F.split("folder", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (known.where("folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(F.concat(up, F.array("folder")))).alias("above"))
               .join(licensed, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "l")).alias("near"))
               .select("folder", F.col("near.l.licence").alias("_licence"), F.col("near.l.path").alias("_path"), (-F.col("near.l.s")).alias("_score")))
    own = F.col("licence").isNotNull()
    return known.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("licence", "_licence").alias("licence"), F.coalesce("score", "_score").alias("score"),
        F.when(own & F.col("is_licence"), "licence file").when(own, "notice").when(F.col("_licence").isNotNull(), "folder").alias("found_in"),
        F.when(own, F.col("path")).otherwise(F.col("_path")).alias("licence_path"))
