"""Licence scan of a file tree: notices are matched to templates, and files without one inherit their folder's licence.

Whole texts, header comments, paragraphs and lines that speak of licensing are compared with full licence texts, standard
headers and short notices by the cosine of their TF-IDF vectors. Rare words such as a licence's name weigh most, as they
should. SPDX identifiers are taken as they stand. A file without a notice of its own takes the licence found in the licence
files of the nearest folder above it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column
from loanbook.storage import stored

_GNU_HEADER = (
    "This {what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
    "License as published by the Free Software Foundation{version} This {what} is distributed in the hope that it will be "
    "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} Public "
    "License along with this {what}. If not, see <https://www.gnu.org/licenses/>."
)


def _gnu_headers() -> list[tuple[str, str]]:
    found = []
    for name, kind, what, number in (
        ("GPL-2.0", "General", "program", "2"), ("GPL-3.0", "General", "program", "3"),
        ("LGPL-2.1", "Lesser General", "library", "2.1"), ("LGPL-3.0", "Lesser General", "library", "3"),
        ("AGPL-3.0", "Affero General", "program", "3"),
    ):
        for ending, version in (
            ("only", f", version {number} of the License."),
            ("or-later", f", either version {number} of the License, or (at your option) any later version."),
        ):
            found.append((f"{name}-{ending}", _GNU_HEADER.format(what=what, colon=":", kind=kind, version=version)))
    return found


#: Usual notices and standard headers by SPDX identifier; full texts are in the folder ``license_texts``.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *_gnu_headers(),
]
_FULL_TEXTS = Path(__file__).with_name("license_texts")

#: A part of a text is looked at when it has one of these.
_NOTICE = r"(?i)licen[sc]e|spdx|permission is hereby|redistribution and use|public domain|all rights reserved"
_LICENCE_FILE = r"(?i)^(un)?licen[sc]e([.-].*)?$|^copying([.-].*)?$"


_IDENTIFIER = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
#: Names and years of the owners belong to no licence.
_OWNER = r"(?im)^\W*(?:copyright\b|\(c\)|©).*$"
_HEADER_COMMENT = r"(?s)^\s*(/\*.*?\*/|<!--.*?-->)"


def _parts(text: Column) -> Column:
    """The whole text, its header comment, its paragraphs and its lines, as far as they speak of licensing."""
    whole = F.array(text, F.regexp_extract(text, _HEADER_COMMENT, 1))
    parts = F.concat(whole, F.split(text, r"\n[ \t\r]*\n"), F.split(text, "\n"))
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part.rlike(_NOTICE)), lambda part: F.trim(part)))


def _term_counts(df: DataFrame, *key: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.regexp_replace("line", _OWNER, "")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return df.select(*key, F.explode(words).alias("term")).groupBy(*key, "term").agg(F.count("*").cast("double").alias("tf"))


def default_templates(spark: SparkSession) -> DataFrame:
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(_FULL_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(TEMPLATES + texts, "license string, line string")


def match_notices(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Per ``notice`` (a key of the text ``line``), the ``license`` of the most similar template and their ``similarity``.

    Inverse document frequencies come from the templates, so a notice is judged alike in every corpus; words that no
    template has weigh most. Of equally similar licences the first by name wins.
    """
    templates = templates.select("license", "line").distinct().withColumn("template", F.xxhash64("license", "line"))
    total = F.lit(templates.count() + 1.0)
    terms = stored(_term_counts(templates, "template", "license"), "template-terms")
    idf = terms.groupBy("term").agg((F.log(total / F.count("*")) + 1).alias("idf"))
    weighted = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    share = F.struct("template", "license", (F.col("weight") / F.col("norm")).alias("share"))
    # a row per term and of known size, so Spark need not deal the notices out by their words
    vocabulary = stored(
        weighted.join(norms, "template").groupBy("term", "idf").agg(F.collect_list(share).alias("shares")), "vocabulary"
    )
    found = stored(
        _term_counts(notices, "notice").join(vocabulary, "term", "left")
        .select("notice", (F.col("tf") * F.coalesce("idf", F.log(total) + 1)).alias("weight"), "shares"),
        "notice-terms",
    )
    lengths = found.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        found.select("notice", "weight", F.inline("shares")).groupBy("notice", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    )
    scored = products.join(lengths, "notice").withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6))
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "license"))
    return scored.groupBy("notice").agg(best.alias("best")).select(
        "notice", F.col("best.license").alias("license"), (-F.col("best.far")).alias("similarity")
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    least_similarity: float = 0.6,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Per row: the id, path, ``license``, ``origin`` (``own``, ``inherited`` or null), ``similarity`` and
    ``license_folder`` (where an inherited licence was found).

    A notice counts from ``least_similarity`` on. Of several in one file, or in the licence files of one folder, the
    most similar decides, then the first by name. Null paths inherit nothing; null and empty texts have no notice.
    """
    text, path = column(text_column).cast("string"), column(path_column)
    notices = F.when(text.rlike(_NOTICE), _parts(text))  # most texts have none, and are not split
    folder = F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).when(path.isNotNull(), F.lit(""))
    rows = stored(
        files.select(
            column(id_column).alias("id"), path.alias("path"), folder.alias("folder"),
            F.regexp_extract(path, "[^/]*$", 0).rlike(_LICENCE_FILE).alias("is_licence_file"),
            F.regexp_extract(text, _IDENTIFIER, 1).alias("declared"), notices.alias("notices"),
        ),
        "notices",
    )
    file = ["id", "path", "folder", "is_licence_file"]
    parts = rows.select(*file, F.explode("notices").alias("line")).withColumn("notice", F.xxhash64("line"))
    matched = match_notices(
        stored(parts.groupBy("notice").agg(F.min("line").alias("line")), "parts"), templates or default_templates(files.sparkSession)
    ).where(F.col("similarity") >= least_similarity)
    far = (-F.col("similarity")).alias("far")
    declared = rows.where("declared <> ''").select(*file, F.lit(-1.0).alias("far"), F.col("declared").alias("license"))
    known = parts.drop("line").join(matched, "notice").select(*file, far, "license").union(declared)
    found = stored(known.groupBy(*file).agg(F.min(F.struct("far", "license")).alias("best")), "licences")

    folders = (
        found.where("is_licence_file").groupBy("folder").agg(F.min("best").alias("best"))
        .select(F.col("folder").alias("above"), F.col("best.license").alias("given"))
    )
    # a/b/c looks in a/b/c, a/b, a and the top folder
    parts = F.split("folder", "/")
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(parts))
    above = F.transform(F.sequence(F.lit(0), depth), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    nearest = F.max(F.struct(F.length("above").alias("deep"), "above", "given")).alias("nearest")
    inherited = (
        rows.select("folder").where("folder is not null").distinct()
        .select("folder", F.explode(above).alias("above"))
        .join(folders, "above").groupBy("folder").agg(nearest)
    )
    own = found.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "best")
    same = F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path"))
    joined = rows.join(own, same, "left").join(inherited, "folder", "left")
    return joined.select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("best.license", "nearest.given").alias("license"),
        F.when(F.col("best").isNotNull(), "own").when(F.col("nearest").isNotNull(), "inherited").alias("origin"),
        (-F.col("best.far")).alias("similarity"),
        F.when(F.col("best").isNull(), F.col("nearest.above")).alias("license_folder"),
    )
