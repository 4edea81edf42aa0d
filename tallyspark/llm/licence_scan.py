"""Find licence texts and notices by word-bigram similarity to templates."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.session import broadcast_if_few

GNU = ("This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} "
       "as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.")
#: Notices as licensors publish them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                   "file except in compliance with the License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0", GNU.format(":", "Affero General Public License", ",", 3)),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", GNU.format(";", "General Public License", ";", 2)),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", GNU.format(":", "General Public License", ",", 3)),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("LGPL-2.1", GNU.format(";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", GNU.format(":", "Lesser General Public License", ",", 3)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Licensed under the MIT License."),
)
#: The notices, a tag for each licence, and the full texts in the folder ``licences``.
TEMPLATES = NOTICES + tuple(
    (name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})) + tuple(
    (file.stem, file.read_text(encoding="utf-8")) for file in sorted((Path(__file__).parent / "licences").glob("*.txt")))


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def with_pairs(df: DataFrame, text: str) -> DataFrame:
    """Add ``pairs``, the hash of each word of the text with the next one."""
    n = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, n), F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b))
    return df.withColumn("words", words(F.col(text))).withColumn("pairs", pairs).drop("words")


def scan_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text",
                  min_similarity: float = 0.8) -> DataFrame:
    """One row per passage that matches a licence: (id, line, licence, similarity, notice).

    Each template is compared with all windows of as many words, wherever lines break, by
    the Dice coefficient of their sets of word pairs.  Of windows that overlap, the one
    that shares most pairs with its template stays, then the most similar, then the first
    licence by name.  ``line`` is where the window begins, and ``notice`` the lines that
    it touches.  Null and empty texts and texts of one word match nothing; repeated rows
    count as one.  ``templates`` is a list in the program, and so small enough to
    broadcast.
    """
    spark = docs.sparkSession
    s = min_similarity
    rows = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(templates)],
                                 "template int, licence string, wording string")
    known = (with_pairs(rows, "wording").withColumn("length", F.size("pairs"))
             .select("template", "licence", "length", F.array_distinct("pairs").alias("wanted")).filter("length > 0")
             # A similar window shares at least so many pairs.
             .withColumn("least", F.ceil(F.size("wanted") * s / (2 - s) - 1e-9).cast("int")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))

    # Most texts share too few pairs with any template.
    of_pair = known.select(F.explode("wanted").alias("pair"), "template", "least")
    likely = (with_pairs(texts, "text").select("id", "version", F.explode("pairs").alias("pair"))
              .join(F.broadcast(of_pair), "pair").groupBy("id", "version", "template", "least").count()
              .filter("count >= least").select("id", "version", "template"))
    likely = broadcast_if_few(likely)

    compared = with_pairs(texts.join(likely, ["id", "version"]).distinct(), "text").join(F.broadcast(known), "template")
    shared_at = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.array_contains("wanted", F.get("pairs", i)))
    # The best window can begin with a shared pair, and holds enough of them.
    begins = F.filter("shared_at", lambda i, k: F.get("shared_at", k + F.col("least") - 1) < i + F.col("length"))

    def window(begin):
        pairs = F.array_distinct(F.slice("pairs", begin + 1, F.col("length")))
        shared = F.size(F.array_intersect(pairs, "wanted"))
        return F.struct((-shared).alias("order"), (-2 * shared / (F.size(pairs) + F.size("wanted"))).alias("unlike"),
                        F.col("licence").alias("licence"), begin.alias("begin"), (begin + F.col("length")).alias("end"))

    found = (compared.withColumn("shared_at", shared_at)
             .select("id", "version", "text", F.explode(F.transform(begins, window)).alias("window"))
             .filter(F.col("window.unlike") <= -s))

    def add(kept, new):
        apart = F.forall(kept, lambda old: (new["end"] < old["begin"]) | (old["end"] < new["begin"]))
        return F.when(apart, F.concat(kept, F.array(new))).otherwise(kept)

    windows = F.sort_array(F.collect_list("window"))
    best = (found.groupBy("id", "version").agg(F.first("text").alias("text"), windows.alias("windows"))
            .withColumn("window", F.explode(F.aggregate("windows", F.slice("windows", 1, 0), add)))
            .withColumn("lines", F.split("text", "\n")))
    # Words up to the end of each line.
    sizes = F.transform("lines", lambda line: F.size(F.filter(words(line), lambda word: word != "")))
    ends = F.transform(sizes, lambda _, k: F.aggregate(F.slice(sizes, 1, k + 1), F.lit(0), lambda a, b: a + b))

    def line_of(word):
        return F.size(F.filter("ends", lambda end: end <= F.col(word)))

    return (best.withColumn("ends", ends).withColumn("line", line_of("window.begin"))
            .select(F.col("id").alias(id_col), "line", "window.licence", (-F.col("window.unlike")).alias("similarity"),
                    F.array_join(F.slice("lines", F.col("line") + 1, line_of("window.end") - F.col("line") + 1), "\n").alias("notice")))


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
