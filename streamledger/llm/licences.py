"""Licence notices in documents, found by the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words, and line breaks count as blanks, so
a notice may be wrapped or share its lines with other words.  Dice = 2 * shared bigrams /
(bigrams of the passage + bigrams of the template).  A Dice of t needs t / (2 - t) of the
template's bigrams, which few texts have.  In these, passages of about the template's length
are compared that begin and end with a bigram of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm.common import whole_text

# Common notices by SPDX identifier, as authors write them above or below a text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work has been dedicated to the public domain under CC0 1.0."),
]


def bigrams(text: Column) -> Column:
    """The distinct word pairs of a text as hashes; empty below two words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # A one-element transform names the words, so that they are split once.
    return F.array_distinct(F.flatten(F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))))


def _placed(text: Column) -> Column:
    """The word pairs of a text in order, each with its place and the lines of its two words."""
    words = F.flatten(F.transform(F.split(text, r"\r?\n"), lambda line, i: F.transform(
        F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.struct(w.alias("word"), i.alias("line")))))
    pairs = F.flatten(F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.struct(F.xxhash64(a["word"], b["word"]).alias("pair"), a["line"].alias("top"),
                              b["line"].alias("bottom")))))
    return F.transform(pairs, lambda x, i: F.struct(i.alias("at"), x["pair"].alias("pair"), x["top"].alias("top"),
                                                    x["bottom"].alias("bottom")))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """One row per licence notice: doc_id, line_no (its first line, from 1), licence, dice, passage.

    The passage is the lines that hold the notice.  Of notices that overlap the best one
    counts, ties the first by name.  Repeated rows are merged.
    """
    spark: SparkSession = docs.sparkSession
    ratio = least / (2 - least)
    known = (spark.createDataFrame(TEMPLATES if templates is None else templates, "licence string, notice string")
             .withColumn("pairs", bigrams(F.col("notice"))).where("size(pairs) > 0")
             .withColumn("length", F.size(_placed(F.col("notice"))))).collect()
    every = F.lit(sorted({p for k in known for p in k.pairs}) or [0])
    fewest = min((len(k.pairs) for k in known), default=1) * ratio
    likely = (docs.select("doc_id", whole_text().alias("text"))
              .withColumn("shared", F.array_intersect(bigrams(F.col("text")), every))
              .where(F.size("shared") >= fewest))
    catalogue = spark.createDataFrame([(k.licence, k.pairs, k.length) for k in known],
                                      "licence string, pairs array<bigint>, length int")
    near = (likely.crossJoin(F.broadcast(catalogue))
            .where(F.size(F.array_intersect("shared", "pairs")) >= F.size("pairs") * ratio)
            .groupBy("doc_id", "text").agg(F.collect_set(F.struct("licence", "pairs", "length")).alias("known"))
            .withColumn("placed", _placed(F.col("text"))))

    def passage(template: Column, text: Column, start: Column, i: Column, stretch: float) -> Column:
        # No more hits than places fit into the stretch, so only those that follow are looked at.
        most = F.ceil(template["length"] * stretch).cast("int")
        ends = F.filter(F.slice(text["hits"], i + 1, most), lambda h: h["at"] < start["at"] + template["length"] * stretch)
        last = F.element_at(ends, -1)
        own = F.array_distinct(F.slice(text["pairs"], start["at"] + 1, last["at"] - start["at"] + 1))
        shared = F.size(F.array_distinct(F.transform(ends, lambda h: h["pair"])))
        return F.struct((-2 * shared / (F.size(own) + F.size(template["pairs"]))).alias("rank"),
                        template["licence"].alias("licence"), start["at"].alias("start"), last["at"].alias("end"),
                        start["top"].alias("top"), last["bottom"].alias("bottom"))

    def passages(template: Column) -> Column:
        hits = F.filter("placed", lambda x: F.array_contains(template["pairs"], x["pair"]))
        # Named once, or every passage would go through the whole text for them.
        text = F.array(F.struct(hits.alias("hits"), F.col("placed.pair").alias("pairs")))
        return F.flatten(F.transform(text, lambda t: F.flatten(F.transform(t["hits"], lambda start, i: F.array(
            *[passage(template, t, start, i, stretch) for stretch in (1.0, (1 + 1 / ratio) / 2, 1 / ratio)])))))

    def quoted(found: Column) -> Column:
        """The passages with the lines that hold them; the text is cut into lines once."""
        return F.flatten(F.transform(F.array(F.split("text", r"\r?\n")), lambda lines: F.transform(
            found, lambda x: x.withField("passage", F.array_join(
                F.slice(lines, x["top"] + 1, x["bottom"] - x["top"] + 1), "\n")))))

    found = near.select("doc_id", F.md5(F.col("text").cast("binary")).alias("own"), F.explode(quoted(F.filter(
        F.flatten(F.transform("known", passages)), lambda x: x["rank"] <= -least))).alias("x"))
    # Passages that overlap, be it through others, form a cluster.  Each is settled on its own.
    before = Window.partitionBy("doc_id", "own").orderBy("x.start", "x.end")
    begins = F.coalesce(F.col("x.start") > F.col("reach"), F.lit(True))
    clusters = (found.withColumn("reach", F.max("x.end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("cluster", F.count_if(begins).over(before.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc_id", "own", "cluster").agg(F.array_sort(F.collect_list("x")).alias("found")))
    kind = clusters.schema["found"].dataType.simpleString()
    best = F.aggregate("found", F.array().cast(kind), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["start"] <= x["end"]) & (k["end"] >= x["start"])), kept)
        .otherwise(F.concat(kept, F.array(x))))
    return clusters.select("doc_id", F.explode(best).alias("x")).select(
        "doc_id", (F.col("x.top") + 1).alias("line_no"), "x.licence", (-F.col("x.rank")).alias("dice"), "x.passage")
