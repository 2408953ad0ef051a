"""Find licence notices in texts by an exact set-similarity join with known notices.

A notice is found where a block of text holds at least 75 % of its five-word shingles, so
changed names, numbers and line breaks do not hide it.  Everything runs as Spark SQL:

1. Texts are cut into words and shingles.  Only shingles of some notice are kept, by a join
   with the list of notices, which is a parameter and therefore small.
2. A block is a stretch of twice the longest notice's words; neighbouring blocks overlap by
   half, so every occurrence of a notice lies whole in one of them.
3. Shingles are ordered by their frequency over all blocks, the rarest first.  A block and a
   notice that share enough must share one of the first shingles of both (prefix filter), the
   block must be large enough (length filter), and behind the place of that shingle enough
   must be left in both (position filter).  What passes is counted exactly.

Short phrases that name a licence ("MIT License") are found as they stand.

Defined cases: null and empty texts have no words and no licence; rows may repeat and may lack
a key; very long texts give many blocks, never a large one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.columns import free_name
from pitlane.session import staged

WORDS = 5
PERCENT = 75
#: Characters between words: ASCII other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of common licences, as (label, text).
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy "
               "of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
            "copy of the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA"),
]


def words_of(text: Column) -> Column:
    """Words of a text as they stand; null texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{GAP}+"), "")


def with_shingles(texts: DataFrame, keys: list[str], text: str, size: int) -> DataFrame:
    """(keys, at, shingle) rows: the runs of ``size`` words of every text in lower case."""
    words = texts.select(*keys, words_of(F.col(text)).alias("words")).filter(F.size("words") >= size)
    # Positions are exploded, not shingles, so that each text is cut into words only once.
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    run = F.lower(F.concat_ws(" ", *[F.col("words")[F.col("at") + i] for i in range(size)]))
    return places.select(*keys, "at", run.alias("shingle"))


def _notice_sets(spark: SparkSession, notices: list[tuple[str, str]], size: int) -> DataFrame:
    """Distinct (notice, label, length, shingle) rows of the known notices; length in words."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)],
                                 "notice int, label string, text string").withColumn(
        "length", F.size(words_of(F.col("text"))))
    return with_shingles(rows, ["notice", "label", "length"], "text", size).drop("at").distinct()


def notice_matches(texts: DataFrame, keys: list[str], text: str,
                   notices: list[tuple[str, str]] = NOTICES, *, size: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """Blocks of text that hold a notice: ``keys``, first_word, words, label and containment."""
    known = staged(_notice_sets(texts.sparkSession, notices, size), "notices")
    step = known.agg(F.max("length")).first()[0]
    # The list of notices is a parameter: some hundred shingles, whatever the texts.
    wanted = F.broadcast(known.select("shingle").distinct())
    found = with_shingles(texts, keys, text, size).join(wanted, "shingle")
    block = F.floor(F.col("at") / step)
    found = staged(found.select(*keys, "shingle", F.explode(F.array(block, block - 1)).alias("block")
                                ).filter("block >= 0").distinct(), "notice-shingles")
    # The rarest shingle first; shingles that no text holds are the rarest.
    frequency = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("blocks"))
    token = F.struct(F.coalesce("blocks", F.lit(0)).alias("blocks"), "shingle")
    ordered = known.join(frequency, "shingle", "left").select("notice", "label", token.alias("token"))
    sets = ordered.groupBy("notice", "label").agg(F.sort_array(F.collect_list("token")).alias("known"))
    least = F.ceil(F.size("known") * percent / 100)
    prefixes = sets.select("notice", "label", "known", least.alias("least"),
                           F.posexplode("known").alias("place", "token")).filter(
        F.col("place") <= F.size("known") - F.col("least"))
    blocks = found.join(F.broadcast(ordered.select("token.shingle", "token").distinct()), "shingle"
                        ).groupBy(*keys, "block").agg(F.sort_array(F.collect_list("token")).alias("held"))
    left = F.least(F.size("known") - F.col("place"), F.size("held") - F.col("held_place"))
    candidates = blocks.select("*", F.posexplode("held").alias("held_place", "token")).join(
        F.broadcast(prefixes), "token").filter(
        (F.size("held") >= F.col("least")) & (left >= F.col("least")))
    both = F.size(F.array_intersect("held", "known"))
    return candidates.withColumn("both", both).filter("both >= least").select(
        *keys, (F.col("block") * step).alias("first_word"), F.lit(2 * step).alias("words"), "label",
        (F.col("both") / F.size("known")).alias("containment")).distinct()


def _phrase(phrase: str) -> str:
    """Pattern of a phrase's first word where the others follow; A to Z match in either case."""
    first, *others = phrase.split(" ")
    return f"(?i)(?<!{LETTER}){first}(?={''.join(f'{GAP}+{w}' for w in others)}(?!{LETTER}))"


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Struct of n (places of all phrases), first and last (their word numbers) and labels."""
    text = F.coalesce(text, F.lit(""))
    count = sum((F.regexp_count(text, F.lit(_phrase(p))) for p in phrases), F.lit(0))
    any_ = "|".join(_phrase(p) for p in phrases)
    before = [F.regexp_count(F.regexp_extract(text, f"(?s)^(.*{lazy})(?:{any_})", 1),
                             F.lit(f"{LETTER}+")).cast("long") for lazy in ("?", "")]
    labels = F.array_compact(F.array(*[F.when(text.rlike(_phrase(p)), F.lit(label))
                                       for p, label in phrases.items()]))
    # Most texts lack the last word of every phrase and need no pattern search.
    possible = F.lit(False)
    for p in phrases:
        possible = possible | F.lower(text).contains(p.split(" ")[-1])
    found = F.struct(count.cast("long").alias("n"), before[0].alias("first"), before[1].alias("last"),
                     labels.alias("labels"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"),
                    F.lit(None).cast("long").alias("last"), F.array().cast("array<string>").alias("labels"))
    return F.when(possible & (count > 0), found).otherwise(none)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``license``: words, phrase places, labels and score.

    The score is 1 for a phrase, and else the largest share of a notice that one block holds.
    If ``docs`` has a column ``license``, the new one is named ``license_``.
    """
    row, check, phrases, n_words, labels, share = (free_name(docs, c) for c in (
        "row", "row_check", "phrases", "n_words", "labels", "share"))
    # Two hashes stand for the row, so that null and repeated keys need no numbering.
    named = docs.withColumns({row: F.xxhash64(key, text), check: F.xxhash64(text, key)})
    matches = notice_matches(named, [row, check], text).groupBy(row, check).agg(
        F.collect_set("label").alias(labels), F.max("containment").alias(share))
    counted = named.withColumns({phrases: phrase_places(F.col(text)),
                                 n_words: F.size(words_of(F.col(text))).cast("long")})
    found = F.col(phrases)
    scanned = F.struct(
        F.col(n_words).alias("n_words"), found["n"].alias("n"), found["first"].alias("first"),
        found["last"].alias("last"), F.array_sort(F.array_distinct(found["labels"])).alias("phrase_labels"),
        F.array_sort(F.array_union(found["labels"], F.coalesce(
            labels, F.array().cast("array<string>")))).alias("labels"),
        F.when(found["n"] > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"))
    return counted.join(matches, [row, check], "left").select(
        *docs.columns, scanned.alias(free_name(docs, "license")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id", "license.n_words", F.col("license.n").alias("n_base"),
        F.col("license.first").alias("first_word"), F.col("license.last").alias("last_word"),
        F.array_join("license.phrase_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"), "license.score")
