"""Scanning documents for license notices by diagonal voting.

Every run of three words of every document is joined to the positions where the
notices below have it.  A copied notice shows as many hits on one diagonal
(document position less notice position); missing or added words move the rest
to a neighbouring diagonal.  Neighbours are merged, and a span counts when the
hits cover enough of the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsmith.llm.columns import in_pieces, with_value, word_hashes, words

#: Plain phrases that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Customary notices by label.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

RUN_WORDS = 3
#: Diagonals at most this far apart belong to one span.
MAX_SHIFT = 3
#: Part of a notice's runs that a span must cover.
MIN_COVER = 0.6


def _run(hashes: str, at: str) -> Column:
    return F.xxhash64(*(F.get(hashes, F.col(at) + i) for i in range(RUN_WORDS)))


def notice_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of documents that repeat a license notice.

    Returns the id column, ``text_key`` (a hash of the text, which tells rows
    with the same id apart), ``label``, ``first_word`` and ``last_word`` (words
    from 0), and ``score`` (the part of the notice's runs found).  Null and
    empty texts have no spans; other columns are ignored.
    """
    spark = docs.sparkSession
    listed = [(i, label, text) for i, (label, text) in enumerate((k, t) for k, texts in NOTICES.items() for t in texts)]
    notices = spark.createDataFrame(listed, "notice int, label string, text string").select(
        "notice", "label", word_hashes(F.col("text")).alias("own")
    )
    runs = F.size("own") - RUN_WORDS + 1
    places = notices.withColumn("own_at", F.explode(F.sequence(F.lit(0), runs - 1))).select(
        _run("own", "own_at").alias("run"), "notice", "label", "own_at", runs.alias("runs")
    )
    cut = in_pieces(word_hashes(F.col(text_col)), 0, RUN_WORDS - 1)
    pieces = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.explode(cut).alias("piece"))
    placed = pieces.select("id", "text_key", "piece.*").where(F.size("words") >= RUN_WORDS)
    placed = placed.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - RUN_WORDS)))
    votes = (
        placed.select("id", "text_key", (F.col("start") + F.col("place")).alias("at"), _run("words", "place").alias("run"))
        .join(F.broadcast(places), "run")  # the notices above: a few hundred rows
        .groupBy("id", "text_key", "notice", "label", "runs", (F.col("at") - F.col("own_at")).alias("diagonal"))
        .agg(F.collect_set("own_at").alias("found"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    in_order = Window.partitionBy("id", "text_key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT, F.lit(False))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    score = F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("runs")
    return (
        merged.groupBy("id", "text_key", "notice", "label", "runs", "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + RUN_WORDS - 1).alias("last_word"), score.alias("score"))
        .where(F.col("score") >= MIN_COVER)
        .select(F.col("id").alias(id_col), "text_key", "label", "first_word", "last_word", "score")
    )


def _phrase_places(tokens: Column) -> Column:
    """(start, label) of every plain phrase, in the words of one text."""

    def at(i: Column) -> Column:
        named = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            same = F.lit(True)
            for k, word in enumerate(phrase.split()):
                same &= F.coalesce(F.get(tokens, i + k) == word, F.lit(False))
            named = F.when(same, label).otherwise(named)
        return F.struct(i.cast("long").alias("at"), named.alias("label"))

    all_places = F.transform(tokens, lambda _, i: at(i))
    return F.filter(all_places, lambda p: p["label"].isNotNull())


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every document: plain phrases, and notices found by diagonal voting.

    Returns one row per input row: the id column, ``n_words``, ``n_base`` (places
    of the phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, words from 0; null without any), ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined; the second with the notices') and ``score``
    (the best covered notice's share, 1 where a phrase stands, else 0).  A null
    text is empty.  Other columns are ignored.
    """
    text = F.col(text_col)
    maybe = F.contains(F.lower(text), F.lit("license"))
    counted = with_value(
        words(text), lambda own: F.struct(F.size(own).cast("long").alias("n_words"), F.when(maybe, _phrase_places(own)).alias("places"))
    )
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), counted.alias("counted")).select("id", "key", "counted.*")
    spans = notice_spans(docs, id_col, text_col).groupBy(F.col(id_col).alias("span_id"), F.col("text_key").alias("span_key"))
    found = spans.agg(F.collect_set("label").alias("more"), F.max("score").alias("cover"))
    none = F.array().cast("array<string>")
    starts, base = F.transform("places", lambda p: p["at"]), F.coalesce(F.transform("places", lambda p: p["label"]), none)
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("key") == F.col("span_key")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.coalesce("more", none)))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
