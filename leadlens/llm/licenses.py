"""License notices in documents, found by votes of shared word pairs.

Every pair of neighbouring words of every document is joined with the pairs
of the known notices.  A shared pair votes for the diagonal ``place in the
document - place in the notice``: words copied in order fall on one diagonal.
Diagonals close to each other vote together, so a notice with a few words
added or left out still counts as one.  A span is verified by the places of
the notice that it holds, each counted once: it needs most of them, and it is
no longer than the notice and the added words.  The pairs are compared as
words, not only as hashes, so a span is made of words that truly stand there.

Short phrases count only whole, word for word.

Null and empty texts have no words and no labels.  Repeated rows are judged
one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.rows import keyed

#: Phrases that count wherever they stand whole: phrase, label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Wording of public license notices, of 64 words at most: label, text.
NOTICES = (
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Words so common that a pair of two of them is no sign of a notice.
COMMON = ("a", "and", "any", "are", "as", "by", "can", "following", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "under", "with", "you")

#: Diagonals at most so far apart vote together.
NEIGHBOURS = 3
#: Least share of a notice's counted word pairs that a span must hold.
COVERAGE = 0.8

#: Anything but digits, letters and characters beyond ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_in_lower_case(text: Column) -> Column:
    """Words with A-Z in lower case.

    Two letters beyond ASCII would turn into ASCII letters in lower case and
    make words that do not stand there; they are put aside first.
    """
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(kept), BETWEEN_WORDS), "")


def template_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of each template: its hash, words, place, and what the template needs."""
    rows = [(i, label, text, True) for i, (text, label) in enumerate(phrases)]
    rows += [(len(rows) + i, label, text, False) for i, (label, text) in enumerate(notices)]
    words = spark.createDataFrame(rows, "template int, label string, text string, whole boolean").withColumn("words", words_in_lower_case(F.col("text")))
    pairs = words.select("template", "label", "whole", "words", F.posexplode("words").alias("place", "first")).withColumn("second", F.get("words", F.col("place") + 1))
    telling = ~(F.col("first").isin(*COMMON) & F.col("second").isin(*COMMON))
    pairs = pairs.where(F.col("second").isNotNull() & (F.col("whole") | telling)).drop("words")
    return pairs.withColumns({"pairs": F.count(F.lit(1)).over(Window.partitionBy("template")), "hash": F.xxhash64("first", "second")})


def find_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """License notices of every document.

    Returns one row per document: ``doc_id``, ``n_words``, ``places`` (an
    array of label, whole (a phrase), first and last word, and coverage, in
    order), empty where nothing was found.
    """
    templates = template_pairs(docs.sparkSession, phrases, notices).select(
        "hash", "template", "label", "whole", "place", "pairs", F.col("first").alias("t_first"), F.col("second").alias("t_second")
    )
    words = keyed(docs, doc_id=doc_id, words=words_in_lower_case(F.col(text)))
    pairs = words.select("row_id", "doc_id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "first"))
    pairs = pairs.withColumn("second", F.get("words", F.col("at") + 1)).drop("words")
    # The templates are a fixed list, far below any broadcast limit.  Pairs that
    # match nothing stay as one counted group per document, so the corpus is
    # read once and only sums are shuffled.
    same = (F.xxhash64("first", "second") == F.col("hash")) & (F.col("first") == F.col("t_first")) & (F.col("second") == F.col("t_second"))
    votes = (
        pairs.join(F.broadcast(templates), same, "left")
        .groupBy("row_id", "doc_id", "n_words", "template", "label", "whole", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.expr("bit_or(shiftleft(1L, place))").alias("held"), F.min("at").alias("from"), (F.max("at") + 1).alias("to"))
    )

    # A diagonal is joined by the next few; what they hold together is the span that starts on it.
    next_few = Window.partitionBy("row_id", "template").orderBy("diagonal").rangeBetween(0, NEIGHBOURS)
    held = F.bit_count(F.bit_or("held").over(next_few)) / F.col("pairs")
    covered = F.when(F.col("whole"), F.when(F.col("votes") == F.col("pairs"), 1.0)).otherwise(F.when(held >= COVERAGE, held))
    first, last = (F.when(F.col("whole"), F.col(c)).otherwise(f(c).over(next_few)) for c, f in (("from", F.min), ("to", F.max)))
    spans = votes.select("row_id", "doc_id", "n_words", "template", "label", "whole", "diagonal", covered.alias("coverage"), first.alias("first_word"), last.alias("last_word"))

    # One notice can be found from several neighbouring diagonals: the fullest of these spans counts.
    order = Window.partitionBy("row_id", "template").orderBy("diagonal")
    found = F.when(F.col("coverage").isNotNull(), F.col("diagonal"))
    before = F.last(found, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.isNotNull() & (F.col("whole") | F.coalesce(F.col("diagonal") - before > NEIGHBOURS, F.lit(True)))
    spans = spans.withColumn("new", apart.cast("int")).withColumn("notice", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("first_word", "last_word", "label", "whole", "coverage")
    fullest = F.struct("coverage", (-F.col("last_word")).alias("to"), "first_word", place.alias("place"))
    notices_found = spans.groupBy("row_id", "doc_id", "n_words", "template", "notice").agg(F.max(F.when(F.col("coverage").isNotNull(), fullest)).alias("best"))
    return notices_found.groupBy("row_id", "doc_id", "n_words").agg(F.sort_array(F.collect_list("best.place")).alias("places")).select("doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), "places")
