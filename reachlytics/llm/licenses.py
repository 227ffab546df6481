"""License notices in documents, found by diagonal voting over word k-grams.

Every k-gram of a document is joined to its positions in the notice templates.  A hit votes for the
diagonal "document position minus template position".  All votes of a template on one diagonal mean
that it stands there word for word.  A word left out or put in shifts the rest of a notice, so each
diagonal is also counted together with those shortly after it.  Where enough grams are found, the
words in that place decide: few may be missing, and none that names the license.

The join is a broadcast of the templates, which are a fixed list; only hits with the words around
them and one marker row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlytics.llm.words import word_array

K = 2
#: One word in so many may be changed or missing.
CHANGED = 4


@dataclass(frozen=True)
class Template:
    """A notice in lower-case words with single spaces, at least ``K`` words, and its label.

    ``names`` are those of its words that tell the license from others and so may not change.
    """

    label: str
    text: str
    names: str = ""


#: Phrases that mark a text as licensed or reserved.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
#: Longer notices, also found with small changes.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "sa"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "3"),
    Template("mit", "released under the mit license", "mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
)
#: Names and tags of licenses, too short to be found with changes.
NAMES = (
    *(Template("cc-by", f"commons attribution {version}") for version in "234"),
    *(Template("cc-by-nc", f"attribution noncommercial {version}") for version in "234"),
    *(Template("cc-by-sa", f"attribution sharealike {version}") for version in "234"),
    Template("apache-2.0", "license identifier apache"),
    Template("bsd", "license identifier bsd"),
    Template("gpl", "license identifier gpl"),
    Template("isc", "license identifier isc"),
    Template("mit", "license identifier mit"),
    Template("mpl-2.0", "license identifier mpl"),
)


def _grams(words: Column) -> Column:
    grams = words
    for k in range(1, K):
        grams = F.zip_with(grams, F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return grams


def _inserted(n_words):
    """Words that may be put into a notice of so many words."""
    return n_words / 2 + 1


def find_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: Sequence[Template] = PHRASES + NOTICES + NAMES
) -> DataFrame:
    """One row per document: id, ``n_words`` and ``spans`` of (template, label, first, end, share).

    ``template`` is the place in ``templates``; words count from 0 and ``end`` is exclusive.  A span
    with ``share`` 1 is the template word for word; every such place is listed, also overlapping
    ones.  Changed notices have the share of the template's words that they hold, below 1.  Null
    texts have no words; repeated ids keep a row each.
    """
    rows = [
        (number, t.label, len(words) - K + 1, at, " ".join(words[at : at + K]))
        for number, t in enumerate(templates)
        for words in [t.text.split()]
        for at in range(len(words) - K + 1)
    ]
    marker = (None, None, None, None, "")  # keeps one row of every document
    places = docs.sparkSession.createDataFrame([*rows, marker], "template int, label string, size int, at int, gram string")
    longest = max(len(t.text.split()) for t in templates)
    widest = int(_inserted(longest))

    split = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), word_array(F.col(text)).alias("words")
    ).withColumn("grams", _grams(F.col("words")))
    known = sorted({gram for *_, gram in rows})
    found = F.array_compact(F.transform("grams", lambda gram, pos: F.when(gram.isin(known), pos)))

    def hit(pos: Column) -> Column:
        start = F.greatest(pos - longest, F.lit(0))
        around = F.slice("words", start + 1, F.lit(3 * longest + widest))
        return F.struct(pos.alias("pos"), F.get("grams", pos).alias("gram"), start.alias("start"), around.alias("around"))

    no_hit = F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit("").alias("gram"), F.lit(None).cast("int").alias("start"),
        F.lit(None).cast("array<string>").alias("around"),
    )
    grams = split.select(
        "row", "id", F.size("words").cast("bigint").alias("n_words"), F.inline(F.array_append(F.transform(found, hit), no_hit))
    )
    document = ["row", "id", "n_words"]
    length = F.col("size") + K - 1
    inserted = F.floor(_inserted(length)).cast("int")
    # The words from where the template would start on this diagonal.
    place = F.slice("around", F.greatest(F.col("pos") - F.col("at"), F.lit(0)) - F.col("start") + 1, length + inserted)
    diagonals = grams.join(F.broadcast(places), "gram").withColumn("place", place).groupBy(
        *document, "template", "label", "size", (F.col("pos") - F.col("at")).alias("diagonal")
    ).agg(
        F.collect_set("at").alias("seen"), F.min("pos").alias("first"), (F.max("pos") + K).alias("end"), F.first("place").alias("place")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    ahead = F.collect_list(F.struct("diagonal", "seen", "first", "end")).over(along.rangeBetween(0, widest))

    def words_of(texts: list[str]) -> Column:
        return F.get(F.array(*(F.split(F.lit(t), " ") for t in texts)), F.col("template"))

    def absent(words: Column) -> Column:
        return F.size(F.array_except(words, F.array_append(F.col("place"), F.lit(""))))

    together = diagonals.withColumn("ahead", ahead).withColumn(
        "ahead", F.filter("ahead", lambda d: d["diagonal"] - F.col("diagonal") <= inserted)
    ).withColumns({
        "votes": F.size(F.array_distinct(F.flatten(F.col("ahead.seen")))),
        "place": F.slice("place", 1, F.array_max("ahead.diagonal") - F.greatest("diagonal", F.lit(0)) + length),
    }).withColumn("missing", absent(words_of([t.text for t in templates])))
    changes = F.floor(length / CHANGED)
    whole = F.size("seen") == F.col("size")
    similar = (
        (F.col("votes") >= F.col("size") - K * changes) & (F.col("missing") <= changes)
        & (absent(words_of([t.names for t in templates])) == 0)
    )
    fitting = together.where(F.col("template").isNull() | whole | similar)
    fresh = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > inserted).cast("int"), F.lit(0))

    def span(first: Column, end: Column, share: Column) -> Column:
        return F.struct(
            "template", "label", first.cast("bigint").alias("first"), end.cast("bigint").alias("end"), share.alias("share")
        )

    share = (1 - F.col("missing") / length) * 0.99
    changed = F.struct(share.alias("share"), (-F.col("diagonal")).alias("order"), F.array_min("ahead.first").alias("first"), F.array_max("ahead.end").alias("end"))
    notices = fitting.withColumn("fresh", fresh).withColumn("notice", F.sum("fresh").over(along)).groupBy(
        *document, "template", "label", "size", "notice"
    ).agg(F.collect_list(F.when(whole, F.col("diagonal"))).alias("whole"), F.max(changed).alias("changed"))
    spans = (
        F.when(F.col("template").isNull(), F.array().cast("array<struct<template:int,label:string,first:bigint,end:bigint,share:double>>"))
        .when(F.size("whole") > 0, F.transform("whole", lambda at: span(at, at + length, F.lit(1.0))))
        .otherwise(F.array(span(F.col("changed.first"), F.col("changed.end"), F.col("changed.share"))))
    )
    return notices.groupBy(*document).agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("spans")).select(
        F.col("id").alias(doc_id), "n_words", "spans"
    )
