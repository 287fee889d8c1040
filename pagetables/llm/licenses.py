"""Licence notices in text, by phrases and by a set-similarity join.

The join finds every text block that holds at least a given share of a licence
template's distinct words (containment).  It is exact:

* **Order.** Words are ordered by how many documents hold them, rarest first.
* **Prefix filter.** A block that holds ``need`` of a template's words shares
  one of the template's rarest ``size - need + 1`` words.  Only those are
  joined, and only with the block's own rarest words.
* **Length filter.** A block with fewer than ``need`` template words is out.
* **Positional filter.** The words after a shared one in both orders bound what
  can still be shared; a pair whose bound is below ``need`` is out.

What is left is compared as whole sets.  Blocks are overlapping runs of words,
so that a notice of up to half a block always lies inside one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.words import spaced_words

# Notices as their licences word them, by label.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software"),
    ("apache-2", "licensed under the apache license version 2"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial"),
]
CONTAINED = 0.9


def count_phrases(words: Column, phrases: list[tuple[str, str]]) -> Column:
    """Array of label and start for every place where a phrase's words follow each other."""
    def places(phrase: str, label: str) -> Column:
        own = phrase.split()

        def find(array: Column) -> Column:
            fits = lambda i: reduce(Column.__and__, [F.get(array, i + k) == word for k, word in enumerate(own)])
            return F.transform(
                F.filter(F.sequence(F.lit(0), F.size(array)), fits),
                lambda i: F.struct(F.lit(label).alias("label"), i.cast("bigint").alias("start")),
            )

        # Few texts hold a phrase, so the search for places rarely runs.  The
        # outer array has one element, the words, so that they are split once.
        held = F.concat(F.lit(" "), words, F.lit(" ")).contains(f" {phrase} ")
        found = F.flatten(F.transform(F.array(F.split(words, " ")), find))
        return F.when(held, found).otherwise(F.array().cast("array<struct<label:string,start:bigint>>"))

    return F.concat(*[places(phrase, label) for phrase, label in phrases])


def ordered_vocabulary(texts: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The templates' words by the number of texts that hold them, rarest first.

    The list is as long as the templates, whatever the number of texts.
    """
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split("_words", " "))
    counted = dict(texts.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counted.get(w, 0), w))


def _template_prefixes(
    spark: SparkSession, templates: list[tuple[str, str]], order: list[str], threshold: float
) -> tuple[DataFrame, int]:
    """A row for each template and each of its rarest words; the least words any template needs."""
    rows = []
    for number, (label, text) in enumerate(templates):
        own = sorted(set(text.split()), key=order.index)
        need = math.ceil(threshold * len(own))
        rows += [(word, number, label, own, need, i) for i, word in enumerate(own[: len(own) - need + 1])]
    schema = "word string, template int, label string, own array<string>, need int, place int"
    return spark.createDataFrame(rows, schema), min(r[4] for r in rows)


def similar_templates(
    texts: DataFrame, templates: list[tuple[str, str]], threshold: float = CONTAINED
) -> DataFrame:
    """``_key``, ``label`` and ``score`` of templates held in a block of ``_words``.

    ``score`` is the share of the template's words that the block holds.
    """
    order = ordered_vocabulary(texts, templates)
    prefixes, least = _template_prefixes(texts.sparkSession, templates, order, threshold)
    half = max(len(t.split()) for _, t in templates)
    words = F.split("_words", " ")
    starts = F.sequence(F.lit(0), F.greatest(F.size("_all") - half - 1, F.lit(0)), F.lit(half))
    blocks = (
        texts.select("_key", words.alias("_all"))
        .select("_key", "_all", F.explode(starts).alias("_start"))
        # The intersection keeps the order of its first side: rarest first.
        .select("_key", F.array_intersect(
            F.array(*map(F.lit, order)), F.slice("_all", F.col("_start") + 1, F.lit(2 * half))).alias("_block"))
        .where(F.size("_block") >= least)
    )
    rarest = F.slice("_block", 1, F.size("_block") - least + 1)
    after = F.least(F.size("_block") - F.col("_place"), F.size("own") - F.col("place"))
    met = (
        blocks.select("_key", "_block", F.posexplode(rarest).alias("_place", "word"))
        .join(F.broadcast(prefixes), "word")
        .where(F.size("_block") >= F.col("need"))
        .where(F.least("_place", "place") + after >= F.col("need"))
    )
    shared = F.size(F.array_intersect("_block", "own"))
    return met.where(shared >= F.col("need")).groupBy("_key", "label").agg(F.max(shared / F.size("own")).alias("score"))


def scan_licenses(
    documents: DataFrame, phrases: list[tuple[str, str]], templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = CONTAINED, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per row: id, ``n_words``, ``places`` of phrases, and ``similar`` templates.

    ``places`` holds label and start word of each phrase found; ``similar``
    holds label and containment of each template.  A null text has no words.
    Rows that repeat an id and its text get the same result each.
    """
    words = spaced_words(F.col(text))
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("_key")
    texts = documents.select(key, words.alias("_words"))
    similar = (
        similar_templates(texts, templates, threshold)
        .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("label", "score"))).alias("similar"))
    )
    n_words = F.when(F.col("_words") == "", 0).otherwise(F.size(F.split("_words", " "))).cast("bigint")
    base = texts.select("_key", n_words.alias("n_words"), count_phrases(F.col("_words"), phrases).alias("places"))
    return base.join(similar, base["_key"].eqNullSafe(similar["_key"]), "left").select(
        base["_key.id"].alias("doc_id"), "n_words", "places",
        F.coalesce("similar", F.array().cast("array<struct<label:string,score:double>>")).alias("similar"),
    )
