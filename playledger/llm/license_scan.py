"""License detection by exact phrase matching and a set-similarity join, using only DataFrame APIs.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), with
containment as the similarity measure. Tokens are word bigrams, which unlike single words distinguish
"CC BY 4.0" from "CC BY-NC 4.0". Only template tokens can contribute to an overlap, so all others are
dropped during the scan, and every broadcast and global sort is bounded by the size of the templates.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from playledger.llm.columns import document_key, let
from playledger.sources.scratch import materialize

# (label, text) pairs.
LabelledTexts = Sequence[tuple[str, str]]

# Phrases that identify a license when their words appear consecutively.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Standard notices and opening text of common licenses.
LICENSE_TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl-2", "under the GNU General Public License, version 2"),
    ("gpl-3", "under the GNU General Public License, version 3"),
    ("lgpl", "the GNU Lesser General Public License"),
    ("agpl", "the GNU Affero General Public License"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)
CONTAINMENT_PERCENT = 90
# Split blocks at blank lines and sentence-ending line breaks, so line-wrapped notices stay intact.
BLOCK_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n|[.!?]\r\n))"

_WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"


def _extract_words(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _tokens(text: Column) -> Column:
    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, i: xxhash64(words[i], word))

    return array_distinct(let(_extract_words(text), hash_bigrams))


def _template_tokens(spark: SparkSession, templates: LabelledTexts) -> DataFrame:
    template_array = lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    label, text = col("col")[0], col("col")[1]
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array))
        .select("pos", label, explode(_tokens(text)))
        .toDF("template", "label", "token")
    )


def _find_template_matches(
    documents: DataFrame, templates: LabelledTexts, percent: int, block_break: str
) -> DataFrame:
    template_tokens = _template_tokens(documents.sparkSession, templates)
    vocabulary = template_tokens.select("token").distinct()
    block_tokens = materialize(
        documents.select(document_key(), "text")
        .select(
            "document", posexplode(split("text", block_break)).alias("block", "content")
        )
        .select("document", "block", explode(_tokens(col("content"))).alias("token"))
        .join(broadcast(vocabulary), "token", "left_semi")
    )
    frequency_rank = row_number().over(Window.orderBy("count", "token"))
    frequencies = (
        block_tokens.select("token").union(vocabulary).groupBy("token").count()
    )
    ranks = broadcast(frequencies.select("token", frequency_rank.alias("rank")))

    def collect_sorted_ranks(tokens: DataFrame, *group_cols: str) -> DataFrame:
        grouped = tokens.join(ranks, "token").groupBy(*group_cols)
        return grouped.agg(sort_array(collect_set("rank")).alias("tokens"))

    # Prefix filter: a block containing `needed` of a template's tokens must contain at least one of
    # the template's (size - needed + 1) rarest tokens.
    prefixes = (
        collect_sorted_ranks(template_tokens, "template", "label")
        .withColumnRenamed("tokens", "wanted")
        .withColumn("needed", expr(f"int((size(wanted) * {percent} + 99) div 100)"))
        .withColumn(
            "rank", expr("explode(slice(wanted, 1, size(wanted) - needed + 1))")
        )
    )
    length_filter = "size(tokens) >= needed"
    position_filter = "size(tokens) - place >= needed"
    return (
        collect_sorted_ranks(block_tokens, "document", "block")
        .select("*", posexplode("tokens").alias("place", "rank"))
        .join(broadcast(prefixes), "rank")
        .where(f"{length_filter} AND {position_filter}")
        .withColumn("shared", array_intersect("wanted", "tokens"))
        .where("size(shared) >= needed AND rank = array_min(shared)")
        .withColumn("containment", expr("size(shared) / size(wanted)"))
        .select("document", "block", "template", "label", "containment")
    )


def match_templates(
    documents: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
    block_break: str = BLOCK_BREAK_PATTERN,
) -> DataFrame:
    """Find text blocks that contain at least ``percent`` percent of a template's tokens.

    Returns doc_id, block and template (both zero-based indices), label and containment. Null or
    empty texts and templates with fewer than two words never match. Rows with the same doc_id and
    text are reported once. A null doc_id is treated as a regular id, and other columns are ignored.
    """
    matches = _find_template_matches(documents, templates, percent, block_break)
    return matches.select(
        "document.doc_id", "block", "template", "label", "containment"
    )


def _find_phrase_matches(words: Column, phrases: LabelledTexts) -> Column:
    """Return the start offset and label of every phrase occurrence in ``words``."""

    def find_occurrences(joined_text: Column, label: str, phrase: str) -> Column:
        phrase_words = _extract_words(lit(phrase))
        starts = F.filter(
            sequence(lit(0), size(words) - size(phrase_words)),
            lambda i: F.slice(words, i + 1, size(phrase_words)) == phrase_words,
        )
        matches = transform(
            starts,
            lambda i: struct(i.cast("long").alias("start"), lit(label).alias("label")),
        )
        return when(
            joined_text.contains(array_join(phrase_words, " ")), matches
        ).otherwise(array())

    empty_matches = array().cast("array<struct<start: long, label: string>>")
    return let(
        array_join(words, " "),
        lambda text: concat(
            empty_matches, *(find_occurrences(text, *phrase) for phrase in phrases)
        ),
    )


def scan_licenses(
    documents: DataFrame,
    phrases: LabelledTexts = LICENSE_PHRASES,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
    block_break: str = BLOCK_BREAK_PATTERN,
) -> DataFrame:
    """Detect the licenses in each document by phrase matching or :func:`match_templates`.

    Returns one row per input row, including duplicates: doc_id, n_words, ``phrases`` (the zero-based
    word offset and label of each occurrence), ``labels`` (distinct and sorted) and ``score``. The
    score is 1 if a phrase matches, otherwise the highest containment of a matched template, or 0 if
    nothing matches. Null text is treated as empty and has no words. Texts are never truncated, and
    other columns are ignored. Empty input returns an empty result.
    """
    template_matches = (
        _find_template_matches(documents, templates, percent, block_break)
        .groupBy("document")
        .agg(
            collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_results = transform(
        array(_extract_words(coalesce("text", lit("")))),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, phrases).alias("phrases"),
        ),
    )
    return (
        documents.select(document_key(), inline(phrase_results))
        .join(template_matches, "document", "left")
        .selectExpr(
            "document.doc_id",
            "n_words",
            "sort_array(phrases) AS phrases",
            "sort_array(array_union(phrases.label, coalesce(matched, array()))) AS labels",
            "if(size(phrases) > 0, 1D, coalesce(containment, 0D)) AS score",
        )
    )
