"""License statements: exact phrases, and passages that resemble a license template.

A passage is a run of words about as long as the template, wherever its lines break. It
matches if it holds at least ``THRESHOLD`` of the template's distinct words; short templates
may lack one word as well. Template words are ordered by how many documents use them,
rarest first; a matching passage must hold one of the template's first few words in this
order (the prefix). So only the surroundings of such words are compared, laid out so that
the word stands where the template has it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.columns import let, letter_words, up_to
from clinscore.storage import written

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_GNU = (
    "licensed under the [gnu {} license] [version 3]",
    "licensed under the [gnu {} license v3]",
    "you can redistribute it and or modify it under the terms of the [gnu {} license] as published by the free software "
    "foundation either [version 3] of the license or at your option any later version",
    "[gnu {} license version 3] 2007 copyright c 2007 free software foundation inc everyone is permitted "
    "to copy and distribute verbatim copies of this license document but changing it is not allowed",
)
_CC_SHORT = "licensed under [cc {} 4] 0"
_CC_LONG = (
    "this work is licensed under a [creative commons {} 4] 0 international license",
    "[creative commons {} 4] 0 international public license by exercising the licensed rights defined below you accept "
    "and agree to be bound by the terms and conditions of this public license",
)
_CC = {
    "by": "attribution",
    "by nc": "attribution noncommercial",
    "by nc nd": "attribution noncommercial noderivatives",
    "by nc sa": "attribution noncommercial sharealike",
    "by nd": "attribution noderivatives",
    "by sa": "attribution sharealike",
}
TEMPLATES = {
    "apache-2.0": (
        "licensed under the [apache license] version [2 0]",
        "[apache license] version [2 0] january 2004 http www apache org licenses terms and conditions for use reproduction "
        "and distribution",
    ),
    "mit": (
        "released under the [mit license]",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the [following conditions]",
    ),
    "agpl-3.0": tuple(text.format("affero general public") for text in _GNU),
    "gpl-3.0": tuple(text.format("general public") for text in _GNU),
    "lgpl-3.0": tuple(text.format("lesser general public") for text in _GNU),
} | {
    f"cc-{short.replace(' ', '-')}-4.0": (_CC_SHORT.format(short), *(text.format(long) for text in _CC_LONG))
    for short, long in _CC.items()
}
"""Notices and openings of full texts. Words in brackets tell a license from its relatives and
other versions: they must stand together, as they are."""
THRESHOLD = 0.9


def _phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """(start, label) of every place where a phrase's words stand in a row."""

    def here(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in phrases.items():
            parts = phrase.split()
            match = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                match = match & (F.get(words, i + k) == part)
            found = F.when(match, F.lit(label)).otherwise(found)
        return F.struct(i.alias("start"), found.alias("label"))

    some = F.lit(False)
    for phrase in phrases:
        some = some | F.array_contains(words, phrase.split()[-1])
    return F.filter(F.transform(up_to(F.when(some, F.size(words)).otherwise(0)), here), lambda p: p["label"].isNotNull())


def template_matches(
    docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """doc_id, label and best containment of every license that a passage of the document matches."""
    spark, templates = docs.sparkSession, templates or TEMPLATES
    texts = [(label, text, re.findall(r"\w+", text)) for label, passages in templates.items() for text in passages]
    vocabulary = sorted({word for *_, words in texts for word in words})
    used = docs.select(F.explode(F.array_intersect(letter_words("text"), F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    prefixes, reach = [], 0
    for label, text, words in texts:
        distinct = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        need = len(distinct) - max(int((1 - threshold) * len(distinct) + 1e-9), int(threshold < 1))
        telling = [f" {part} " for part in re.findall(r"\[(.+?)\]", text)]
        slack = 3 + len(words) // 10
        reach = max(reach, len(words) + slack)
        # Words that no document has lead nowhere.
        prefix = {w for w in distinct[: len(distinct) - need + 1] if w in counts}
        prefixes += [
            (word, label, distinct, need, telling, place + slack, len(words) + 2 * slack)
            for place, word in enumerate(words)
            if word in prefix
        ]
    index = spark.createDataFrame(
        prefixes, "word string, label string, words array<string>, need int, telling array<string>, before int, width int"
    )
    found = sorted({p[0] for p in prefixes})
    keys = F.array(*map(F.lit, found)).cast("array<string>")

    def surroundings(words: Column) -> Column:
        """Each key word with the words around it and its place among them."""
        places = F.filter(up_to(F.size(words)), lambda i: F.array_contains(keys, F.get(words, i)))
        return F.transform(
            places,
            lambda i: F.struct(
                F.get(words, i).alias("word"),
                F.least(i, F.lit(reach)).alias("place"),
                F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1).alias("around"),
            ),
        )

    near = docs.where(F.lower("text").rlike("|".join(found))).select(
        "doc_id", F.explode(let(letter_words("text"), surroundings)).alias("at")
    )
    begin = F.greatest(F.col("at.place") - F.col("before"), F.lit(0))
    passage = F.slice("at.around", begin + 1, F.col("at.place") - F.col("before") + F.col("width") - begin)

    def common(own: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))
        return F.when(F.forall("telling", lambda part: F.contains(line, part)), F.size(F.array_intersect("words", own)))

    return (
        near.join(F.broadcast(index), F.col("at.word") == F.col("word"))
        .select("doc_id", "label", "need", F.size("words").alias("n"), let(passage, common).alias("common"))
        .where("common >= need")
        .groupBy("doc_id", "label")
        .agg(F.max(F.col("common") / F.col("n")).alias("containment"))
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document: phrase places, labels of phrases and of templates, and the best containment.

    Null texts have no words and no labels.
    """
    places = let(letter_words("text"), lambda w: F.struct(F.size(w).alias("n"), _phrase_places(w, PHRASES).alias("places")))
    found = template_matches(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    )
    starts = F.col("p.places.start")
    base = F.array_distinct(F.col("p.places.label"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", places.alias("p"))
        .join(written(found, "licenses"), "doc_id", "left")
        .select(
            "doc_id",
            F.col("p.n").cast("long").alias("n_words"),
            F.size("p.places").cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            F.array_join(F.array_sort(base), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
            F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
