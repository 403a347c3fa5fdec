"""Quality rules over whole texts, applied as a cascade that stops at the first rejection.

Each rule's cost and share of rejections are measured on a sample, and the rule that rejects
most for its cost comes first. The order decides only how much work is done: a text is
kept if it passes every rule.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.columns import let, up_to
from clinscore.storage import written

BLANK = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
SAMPLE_ROWS = 2_000
"""Rows on which rules are timed."""
LEAST_WORDS = 50

RULES: dict[str, str] = {
    "symbols": "10 * regexp_count(text, '[#*$%&|<>]') > n_words",
    "shouting": "5 * regexp_count(text, '!!') > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "repeated words": "3 * n_repeat_words > n_words",
    "word length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}
"""What each rule rejects."""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur at least twice.

    Windows are sorted by their hash, so equal ones are neighbours; the places of those
    are then sorted again to count every word once.
    """

    def windows(w: Column) -> Column:
        return F.array_sort(
            F.transform(up_to(F.size(w) - 2), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("key"), i.alias("at")))
        )

    def places(found: Column) -> Column:
        key = lambda i: F.get(found, i)["key"]
        equal = F.filter(
            up_to(F.size(found)), lambda i: F.coalesce(key(i) == key(i - 1), F.lit(False)) | F.coalesce(key(i) == key(i + 1), F.lit(False))
        )
        return F.array_sort(F.transform(equal, lambda i: found[i]["at"]))

    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("stop"))
    step = lambda had, at: F.struct(
        (had["total"] + at + 3 - F.greatest(had["stop"], at)).alias("total"), (at + 3).alias("stop")
    )
    return F.aggregate(let(let(words, windows), places), start, step)["total"]


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and its counts; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    word_counts = let(_words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeat")))
    return docs.select(
        "doc_id",
        text.alias("text"),
        F.length(F.regexp_replace(text, BLANK, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        line_counts.alias("line"),
        word_counts.alias("word"),
    ).select(
        "doc_id",
        "text",
        F.col("word.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("line.n").cast("long").alias("n_lines"),
        F.col("line.dup").cast("long").alias("n_dup_lines"),
        F.col("word.repeat").cast("long").alias("n_repeat_words"),
    )


def rule_order(docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample, best first."""
    rules = rules or RULES
    sample = written(text_measures(docs.limit(sample_rows)), "quality")
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        n = sample.agg(F.count_if(F.expr(rejects))).first()[0]
        worth[name] = n / (time.perf_counter() - began)
    return sorted(worth, key=lambda name: -worth[name])


def judge(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Counts per text, whether it fails the base rule, the first other rule it fails, and ``kept``."""
    rules = rules or RULES
    failed = F.lit(None).cast("string")
    for name in reversed(rule_order(docs, rules)):
        failed = F.when(F.expr(rules[name]), F.lit(name)).otherwise(failed)
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = text_measures(docs).withColumn("base_failed", base)
    return measured.withColumn("failed_rule", F.when(~F.col("base_failed"), failed)).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
