"""Documents that contain passages of a benchmark, found by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``SPAN`` consecutive hashes the smallest
is kept as a fingerprint. Two texts that share 13 consecutive words therefore always share
a fingerprint. Documents' fingerprints are joined with the benchmark's; around each hit the
13-word windows that contain it are then compared as a whole. Benchmark items of fewer words are
one window each and are compared at full length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.columns import broadcast_if_small, let, letter_words, up_to
from clinscore.storage import written

WINDOW = 13
GRAM = 5
SPAN = WINDOW - GRAM + 1
MOST_CLEAN = 20
"""A document is contaminated if at least one word in this many is hit."""


def _grams(words: Column) -> Column:
    return F.transform(up_to(F.size(words) - GRAM + 1), lambda i: F.xxhash64(*(words[i + k] for k in range(GRAM))))


def _fingerprints(words: Column) -> Column:
    def minima(grams: Column) -> Column:
        return F.transform(up_to(F.size(grams) - SPAN + 1), lambda i: F.least(*(grams[i + k] for k in range(SPAN))))

    return F.array_distinct(let(let(words, _grams), minima))


def _windows(words: Column, starts: Column, length: int) -> Column:
    """Start, length and a 128-bit key of the windows of ``length`` words at ``starts``."""

    def window(i: Column) -> Column:
        part = [words[i + k] for k in range(length)]
        keys = F.xxhash64(*part).alias("key"), F.xxhash64(F.lit(1), *part).alias("check")
        return F.struct(i.alias("start"), F.lit(length).alias("length"), *keys)

    return F.transform(starts, window)


def _all_windows(table: DataFrame, name: str, length: int) -> DataFrame:
    every = let(F.col("words"), lambda words: _windows(words, up_to(F.size(words) - length + 1), length))
    return table.select(name, F.explode(every).alias("w")).select(name, "w.*")


def _covered(windows: Column) -> Column:
    """Number of words under (start, length) windows, which may overlap."""
    first = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("stop"))

    def step(had: Column, w: Column) -> Column:
        stop = w["start"] + w["length"]
        new = F.greatest(F.lit(0), stop - F.greatest(had["stop"], w["start"]))
        return F.struct((had["total"] + new).alias("total"), F.greatest(had["stop"], stop).alias("stop"))

    return F.aggregate(F.array_sort(windows), first, step)["total"]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: n_words, n_hit, the item_ids found and the verdict.

    Null texts have no words and are clean. Documents and items may hold a passage any
    number of times; each word counts once. Rows with a null doc_id are clean.
    """
    items = written(
        benchmark.select("item_id", letter_words("text").alias("words")).where("size(words) > 0"), "decontamination"
    )
    length = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())
    wanted = _all_windows(items.limit(0), "item_id", WINDOW)
    for n in lengths:
        wanted = wanted.union(_all_windows(items.where(length == n), "item_id", n))
    named = docs.where("doc_id is not null").select("doc_id", "text")

    prints = items.where(length == WINDOW).select(F.explode(_fingerprints(F.col("words"))).alias("print")).distinct()
    prints = broadcast_if_small(written(prints, "decontamination"))
    read = docs.select("doc_id", let(letter_words("text"), lambda w: F.struct(F.size(w).cast("long").alias("n"), _fingerprints(w).alias("prints"))).alias("t"))
    read = written(read.select("doc_id", F.col("t.n").alias("n_words"), "t.prints"), "decontamination")
    hits = (
        read.where("doc_id is not null")
        .select("doc_id", F.explode("prints").alias("print"))
        .join(prints, "print")
        .groupBy("doc_id")
        .agg(F.collect_set("print").alias("prints"))
    )
    hits = broadcast_if_small(written(hits, "decontamination"), 10_000)

    def around(words: Column) -> Column:
        """Starts of the windows that contain a hit."""
        places = let(_grams(words), lambda g: F.filter(up_to(F.size(g)), lambda i: F.array_contains("prints", g[i])))
        spread = F.transform(places, lambda p: F.sequence(F.greatest(p - SPAN + 1, F.lit(0)), F.least(p, F.size(words) - WINDOW)))
        return F.array_distinct(F.flatten(spread))

    near = let(letter_words("text"), lambda words: _windows(words, around(words), WINDOW))
    found = named.join(hits, "doc_id").select("doc_id", F.explode(near).alias("w")).select("doc_id", "w.*")
    for n in lengths:
        if n < WINDOW:
            found = found.union(_all_windows(named.select("doc_id", letter_words("text").alias("words")), "doc_id", n))
    wanted = broadcast_if_small(written(wanted.drop("start"), "decontamination"))
    matched = found.join(wanted, ["length", "key", "check"])
    per_doc = matched.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    )
    hit = written(per_doc.select("doc_id", _covered(F.col("windows")).alias("n_hit"), F.array_sort("items").alias("items")), "decontamination")
    return (
        read.drop("prints")
        .join(hit, "doc_id", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (MOST_CLEAN * F.col("n_hit") >= F.col("n_words")))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ``benchmark`` passages, and a digest of the items."""
    found = contamination(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without contamination, with their columns unchanged."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
