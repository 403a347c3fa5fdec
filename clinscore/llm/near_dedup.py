"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Every permutation of the shingle
space gives two signature values, the smallest and the largest, so half as many hash
evaluations fill a signature of a given length; both agree between two documents with
(nearly) their Jaccard similarity. Bands of values bring likely pairs together, and each
such pair is confirmed on the full sets.

Copies never cost pairs: documents with equal sets are first folded into one
representative. In a band's bucket every member is compared with the smallest one. Only
members that these comparisons leave in another component are then compared with the
rest of their bucket, behind a bound on the signature, so that no link between different
texts that share a bucket is lost.

With 32 bands of two permutations, two documents at the threshold of 0.75 share no
bucket with a probability of about 5 in a million; more similar ones far less. Lower
thresholds take more bands, so that this holds for them too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.batches import small_batches
from clinscore.llm.components import smallest_reachable
from clinscore.llm.words import mix, run_hashes, word_hashes
from clinscore.storage import written

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
PERMUTATIONS_PER_BAND = 2

SKETCH_VALUES = 128
PARITY_BITS = 1024
"""Each bit tells whether an odd number of a set's shingles fall on it. Two sets differ in at
least as many shingles as their parities differ in bits, so this test never loses a link."""


def bands_for(percent: int) -> int:
    """Bands with which pairs at a threshold are missed no more often than at ``PERCENT``."""
    missed = lambda p: math.log1p(-((min(p, 99) / 100) ** (2 * PERMUTATIONS_PER_BAND)))
    return max(BANDS, math.ceil(BANDS * missed(PERCENT) / missed(percent)))


def least_agreeing(percent: int) -> int:
    """Sketch values on which a pair at the threshold agrees at least, over five deviations below the mean.

    At 75 percent, pairs agree on 98 of 128 four-bit values, give or take 4.8; fewer than 73 rule a pair out.
    """
    share = percent / 100 + (1 - percent / 100) / 16
    return max(0, math.floor(SKETCH_VALUES * share - 5.2 * math.sqrt(SKETCH_VALUES * share * (1 - share))))


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(size, len(words))))


def _signatures(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    count = bands * PERMUTATIONS_PER_BAND
    factors = (mix(np.arange(1, count + 1)) | np.uint64(1))[:, None]
    for batch in batches:
        for row, counts, words in word_hashes(batch.column(1), lower=True):
            ends = np.cumsum(counts)
            sizes, digests, keys, sketches = [], [], [], []
            for end, n in zip(ends, counts, strict=True):
                shingles = shingle_set(words[end - n : end])
                sizes.append(len(shingles))
                if not n:
                    digests.append(None)
                    keys.append(None)
                    sketches.append(None)
                    continue
                values = np.empty((count, 2), np.uint64)
                for at in range(0, len(shingles), 4096):
                    # A product's high bits depend on every bit of the shingle.
                    images = shingles[at : at + 4096] * factors
                    low, high = images.min(axis=1), images.max(axis=1)
                    values[:, 0] = np.minimum(values[:, 0], low) if at else low
                    values[:, 1] = np.maximum(values[:, 1], high) if at else high
                band = mix(values.ravel()).reshape(bands, -1)
                total = np.arange(1, bands + 1, dtype=np.uint64)
                for value in band.T:
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + value)
                keys.append(total.view(np.int64))
                parts = np.resize((band.ravel() >> np.uint64(17)) & np.uint64(15), SKETCH_VALUES).astype(np.uint8)
                places = (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
                parity = np.packbits(np.bincount(places, minlength=PARITY_BITS).astype(np.uint8) & 1)
                sketches.append(np.r_[parts[::2] << 4 | parts[1::2], parity].view(np.int64))
                twice = [int(mix(shingles + np.uint64(k)).sum(dtype=np.uint64)) for k in (1, 2)]
                digests.append(b"".join(x.to_bytes(8, "little") for x in twice))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(counts)),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )


def signatures(docs: DataFrame, bands: int = BANDS) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, band keys and a sketch."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_signatures, bands=bands),
        "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>",
    )


def _agreeing(a: str, b: str) -> Column:
    """How many of two sketches' four-bit values are equal."""
    differ = F.lit(0)
    for k in range(SKETCH_VALUES // 16):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return SKETCH_VALUES - differ


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sets behind two (n_shingles, sketch) columns can be similar enough."""
    first = SKETCH_VALUES // 16
    bits = (F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(first, first + PARITY_BITS // 64))
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    alike = (100 + percent) * sum(bits, F.lit(0)) <= (100 - percent) * (x + y)
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & alike & (_agreeing(f"{a}.sketch", f"{b}.sketch") >= least_agreeing(percent))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    last_id, last = None, None
    for batch in batches:
        a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        keep = []
        for i in range(len(batch)):
            if b[i] != last_id:
                last_id, last = b[i], _one_set(batch.column(3).slice(i, 1))
            own = _one_set(batch.column(2).slice(i, 1))
            common = len(np.intersect1d(own, last, assume_unique=True))
            if 100 * common >= percent * (len(own) + len(last) - common):
                keep.append(i)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a[i] for i in keep], pa.int64()), pa.array([b[i] for i in keep], pa.int64())], names=["a", "b"]
        )


def _one_set(text: pa.Array) -> np.ndarray:
    return shingle_set(next(word_hashes(text, lower=True))[2])


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(named, "doc_id", "left_semi")
    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(partial(_confirm, percent=percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT, bands: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links of similar documents lead to,
    the document itself included; ``kept`` marks the one document of each component that
    carries it. Documents without words link with nothing. Rows with a null doc_id
    are returned with a null component and kept.
    """
    with small_batches(docs.sparkSession):
        signed = written(signatures(docs, bands or bands_for(percent)), "near_dedup")
    usable = signed.where("doc_id is not null and digest is not null")
    same = usable.groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = same.withColumnRenamed("first", "doc_id")
    heads = written(usable.join(firsts, ["digest", "doc_id"]).dropDuplicates(["digest", "doc_id"]).drop("digest"), "near_dedup")
    members = heads.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = written(members.join(buckets.drop("n"), "band"), "near_dedup")

    stars = shared.where("doc_id > head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    sketched = heads.select("doc_id", "n_shingles", "sketch")
    likely = (
        stars.join(sketched.alias("x"), F.col("x.doc_id") == F.col("a"))
        .join(sketched.alias("y"), F.col("y.doc_id") == F.col("b"))
        .where(_may_link("x", "y", percent))
        .select("a", "b")
    )
    likely = written(likely, "near_dedup")
    with small_batches(docs.sparkSession):
        links = written(confirmed(likely, docs, percent), "near_dedup")
    found = smallest_reachable(links)

    placed = shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    heads_at = found.select(F.col("id").alias("head"), F.col("component").alias("head_component"))
    placed = written(
        placed.join(heads_at, "head", "left").withColumn("head_component", F.coalesce("head_component", "head")), "near_dedup"
    )
    # Buckets whose members are all linked already need no further comparison.
    apart = F.col("component") != F.col("head_component")
    unsettled = placed.join(placed.where(apart).select("band").distinct(), "band", "left_semi").where("doc_id <> head")
    unsettled = written(unsettled.withColumn("apart", apart).join(heads.select("doc_id", "sketch"), "doc_id"), "near_dedup")
    rest = (
        unsettled.where("apart")
        .alias("x")
        .join(unsettled.alias("y"), "band")
        .where("x.component <> y.component and (x.doc_id < y.doc_id or not y.apart)")
        .where(_may_link("x", "y", percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    rest = written(rest, "near_dedup")
    with small_batches(docs.sparkSession):
        more = written(confirmed(rest, docs, percent), "near_dedup")
    if not more.isEmpty():
        found = smallest_reachable(links.union(more))

    by_digest = usable.select("doc_id", "digest").join(same, "digest").join(found.withColumnRenamed("id", "first"), "first", "left")
    named = by_digest.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(named, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component, with its columns unchanged."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
