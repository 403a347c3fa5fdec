"""Toxic passages by maximum-scoring segments over token log-odds.

Tokens are words and word beginnings. Each gets the log-odds of standing in toxic rather
than other labelled texts, under a Dirichlet prior in proportion to its overall
frequency, less a margin for how uncertain that is. Tokens without clear evidence share
one small negative score. A text's maximal scoring segments (those that no shorter or
longer stretch beats) are found in one linear scan. A segment's score is a
log-likelihood ratio, so by extreme-value theory one of score s turns up by chance in n
words with a probability of about 1 - exp(-n exp(-s)); the text's score is the
probability that its segments, taken together, are no such chance find.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.columns import letter_words
from clinscore.storage import written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BEGINNINGS = (4, 5, 6)
PRIOR_SHARE = 0.1
"""Weight of the prior as a share of the words counted."""
MARGIN = 1.64
"""Standard errors taken off a token's log-odds."""
LABELLED_ROWS = 20_000
"""Labelled documents to learn from, about; of more, a share is chosen by a hash of the id."""
THRESHOLD = 0.7

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_CACHE_WORDS = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling tokens (beginnings end in ``*``) and of all other words."""

    scores: dict[str, float]
    other: float


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn token scores from rows of (text, toxic); rows with a null in either are skipped.

    Copies of a text count once. Words are counted before they are split into
    beginnings, so the shuffle carries each distinct word once per task. Without texts of both
    classes there is nothing to learn, and the model finds no text toxic.
    """
    texts = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    texts = texts.withColumn("copy", F.xxhash64("text", "toxic")).dropDuplicates(["copy"])
    words = written(
        texts.select("toxic", F.explode(F.array_distinct(letter_words("text"))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")),
        "toxicity",
    )
    bad, good = words.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    if not bad or not good:
        return ToxicityModel({}, -1.0)
    forms = [F.col("word"), *(F.when(F.length("word") > k, F.concat(F.left("word", F.lit(k)), F.lit("*"))) for k in BEGINNINGS)]
    tokens = (
        words.select("bad", "good", F.explode(F.array_compact(F.array(*forms))).alias("token"))
        .groupBy("token")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where(F.col("bad") * good > F.col("good") * bad)
    )
    prior, weight = (F.col("bad") + F.col("good")) * PRIOR_SHARE, (bad + good) * PRIOR_SHARE
    toxic, rest = F.col("bad") + prior, F.col("good") + prior
    odds = F.log(toxic / (bad + weight - toxic)) - F.log(rest / (good + weight - rest))
    scored = tokens.withColumn("score", odds - MARGIN * F.sqrt(1 / toxic + 1 / rest)).where("score > 1")
    best = scored.collect()
    telling = {r.token: r.score for r in best}
    share = min(0.5, sum(r.bad for r in best if not r.token.endswith("*")) / bad)
    return ToxicityModel(telling, math.log1p(-max(share, 1e-3)))


class _WordScores(dict):
    """Score per word, worked out when a word is first met; starts afresh when full."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known = self.model.scores
        tokens = [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]
        score = max((known[t] for t in tokens if t in known), default=0.0)
        if len(self) >= _CACHE_WORDS:
            self.clear()
        self[word] = score
        return score


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """(start, stop, score) of all maximal scoring segments, in order.

    ``places`` and ``scores`` name the words that score above zero; every other word
    scores ``other``, which is below zero. Each segment on the stack keeps the running total
    before and after it, and where the nearest segment below it on the stack begins from a lower
    total; a new one joins back as long as that raises the total. Following those links keeps
    the scan linear.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total += other * (place - last)
        start, before = place, total
        total += score
        last = place + 1
        j = len(stack) - 1
        while True:
            while j >= 0 and stack[j][2] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                break
            start, _, before, _, below = stack[j]
            del stack[j:]
            j = below
        stack.append((start, last, before, total, j))
    return [(a, b, after - before) for a, b, before, after, _ in stack]


def chance_free(n_words: int, segments: list[float]) -> float:
    """Probability, 0 to 1, that segments of these scores are no chance find in n words."""
    if not segments:
        return 0.0
    top = max(segments)
    joint = top + math.log(sum(math.exp(s - top) for s in segments))
    return math.exp(-n_words * math.exp(-joint))


def _scored(texts: pa.Array, known: _WordScores) -> tuple[list[float], list[list[dict]]]:
    """Score and passages of each text."""
    find, totals, found = re.compile(WORD).findall, [], []
    for text in texts:
        words = find((text.as_py() or "").translate(_LOWER))
        values = np.fromiter(map(known.__getitem__, words), float, len(words))
        places = np.flatnonzero(values)
        segments = maximal_segments(places.tolist(), values[places].tolist(), known.model.other)
        totals.append(chance_free(len(words), [s for _, _, s in segments]))
        found.append([{"start": a, "n_words": b - a, "score": s} for a, b, s in segments])
    return totals, found


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    known = _WordScores(model)
    for batch in batches:
        totals, found = _scored(batch.column(0), known)
        added = [pa.array(totals, pa.float64()), pa.array(found, _PASSAGES)]
        yield pa.RecordBatch.from_arrays([batch.column(1), *added], names=["doc_id", "score", "passages"])


def _clean(batches: Iterator[pa.RecordBatch], model: ToxicityModel, column: int) -> Iterator[pa.RecordBatch]:
    known = _WordScores(model)
    for batch in batches:
        totals, _ = _scored(batch.column(column), known)
        yield batch.filter(pa.array([t < THRESHOLD for t in totals], pa.bool_()))


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and scoring passages (word start, length, score) of every text.

    A null or empty text has no passage and scores 0.
    """
    return docs.select("text", "doc_id").mapInArrow(
        partial(_score, model=model),
        "doc_id long, score double, passages array<struct<start: long, n_words: long, score: double>>",
    )


def held_out() -> Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def trained(spark: SparkSession, data_dir: str, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """A model from about ``rows`` labelled documents of a data folder that are not held out.

    The chosen labels are few enough to be sent to the documents, so no text is shuffled to find them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return fit(docs.join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, trained(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents that score below the threshold, with their columns unchanged."""
    return docs.mapInArrow(partial(_clean, model=model, column=docs.columns.index("text")), docs.schema)
