"""Main text of web pages, by deducing the template that pages of a host share.

Tokens are element paths and whole text blocks. Tokens that occur equally often on every page of
a host form a class; a class whose tokens keep their order on all pages is valid and belongs to
the host's template. The template's elements nest, and show where the main text stands: in its
articles, else its main element, else its content sections, else anywhere in the body. In that last
case text that the template itself contains is no main text. Menus, adverts, comments and
the like are told by their element names and left out everywhere.

Pages are read twice, but only hashes of their tokens are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.columns import join_hot, lower_ascii
from clinscore.llm.html_blocks import PLAIN, Block, read_page
from clinscore.storage import Scratch, written

FIXED_PAGES = 3
"""Pages that must share a text block before it can be part of a template."""

_TEXT = -1
_TOKEN = pa.struct([("token", pa.int64()), ("rank", pa.int32()), ("times", pa.int32())])


def host_of(url: str | Column) -> Column:
    """The url's host in lower case; empty for a null url or one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, page and the page's distinct tokens in order of appearance, each with its count."""
    for batch in batches:
        found = []
        for html in batch.column("html"):
            elements, blocks = read_page(html.as_py())
            times = Counter((e.path, PLAIN if e.side else e.rank) for e in elements)
            times.update((b.token, _TEXT) for b in blocks)
            found.append([{"token": t, "rank": r, "times": n} for (t, r), n in times.items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("page_id"), pa.array(found, pa.list_(_TOKEN))], names=["host", "page_id", "tokens"]
        )


def templates(pages: DataFrame) -> DataFrame:
    """Per host: ``rank``, the strongest main-text mark in its template, and ``fixed``, its texts.

    ``fixed`` holds hashes of text blocks and is empty where elements mark the main text.
    """
    with Scratch(pages.sparkSession, "html_templates") as scratch:
        schema = "host string, page_id long, tokens array<struct<token: long, rank: int, times: int>>"
        read = scratch.write(pages.select(host_of("url").alias("host"), "page_id", "html").mapInArrow(_tokens, schema))
        sizes = read.groupBy("host").agg(F.count("*").alias("n_pages"))
        tokens = (
            read.select("host", "page_id", F.inline("tokens"))
            .groupBy("host", "token", "rank")
            .agg(F.count("*").alias("seen"), F.bit_xor(F.xxhash64("page_id", "times")).alias("vector"))
        )
        common = tokens.join(sizes, "host").where(
            (2 * F.col("seen") > F.col("n_pages")) & ((F.col("rank") != _TEXT) | (F.col("seen") >= FIXED_PAGES))
        )
        classes = common.groupBy("host", "seen", "vector").agg(F.collect_list(F.struct("rank", "token")).alias("members"))
        classes = scratch.write(classes.where(F.size("members") > 1).withColumn("class", F.xxhash64("seen", "vector")))
        wanted = classes.groupBy("host").agg(
            F.collect_list(F.struct("class", F.col("members.token").alias("tokens"))).alias("classes")
        )
        order = F.transform("classes", lambda c: F.struct(c["class"], F.array_intersect(F.col("tokens.token"), c["tokens"]).alias("order")))
        valid = (
            join_hot(read, wanted, "host")
            .select("host", F.inline(order))
            .where(F.size("order") > 0)
            .groupBy("host", "class")
            .agg(F.min(F.xxhash64("order")).alias("low"), F.max(F.xxhash64("order")).alias("high"))
            .where("low = high")
        )
        best = (
            classes.join(valid, ["host", "class"])
            .select("host", F.inline("members"))
            .groupBy("host")
            .agg(F.max(F.greatest("rank", F.lit(PLAIN))).alias("rank"), F.collect_set(F.when(F.col("rank") == _TEXT, F.col("token"))).alias("fixed"))
        )
        return written(best.withColumn("fixed", F.when(F.col("rank") == PLAIN, F.col("fixed")).otherwise(F.array())), "html_templates")


def main_blocks(blocks: list[Block], rank: int, fixed: set[int]) -> list[str]:
    """The blocks that a template leaves as main text.

    A page without the marked elements of its host's template goes by the strongest mark it has. A page
    that has nothing but fixed texts, such as one of many copies, keeps them.
    """
    rank = min(rank, max((b.rank for b in blocks), default=PLAIN))
    inside = [b for b in blocks if b.rank >= rank]
    own = [b for b in inside if b.token not in fixed]
    return [b.text for b in own or inside]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, rank, fixed in zip(batch.column("html"), batch.column("rank"), batch.column("fixed"), strict=True):
            _, blocks = read_page(html.as_py())
            texts.append("\n".join(main_blocks(blocks, rank.as_py() or PLAIN, set(fixed.as_py() or ()))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page, its blocks joined by line breaks.

    A null or empty page has an empty text. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    with_host = pages.withColumn("host", host_of("url"))
    return join_hot(with_host, templates(pages), "host").select("page_id", "url", "html", "rank", "fixed").mapInArrow(
        _extract, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
