"""Token ids of a corpus in compact binary files, in ascending document order.

A file is Parquet whose rows are blocks of whole documents: their ids' lengths and one
range-coded payload, each with its own model and checksum. Blocks can be read in any order, so
a lost task repeats only its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinscore.llm.range_coder import decode, encode
from clinscore.llm.tokens import encoder, tokenizer_text
from clinscore.storage import job_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
"""A block is closed once it holds this many ids."""


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode_texts, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
    part, number, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

    def block() -> pa.RecordBatch:
        data = np.frombuffer(b"".join(ids), "<u4")
        columns = [part], [number], [docs], [[len(x) // 4 for x in ids]], [len(data)], [encode(data)]
        kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()
        names = ["part", "block", "doc_ids", "sizes", "n_tokens", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for at in range(0, len(batch), 64):
            some = batch.slice(at, 64)
            new = [x + end for x in encode_texts([t or "" for t in some.column(1).to_pylist()])]
            docs += some.column(0).to_pylist()
            ids += new
            held += sum(map(len, new)) // 4
            if held >= BLOCK_IDS:
                yield block()
                number, docs, ids, held = number + 1, [], [], 0
    if docs:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts, null ones as empty, and write them in ascending doc_id order."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        partial(_blocks, tokenizer=tokenizer, end_id=end_id),
        "part int, block int, doc_ids array<long>, sizes array<long>, n_tokens long, payload binary",
    ).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            begin, doc_ids, sizes, payload = (batch.column(k)[i].as_py() for k in range(4))
            data = decode(payload).tobytes()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts + begin), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: its place among all ids, number of ids and their checksum.

    Places are sums of block sizes: first over the parts, of which there is one per writing
    task, then within each part.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.sum("n").over(earlier).alias("base"))
    own = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce("base", F.lit(0)) + F.coalesce("inside", F.lit(0))
    places = sizes.withColumn("inside", F.sum("n_tokens").over(own)).join(parts, "part").select("part", "block", begin.alias("begin"))
    return (
        blocks.join(places, ["part", "block"])
        .select("begin", "doc_ids", "sizes", "payload")
        .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to a token file and list what is read back."""
    path = job_dir(spark, "token_files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_text(TOKENIZER))
    return read_documents(spark, path)
