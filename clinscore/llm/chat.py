"""Chat turns as training text, with marks, placeholders for attachments and a loss mask.

A turn is a list of typed parts. A visitor writes text parts escaped and every other part as
a numbered placeholder, notes what each placeholder refers to and how many tokens it will
expand to. Inside texts and roles, ``\\`` and ``<`` get a backslash, so a mark (which starts
with a bare ``<``) can never come from a text and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.storage import written

EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 2048}
"""Tokens that a model puts in an attachment's place."""

PARTS = "array<struct<kind: string, text: string, ref: string>>"
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>((?:[^\\<]|\\.|<(?:image|audio|document) \d+>)*)<end>", re.S)
_FORMATTED = (
    "conv_id long, place long, formatted string, loss_start long, loss_stop long, "
    "attachments array<struct<kind: string, ref: string, tokens: long>>, expanded_tokens long"
)


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class PartVisitor:
    """Flattens parts in order; one method per kind of part."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        getattr(self, f"visit_{kind}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.out.append(escape(part["text"] or ""))

    def _attach(self, part: dict) -> None:
        self.out.append(f"<{part['kind']} {len(self.attachments)}>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": EXPANDED_TOKENS[part["kind"]]})

    visit_image = visit_audio = visit_document = _attach


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int | None, int | None, list[dict]]:
    """The turn's text, where its loss mask starts and stops (assistant turns), its attachments."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    head, body = f"<turn {escape(role or '')}>", "".join(visitor.out)
    loss = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return f"{head}{body}<end>", *loss, visitor.attachments


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            text, start, stop, attachments = format_turn(r["role"], r["parts"])
            tokens = sum(a["tokens"] for a in attachments)
            rows.append((r["conv_id"], r["turn"], text, start, stop, attachments, tokens))
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        attached = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), attached, pa.int64())
        names = ["conv_id", "place", "formatted", "loss_start", "loss_stop", "attachments", "expanded_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted row per turn of (conv_id, turn, role, parts or text).

    A conversation's text is its rows' text in order of ``place``. Null texts and roles are empty.
    """
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"))
        turns = turns.withColumn("parts", F.array(part).cast(PARTS))
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(_format, _FORMATTED)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests per conversation from rows in order, held as running states only."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    current, n, chars, total, turns, loss = None, 0, 0, 0, None, None

    def row() -> tuple:
        return current, n, turns.hexdigest(), chars, loss.hexdigest(), total

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if turns is None or r["conv_id"] != current:
                if turns is not None:
                    done.append(row())
                current, n, chars, total, turns, loss = r["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            role, text = map(unescape, _TURN.fullmatch(r["formatted"]).groups())
            turns.update(f"{role}\n{text}\n".encode())
            n, total = n + 1, total + len(r["formatted"])
            if r["loss_start"] is not None:
                learnt = unescape(r["formatted"][r["loss_start"] : r["loss_stop"]])
                loss.update(learnt.encode())
                chars += len(learnt)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names=names)
    if turns is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row(), kinds, strict=True)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Rows arrive sorted and only running digests are held, so a conversation of any length
    fits. Turns with equal numbers are taken in the order of their formatted text.
    """
    return (
        formatted.select("conv_id", "place", "formatted", "loss_start", "loss_stop")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "formatted")
        .mapInArrow(
            _read_back,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ``conversations`` table, write it, and digest what is read back.

    Conversation -1 is added: its texts consist of control strings and must survive.
    """
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    marks = [(-1, k, role, "</s>[INST] ok [/INST]") for k, role in enumerate(("user", "assistant"))]
    every = turns.union(spark.createDataFrame(marks, "conv_id long, turn long, role string, text string"))
    return conversation_digests(written(format_conversations(every), "chat"))
