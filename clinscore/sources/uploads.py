"""Uploaded CSV files stored line by line: parsing, validation and typed records.

An upload table holds ``upload_id, file_name, line_no, line``; line 1 of each upload is
its header. Parsing is a handful of column expressions plus one join of every data line
with its upload's header (a row per upload, so the join's small side grows with the
number of uploads, not their lines; adaptive execution broadcasts it when it is small
and splits a skewed upload otherwise). Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clinscore.schema import FEATURES, LABEL

# A decimal number as written in uploaded files: optional sign, digits with an optional
# fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

MISSING_COLUMN, CELL_COUNT, NOT_NUMBER = "missing_column", "cell_count", "not_number"
MISSING_VALUE, SCORED = "missing_value", "scored"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _cells(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda c: F.trim(c))


def _is_null_cell(c: Column) -> Column:
    return (c == "") | (c == "NA")


def headers(uploads: DataFrame, required) -> DataFrame:
    """One row per upload: file name, trimmed header names and whether it is accepted."""
    h = uploads.where(F.col("line_no") == 1).select(
        "upload_id", "file_name", _cells(_strip_cr(F.col("line"))).alias("header")
    )
    ok = F.lit(True)
    for c in required:
        ok = ok & F.array_contains(F.col("header"), c)
    return h.withColumn("accepted", ok)


def data_lines(uploads: DataFrame) -> DataFrame:
    """Lines after the header that are neither empty nor comments, CR stripped."""
    text = _strip_cr(F.col("line"))
    return uploads.where(F.col("line_no") > 1).select(
        "upload_id", "line_no", text.alias("line")
    ).where((F.col("line") != "") & ~F.col("line").startswith("#"))


def parse_uploads(uploads: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Every data line of every upload, checked against its header.

    Columns: upload_id, line_no, line, upload_ok, reason (null for an accepted line of
    an accepted upload), then the features and the label as doubles. A line is
    rejected for a cell count unlike the header's, then for a non-null cell ('NA' and
    empty cells are null) that is not a decimal number. Cells bind to header names;
    extra columns are dropped.
    """
    required = [*features, label]
    hdr = headers(uploads, required).select("upload_id", "header", "accepted")
    lines = data_lines(uploads).join(hdr, "upload_id")
    # The cells are split once per line, inside a generator, so later filters and
    # projections read them instead of splitting again.
    split = lines.select("*", F.inline(F.array(F.struct(_cells(F.col("line")).alias("cells")))))
    cells = F.col("cells")
    bad_cell = F.exists(cells, lambda c: ~_is_null_cell(c) & ~c.rlike(DECIMAL_PATTERN))
    reason = (
        F.when(~F.col("accepted"), F.lit(MISSING_COLUMN))
        .when(F.size(cells) != F.size("header"), F.lit(CELL_COUNT))
        .when(bad_cell, F.lit(NOT_NUMBER))
    )
    checked = split.select("upload_id", "line_no", "line", "header", "cells", "accepted", reason.alias("reason"))
    ok = F.col("reason").isNull()

    def value(name: str) -> Column:
        cell = F.get(cells, F.array_position(F.col("header"), name).cast("int") - 1)
        return F.when(ok & ~_is_null_cell(cell), cell.cast("double")).alias(name)

    return checked.select(
        "upload_id",
        "line_no",
        "line",
        F.col("accepted").alias("upload_ok"),
        "reason",
        *[value(c) for c in required],
    )


def readings(uploads: DataFrame, features=FEATURES) -> DataFrame:
    """Every data line as an unlabelled reading: upload_id, line_no, status and the features.

    Only the features must be in the header; other cells may hold anything. ``status`` is the
    first thing that keeps a line from being scored, else 'scored'.
    """
    hdr = headers(uploads, features).select("upload_id", "header", "accepted")
    lines = data_lines(uploads).join(hdr, "upload_id", "left")

    def cell(name: str) -> Column:
        c = F.get(F.col("cells"), F.array_position(F.col("header"), name).cast("int") - 1)
        return F.when(~_is_null_cell(c), c)

    # Cells are taken apart once per line, inside a generator.
    split = lines.select("*", F.inline(F.array(F.struct(_cells(F.col("line")).alias("cells")))))
    found = F.struct(*[cell(c).alias(c) for c in features])
    bound = split.select("upload_id", "line_no", "accepted", "header", "cells", F.inline(F.array(found)))
    values = F.array(*features)
    status = (
        F.when(~F.coalesce("accepted", F.lit(False)), MISSING_COLUMN)
        .when(F.size("cells") != F.size("header"), CELL_COUNT)
        .when(F.exists(values, lambda c: F.coalesce(~c.rlike(DECIMAL_PATTERN), F.lit(False))), NOT_NUMBER)
        .when(F.exists(values, lambda c: c.isNull()), MISSING_VALUE)
        .otherwise(SCORED)
    )
    ready = bound.select("upload_id", "line_no", status.alias("status"), *features)
    numbers = [F.when(F.col("status") == SCORED, F.col(c).try_cast("double")).alias(c) for c in features]
    return ready.select(F.col("upload_id").cast("bigint"), F.col("line_no").cast("int"), "status", *numbers)


def accepted_rows(parsed: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Accepted rows of a ``parse_uploads`` result."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("upload_id").cast("bigint"), F.col("line_no").cast("int"), *features, label
    )


def rejected_rows(uploads: DataFrame, parsed: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rejections: a rejected upload's header line, or a rejected line of an accepted upload."""
    required = [*features, label]
    whole = headers(uploads, required).where(~F.col("accepted"))
    header_rows = uploads.where(F.col("line_no") == 1).join(whole.select("upload_id"), "upload_id", "left_semi")
    header_rows = header_rows.select(
        "upload_id", "line_no", _strip_cr(F.col("line")).alias("line"), F.lit(MISSING_COLUMN).alias("reason")
    )
    line_rows = parsed.where(F.col("upload_ok") & F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "line", "reason"
    )
    return header_rows.unionByName(line_rows)


def ingest(uploads: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Accepted rows: upload_id, line_no, the features and the label as doubles."""
    return accepted_rows(parse_uploads(uploads, features, label), features, label)


def rejects(uploads: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """One row per rejection: a rejected upload's header line, or a rejected data line."""
    return rejected_rows(uploads, parse_uploads(uploads, features, label), features, label)


def summary(uploads: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """One status row per upload with counts of data, accepted and rejected lines."""
    required = [*features, label]
    hdr = headers(uploads, required).select("upload_id", "file_name", "accepted")
    parsed = parse_uploads(uploads, features, label)
    counts = parsed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted_lines"),
    )
    j = hdr.join(counts, "upload_id", "left")
    data = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    acc = F.coalesce(F.col("accepted_lines"), F.lit(0)).cast("bigint")
    return j.select(
        "upload_id",
        "file_name",
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        data.alias("data_lines"),
        acc.alias("accepted_lines"),
        (data - acc).alias("rejected_lines"),
    )


def upload_lines(uploads: DataFrame, upload_id: int) -> DataFrame:
    """One upload's lines, CR stripped, empty lines dropped."""
    return uploads.where(F.col("upload_id") == upload_id).select(
        "line_no", _strip_cr(F.col("line")).alias("line")
    ).where(F.col("line") != "")


def read_upload(uploads: DataFrame, upload_id: int) -> DataFrame:
    """One uploaded file as a table with its header, each column's type inferred.

    Header names are trimmed; cells bind by position and are trimmed; 'NA' and empty
    cells are null; short lines are padded with nulls and extra cells dropped. A column
    whose non-null cells all parse as decimal numbers is a double, otherwise a string of
    the cells as written. The header row (one short string) and one row of type flags are
    the only things the driver reads.
    """
    lines = upload_lines(uploads, upload_id)
    head = lines.where(F.col("line_no") == 1).select(_cells(F.col("line")).alias("h")).first()
    if head is None:
        raise ValueError(f"upload {upload_id} has no header line")
    names = list(head["h"])
    body = lines.where(F.col("line_no") > 1).select("line_no", _cells(F.col("line")).alias("_c"))

    def cell(i: int) -> Column:
        c = F.get(F.col("_c"), i)
        return F.when(~_is_null_cell(c), c)

    flags = body.agg(
        *[F.bool_and(cell(i).isNull() | cell(i).rlike(DECIMAL_PATTERN)).alias(f"n{i}") for i in range(len(names))]
    ).first()
    out = []
    for i, n in enumerate(names):
        numeric = flags[f"n{i}"] is not False
        out.append((cell(i).cast("double") if numeric else cell(i)).alias(n))
    return body.select(F.col("line_no").cast("int"), *out)


def text_columns(uploads: DataFrame) -> DataFrame:
    """Per upload, the positions (from 0) of columns with a cell that is no number.

    Only such cells become rows, and they are counted out per task before the shuffle.
    """
    body = uploads.where(F.col("line_no") > 1).select("upload_id", F.posexplode(_cells(_strip_cr(F.col("line")))).alias("at", "cell"))
    texts = body.where(~_is_null_cell(F.col("cell")) & ~F.col("cell").rlike(DECIMAL_PATTERN))
    return texts.groupBy("upload_id").agg(F.collect_set("at").alias("texts"))


def read_cells(uploads: DataFrame) -> DataFrame:
    """Every upload as a file of its own, in long form: one row per line and header column.

    Files may have different headers. A column is 'double' if all its non-null cells are decimal
    numbers, else 'string', decided per file. ``text`` is the trimmed cell; 'NA' and empty cells are
    null, short lines are padded with nulls and extra cells dropped. ``number`` is set in 'double'
    columns only. Empty lines are skipped; an upload without a header line has no rows.
    """
    head = uploads.where(F.col("line_no") == 1).select("upload_id", _cells(_strip_cr(F.col("line"))).alias("names"))
    typed = head.join(text_columns(uploads), "upload_id", "left").select(
        "upload_id",
        F.transform(
            "names",
            lambda name, i: F.struct(
                name.alias("column_name"),
                F.when(F.coalesce(F.array_contains("texts", i), F.lit(False)), "string").otherwise("double").alias("column_type"),
            ),
        ).alias("columns"),
    )
    lines = uploads.where(F.col("line_no") > 1).select("upload_id", "line_no", _strip_cr(F.col("line")).alias("line"))
    cells = lines.where(F.col("line") != "").select("upload_id", "line_no", _cells(F.col("line")).alias("cells"))
    rows = cells.join(typed, "upload_id").select("upload_id", "line_no", "cells", F.posexplode("columns").alias("at", "column"))
    cell = F.get("cells", F.col("at"))
    found = rows.select("upload_id", "line_no", "at", "column.*", F.when(~_is_null_cell(cell), cell).alias("text"))
    return found.select(
        F.col("upload_id").cast("bigint"),
        F.col("line_no").cast("int"),
        (F.col("at") + 1).alias("position"),
        "column_name",
        "column_type",
        "text",
        F.when(F.col("column_type") == "double", F.col("text").try_cast("double")).alias("number"),
    )
