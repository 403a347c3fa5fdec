"""JSON payloads of the record topic: decoding, validation and encoding as column jobs.

A message value is UTF-8 JSON text holding one object with the measurements. Decoding
is one JVM-side ``from_json`` per row; nothing passes through Python. The same
expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from clinscore.schema import FEATURES

_CORRUPT = "_corrupt"

# Reasons a message cannot be scored, in the order they are checked.
EMPTY, CORRUPT, MISSING_FIELD, NOT_FINITE = "empty", "corrupt", "missing_field", "not_finite"


def _parse(text: Column, features) -> Column:
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in features] + [T.StructField(_CORRUPT, T.StringType())]
    )
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
    return F.from_json(text, schema, options)


def _one_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value.

    The parser ignores what follows a value, so the text is put in an array before a
    digest of itself, which no text can anticipate; both must come out.
    """
    digest = F.md5(text)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == digest), F.lit(False))


def _ends_with_object(text: Column) -> Column:
    """Whether the text starts with ``{`` and its only ``}`` is its last character.

    If an object can be read from such a text, nothing follows it. Most messages are of this kind, and
    this is far cheaper than ``_one_value``.
    """
    return F.startswith(text, F.lit("{")) & (F.instr(text, "}") == F.char_length(text))


def _quoted_number(text: Column, value: Column, name: str) -> Column:
    """Whether a field that parsed as NaN or infinite is in fact a string such as ``"NaN"``.

    Only then is the field read again, with its JSON type kept.
    """
    odd = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    typed = F.from_json(text, T.StructType([T.StructField(name, T.VariantType())])).getField(name)
    return F.coalesce(odd & (F.schema_of_variant(typed) == "STRING"), F.lit(False))


def payload_text(value: str | Column = "value") -> Column:
    """The value as text; invalid UTF-8 bytes become U+FFFD; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def with_parsed(df: DataFrame, features=FEATURES, value: str = "value") -> DataFrame:
    """The input plus ``_status`` and ``_parsed``, the JSON parsed once per row.

    status is 'empty' (null or no bytes), 'corrupt' (invalid UTF-8, not one JSON object,
    or a feature holding a string, boolean, object or array) or 'ok'. Parsed fields are
    the JSON numbers under exactly their names, as doubles (NaN kept); absent or JSON
    null gives null. The parse sits in a generator, so filters on the status or the
    fields read its output instead of copying the parse into their own conditions.
    """
    v = F.col(value)
    text = v.cast("string")
    probe = F.struct(
        (v.isNull() | (F.octet_length(v) == 0)).alias("_empty"),
        (F.coalesce(F.is_valid_utf8(text), F.lit(False)) & F.when(_ends_with_object(text), True).otherwise(_one_value(text))).alias("_whole"),
        _parse(text, features).alias("_parsed"),
    )
    staged = df.select("*", F.inline(F.array(probe)))
    quoted = F.lit(False)
    for c in features:
        quoted = quoted | _quoted_number(text, F.col("_parsed").getField(c), c)
    status = (
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(~F.col("_whole") | F.col("_parsed").isNull(), F.lit(CORRUPT))
        .when(F.col("_parsed").getField(_CORRUPT).isNotNull() | quoted, F.lit(CORRUPT))
        .otherwise(F.lit("ok"))
    )
    return staged.select(*df.columns, status.alias("_status"), "_parsed")


def decode_payloads(df: DataFrame, features=FEATURES, value: str = "value", keep=("topic", "partition", "offset")) -> DataFrame:
    """Decoded features and a status per message; features are null unless status is 'ok'."""
    d = with_parsed(df.select(*keep, value), features, value)
    ok = F.col("_status") == "ok"
    return d.select(
        *keep,
        *[F.when(ok, F.col("_parsed").getField(c)).alias(c) for c in features],
        F.col("_status").alias("status"),
    )


def conform_messages(df: DataFrame, features=FEATURES, value: str = "value", keep=("topic", "partition", "offset")) -> DataFrame:
    """Bind message fields to the feature schema by exact name, field by field.

    A field holding a number gives its double; a string, boolean, object, array, JSON
    null or an absent field gives null, without touching the other fields. A value that
    is null, empty, invalid UTF-8 or not one JSON object gives null everywhere.
    """
    v = F.col(value)
    text = v.cast("string")
    whole = F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & _one_value(text)
    parsed = _parse(text, features)
    return df.select(*keep, *[F.when(whole & ~_quoted_number(text, parsed.getField(c), c), parsed.getField(c)).alias(c) for c in features])


def rejection_reason(status: Column, features=FEATURES, parsed: Column | None = None) -> Column:
    """First reason a decoded message cannot be scored, or null when it is valid."""
    fields = [parsed.getField(c) if parsed is not None else F.col(c) for c in features]
    missing = F.lit(False)
    not_finite = F.lit(False)
    for x in fields:
        missing = missing | x.isNull()
        not_finite = not_finite | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (
        F.when(status == EMPTY, F.lit(EMPTY))
        .when(status == CORRUPT, F.lit(CORRUPT))
        .when(missing, F.lit(MISSING_FIELD))
        .when(not_finite, F.lit(NOT_FINITE))
    )


def with_validation(df: DataFrame, features=FEATURES, value: str = "value") -> DataFrame:
    """The input with the decoded features and ``reason`` (null for a valid message).

    Validation runs before any model sees a row, so one bad message never fails a
    batch; ``valid`` and ``rejected`` split the result.
    """
    d = with_parsed(df, features, value)
    reason = rejection_reason(F.col("_status"), features, F.col("_parsed"))
    return d.select(
        *df.columns,
        *[F.col("_parsed").getField(c).alias(c) for c in features],
        reason.alias("reason"),
    )


def sorted_out(df: DataFrame, features=FEATURES, keep=("topic", "partition", "offset"), value: str = "value") -> DataFrame:
    """``with_validation`` for storing: the features, the reason, and the value of rejected messages only."""
    checked = with_validation(df.select(*keep, value), features, value)
    return checked.withColumn(value, F.when(F.col("reason").isNotNull(), F.col(value)))


def valid(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame, keep=("topic", "partition", "offset"), value: str = "value") -> DataFrame:
    """Rejected messages with their payload as text and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        *keep, payload_text(value).alias("payload"), "reason"
    )


def _json_safe(df: DataFrame, c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)
    return F.col(c)


def encode_json(df: DataFrame, cols=None) -> Column:
    """A JSON object of the given columns (all by default), nulls written out, as UTF-8 bytes.

    NaN, which JSON lacks, is written null. Timestamps are ISO-8601 in UTC with
    microseconds. Integer columns stay JSON integers and doubles are JSON numbers.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    body = F.struct(*[_json_safe(df, c, types[c]) for c in cols])
    text = F.to_json(
        body,
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        },
    )
    return F.encode(text, "UTF-8")
