"""CSV files on any Spark file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from clinscore.storage import path_exists


def read_csv(spark: SparkSession, path: str | None, default: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """A CSV file (or folder of files) with a header: the given path, or ``default`` if none is given.

    A given path that does not exist is an error.

    Without a schema, types are inferred (integers and decimals mixed in one column
    become doubles). 'NA' is read as null. With a schema, the header must name the
    schema's columns, so a reordered or renamed file fails instead of binding by position.
    """
    chosen = path or default
    if not chosen or not path_exists(spark, chosen):
        raise FileNotFoundError(f"no CSV file at {chosen!r}")
    r = spark.read.option("header", "true").option("nullValue", "NA")
    if schema is not None:
        r = r.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    else:
        r = r.option("inferSchema", "true")
    return r.csv(chosen)
