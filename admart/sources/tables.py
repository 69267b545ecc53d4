"""Scans of the input tables by declared column names and types.

Inputs are read with their declared schema, never an inferred one, after the
file's own schema has been checked: a missing column or a column of another
type fails the load before any row is read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.model import DAY, TABLE_SCHEMAS


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _by_day_folders(df: DataFrame) -> bool:
    """Whether the files lie in one folder per day, so that the day comes from their path."""
    return any(f"/{DAY}=" in path for path in df.inputFiles()[:1])


def _same_type(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == wanted


def validate_columns(found: T.StructType, wanted: T.StructType, what: str = "table") -> None:
    """Raise ValueError when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in wanted.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one input table by its declared columns, in declared order.

    The table is a Parquet file or a folder of files, also one with a folder
    per day (``bdp_day=...``). ``data_dir`` may name a catalog database instead.

    The file schema is checked first (a footer read, no data), then the scan
    projects exactly the declared columns so that column pruning and filter
    pushdown reach the Parquet reader.
    """
    wanted = schema or TABLE_SCHEMAS[name]
    if "/" not in data_dir and spark.catalog.tableExists(f"{data_dir}.{name}"):
        df = spark.table(f"{data_dir}.{name}")
    else:
        df = spark.read.parquet(table_location(data_dir, name))
        if DAY in df.columns and not _same_type(df.schema[DAY].dataType, T.StringType()) and _by_day_folders(df):
            # A day taken from a folder's name is read as text, so that filters on it choose folders.
            as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name == DAY else f for f in df.schema.fields])
            df = spark.read.schema(as_text).parquet(table_location(data_dir, name))
    validate_columns(df.schema, wanted, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])


def scan_project(spark: SparkSession, data_dir: str, name: str, exprs: list[str]) -> DataFrame:
    """Scan a table and project a list of SQL expressions."""
    return read_table(spark, data_dir, name).selectExpr(*exprs)


def read_delimited_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\x01",
    null_value: str = "\\N",
    line_sep: str = "\n",
) -> DataFrame:
    """Read Hive-style delimited text: one record per line, fields split by ``sep``, ``null_value`` for null.

    Lines are read as they are (a carriage return or spaces stay part of the
    last field, empty fields stay empty strings) and split with Spark's
    built-in ``split``; a line with fewer fields than the schema gets nulls
    for the missing ones and extra fields are ignored. Fields are cast to the
    schema's types with ``try_cast``, so a malformed value becomes null.
    Partition columns found in the folder layout (``name=value``) are kept
    after the schema's columns.
    """
    raw = spark.read.option("lineSep", line_sep).text(path)
    fields = F.split(F.col("value"), re.escape(sep), -1)
    partition_cols = [c for c in raw.columns if c != "value"]
    cols = []
    for i, f in enumerate(schema.fields):
        text = F.try_element_at(fields, F.lit(i + 1))
        value = F.when(text != F.lit(null_value), text)
        cols.append((value if isinstance(f.dataType, T.StringType) else value.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols, *[F.col(c) for c in partition_cols if c not in schema.fieldNames()])
