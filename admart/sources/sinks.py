"""Day-partitioned sinks that replace only the days present in the data, or add to them.

Writes use dynamic partition overwrite, so rerunning a day replaces exactly
that day and leaves every other day untouched. A day with no output rows is
not touched either, so a write returns the days it wrote, and readers of its
result leave out partitions of earlier runs.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.model import DAY
from admart.sources.tables import validate_columns


def write_partitions(df: DataFrame, path: str, day: str = DAY) -> list[str | None]:
    """Write ``df`` under ``path`` partitioned by day, replacing only the days it holds; returns those days.

    The rows are spread over writer tasks by day first; adaptive execution
    splits a large day over several tasks, so a big day never lands in a
    single task while small days still give few files. Otherwise every task
    would write a file for each day, and all later reads would open them.
    The days are gathered during the write. An empty day is stored as null.
    """
    stored_day = F.nullif(F.col(day), F.lit(""))
    days = [F.collect_set(stored_day).alias("days"), F.max(stored_day.isNull()).alias("has_null")]
    written = Observation()
    out = df.observe(written, *days).hint("rebalance", day)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(path)
    )
    try:
        found = written.get
    except Py4JJavaError:
        # A plan found to be empty before it ran is not observed.
        found = df.agg(*days).first().asDict()
    return sorted(found["days"]) + ([None] if found["has_null"] else [])


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """Days that have a partition under ``path``; none if nothing is stored there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(place)] if store.exists(place) else []
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{DAY}="))


def empty_days(df: DataFrame, path: str, days: list[str]) -> None:
    """Overwrite the partitions of ``days`` under ``path`` with no rows; ``df`` gives the table's columns."""
    nothing = df.sparkSession.createDataFrame([], df.drop(DAY).schema)
    for day in days:
        nothing.write.mode("overwrite").parquet(f"{path}/{DAY}={day}")


WRITE_MODES = ("overwrite", "append")


def create_table(df: DataFrame, table: str, location: str | None) -> None:
    """Create a catalog table partitioned by day; days that lie at ``location`` already are part of it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    place = " LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'")) if location else ""
    df.sparkSession.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{DAY}`){place}")
    if location and stored_days(df.sparkSession, location):
        df.sparkSession.catalog.recoverPartitions(table)


def load_table(df: DataFrame, table: str, mode: str = "overwrite", location: str | None = None) -> DataFrame:
    """Load ``df`` into the catalog table ``table``, partitioned by day, and return the whole table.

    ``overwrite`` replaces exactly the days that ``df`` holds, ``append`` adds
    its rows to them. Columns are matched by name. A table that does not exist
    is created, at ``location`` if given. An unknown mode, a table that is not
    partitioned by day, or columns that differ from the table's fail before
    anything is written.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, got {mode!r}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if [c.name for c in spark.catalog.listColumns(table) if c.isPartition] != [DAY]:
            raise ValueError(f"{table} is not partitioned by {DAY}")
        validate_columns(df.schema, spark.table(table).schema, table)
    else:
        create_table(df, table, location)
    rows = df.select(*spark.table(table).columns).hint("rebalance", DAY)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=mode == "overwrite")
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return spark.table(table)


def read_partitions(
    spark: SparkSession, path: str, schema: T.StructType, days: list[str | None] | None = None
) -> DataFrame:
    """Read a day-partitioned folder back with its declared schema (the day stays text), or only the ``days`` given."""
    if days == []:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if days is None:
        return table
    wanted = F.col(DAY).isin([d for d in days if d is not None])
    return table.where(wanted | F.col(DAY).isNull() if None in days else wanted)
