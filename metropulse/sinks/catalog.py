"""Loaded tables in Spark's catalog: dropped, created with declared columns, and profiled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metropulse.sinks.tables import publish


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def rebuild_tables(
    spark: SparkSession, database: str, folder: str, loads: Mapping[str, tuple[T.StructType, DataFrame]]
) -> None:
    """Drop the tables of ``database`` named in ``loads`` and create them anew with their declared columns and rows.

    All rows are written first, each table into a new version under ``folder``:
    if a load fails, no table is touched and the old ones stay readable. The
    new tables point to the new files, so nothing of an older table is left in them.
    """
    locations = {}
    for name, (schema, rows) in loads.items():
        typed = rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])
        locations[name] = f"{folder}/{name}/{publish(spark, typed, f'{folder}/{name}')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION '{folder}/{database}.db'")
    for name, (schema, _) in loads.items():
        table = _quoted(database, name)
        columns = ", ".join(f"{_quoted(field.name)} {field.dataType.simpleString()}" for field in schema)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{locations[name]}'")


def profile_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One row per column of a table: its place, type, the table's rows and how many of them fill it.

    One pass over the table; an empty one gives its columns with zero counts.
    """
    table = spark.table(_quoted(database, name))
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows"), F.col(f"c{i}").alias("filled"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def profile_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(spark, database, name) for name in names])
