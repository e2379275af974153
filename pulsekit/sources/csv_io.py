"""Headered CSV as an exchange format that round-trips every value exactly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.sources.tables import Tables
from pulsekit.schemas import TABLE_SCHEMAS

# Options under which written text reads back unchanged: spaces (U+00A0 too)
# are kept, quotes are doubled, and timestamps keep their microseconds. A null
# is written as nothing and an empty string as "" (Spark's defaults).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as headered CSV files under ``path``, replacing earlier output there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On reading, an unquoted empty field becomes this marker and then null, while
# a quoted empty field stays an empty string; with the default marker "" the
# reader would turn both into null.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headered CSV with a declared schema, failing on any malformed line."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One boolean row: do the two frames hold the same rows as multisets?

    Copies on the left count up and copies on the right count down, so each
    frame is shuffled once.
    """
    both = left.select(F.struct("*").alias("row"), F.lit(1).alias("n")).union(right.select(F.struct("*").alias("row"), F.lit(-1).alias("n")))
    return both.groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0").select((F.count("*") == 0).alias("same_rows"))


def write_and_read_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as headered CSV under ``path`` (replacing it) and reads it back with its schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def read_csv_tables(spark: SparkSession, folder: str) -> Tables:
    """Reads ``folder/<table>`` CSV folders of the three tables with their declared schemas."""
    base = folder.rstrip("/")
    return Tables(**{name: read_csv(spark, f"{base}/{name}", schema) for name, schema in TABLE_SCHEMAS.items()})


def csv_round_trip(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Writes each table as CSV under ``out_dir/<table>`` and compares what reads back.

    Returns ``table_name, n_rows, same_rows`` per table.
    """
    base = out_dir.rstrip("/")
    items = list(tables.as_dict().items())
    # The three tables are independent; their write jobs run concurrently.
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for future in [pool.submit(write_csv, df, f"{base}/{name}") for name, df in items]:
            future.result()
    parts = []
    for name, df in items:
        back = read_csv(spark, f"{base}/{name}", TABLE_SCHEMAS[name])
        parts.append(
            back.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", same_rows(df, back).scalar().alias("same_rows")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
