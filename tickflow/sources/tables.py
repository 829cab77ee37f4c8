"""Readers for the tick tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the tick tables (``stored_ticks``, ``delivery_records`` ...)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def stored_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_ticks")


def delivery_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_records")


def wire_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wire_quotes")


def instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instruments")


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist")


def tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tool_calls")
