"""Readers for the landed tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Reads are lazy and columnar: Catalyst
prunes the columns and pushes filters a query needs down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from a table folder."""
    return spark.read.parquet(table_path(data_dir, name))
