"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.session import fresh_dir
from shoplane.sources import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a table folder, read by Spark with the columns it has."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    That cuts the lineage, survives a lost executor, and tells the optimizer
    the table's true size, so it broadcasts a join side only if that is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
