"""Readers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Cuts lineage: a lost executor costs a reread, not a recomputation of everything before.
    Each call writes a folder of its own.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet, so that extra columns never clash."""
    taken = {c.lower() for c in df.columns}
    name = f"__{wanted}"
    while name.lower() in taken:
        name += "_"
    return name
