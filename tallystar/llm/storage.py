"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder, and read from there.

    Later steps read the files, so lost executors cost no more than their own
    tasks and expensive columns are computed once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
