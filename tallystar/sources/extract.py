"""Reading sales extracts.

An extract is a table of text columns, one row per data line of a delivered
file, plus the columns that give file order. It comes either as a table
(Parquet) already parsed, or as raw CSV files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.schema import FILE_ORDER, REQUIRED_COLUMNS

# Tokens read as null in CSV extracts.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table of the source folder by name."""
    return spark.read.parquet(table_path(source_dir, name))


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed sales extract: 22 text columns plus file-order columns."""
    return read_table(spark, source_dir, "sale_extract").select(*REQUIRED_COLUMNS, *FILE_ORDER)


def null_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the standard null tokens by null in the given text columns."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return df.withColumns({c: F.when(~F.array_contains(tokens, F.col(c)), F.col(c)) for c in columns})


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """CSV extract files of a folder parsed by each file's own header.

    Lines come from a splittable text scan: file order is the file block
    followed by the row order within the task reading it, and each block is
    one chunk of the running sums that assemble records, so a large file is
    read and parsed by many tasks. Files with different column orders or
    missing columns are read correctly. A file may also be a folder
    ``file_name=<name>`` below ``folder``, as Spark's partitioned writes leave it.
    """
    from tallystar.sources.csv_text import parse_extract_text, records

    text = spark.read.text(folder)
    lines = text.select(
        F.col("file_name").cast("string") if "file_name" in text.columns else F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    recs = records(lines, order=["block", "row"], chunk="block")
    return parse_extract_text(lines, recs)
