"""From raw documents to token files for training, in stages that each read what the one before has kept.

Every stage is a function of (spark, docs, source folder). All but the last
return documents with the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import decontamination, language_id, mixing, simhash, token_files
from tallystar.llm.storage import stored
from tallystar.session import fresh_folder
from tallystar.sources.extract import read_table

VOCABULARY, END_ID = "word_bpe_49k.json", 1


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents written in a language; empty ones and those without letters go."""
    model = language_id.train(docs)
    return docs.withColumn("_found", language_id.language_of(model)).where("not _found.ambiguous").drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group whose fingerprints link."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    items = decontamination.items_in(docs, read_table(spark, source_dir, "benchmark"))
    return docs.where(F.size(items) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Whole documents as often as the mix takes them; the last one of a source is left out if that ends nearer its target."""
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("id"), mixing.word_count("text").alias("size"))
    mixed = mixing.mix(rows, "size", mixing.five_two_one, key="id")
    return mixed.where(2 * F.col("words") >= F.col("size")).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token files' rows: ids and place of every document, with its other columns.

    Files keep the order in which the documents are stored, as the mix has
    shuffled them: by file name, then place in the file.
    """
    path = fresh_folder(spark, "tokens")
    placed = docs.withColumn("_place", F.struct("_metadata.file_name", "_metadata.row_index"))
    token_files.write_tokens(placed, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), END_ID, key="_place")
    return token_files.read_tokens(spark, path).drop("_place")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
