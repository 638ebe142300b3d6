"""Token ids as Parquet files that can be read in part.

One row per document, in order of its key. Ids are a list column behind a
dictionary, as a vocabulary is small; keys and offsets are delta-encoded. Row
groups are of a set size and pages have an index, so a reader can take a few
documents, or the other columns without the tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.session import arrow_rows, fresh_folder
from tallystar.sources.extract import read_table

#: Words whose ids a task remembers before it forgets those it has not met since the last time; this bounds its memory.
REMEMBERED_WORDS = 300_000
#: Documents that a task encodes at once.
ROWS_AT_ONCE = 1000
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Letters and then punctuation other than an apostrophe, which may begin a token like 's.
ENDED_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@[-`{-~]+)").fullmatch
ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xDF, 0x100))))


class WordIds(dict):
    """The ids of words as bytes; a word met for the first time is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.earlier = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            parts = None if word.isalpha() else ENDED_WORD(word)  # punctuation after letters is tokens of its own
            ids = self[parts[1]] + self[parts[2]] if parts else self.encode(word)
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Drop the words that were not looked up since the last time."""
        self.earlier = dict(self)
        self.clear()


class WordEncoder:
    """Encodes texts word by word where the vocabulary allows it, remembering the ids of words it has met.

    A tokenizer that drops white space never joins characters across a space, so
    the ids of a text are those of its space-separated parts in a row. Any other
    tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = all(self._ids(text) == b"".join(map(self._ids, parts)) for text, parts in (
            ("It's  a\n b (c)", ("It's", "a", "b", "(c)")), ("Word,", ("Word", ",")), ("Word.", ("Word", ".")), ("Ça#_?!", ("Ça", "#_?!"))))
        before = self.tokenizer.pre_tokenizer
        self.as_read = {ord(c): before.pre_tokenize_str(c)[0][0] for c in ACCENTED} if before and self.by_word else {}
        self.tokenize = self.tokenizer.model.tokenize  # each look at .model makes a new object
        plain = self.by_word and all(self._word_ids(w) == self._ids(w) for w in ("Word", "tokenizers", "Qzxjkvbw", "ÊTRE", "größe", "Ñandúçyÿ"))
        self.ids = WordIds(self._word_ids if plain else self._ids)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """The ids of a word: if it has Latin letters only, straight from the model, without normalising and splitting."""
        if not LATIN_WORD(word):
            return self._ids(word)
        low = word.lower()
        return array("I", [t.id for t in self.tokenize(low if low.isascii() else low.translate(self.as_read))]).tobytes()

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Little-endian 32-bit ids of each text and the end id."""
        end = np.uint32(end_id).tobytes()
        if not self.by_word:
            got = self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            return [array("I", g.ids).tobytes() + end for g in got]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.forget()
        ids_of = self.ids.__getitem__
        return [b"".join(map(ids_of, (t or "").replace("\n", " ").split(" "))) + end for t in texts]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer, kept for the next tasks of the same worker."""
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
                 row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write the documents' token ids to a new folder, in ascending order of ``key`` over its files.

    Columns: those of ``docs`` but the text, then ids, n_tokens, and block and
    block_start, which place the document among all ids: block numbers the
    file, block_start counts the ids before it in there. Columns of ``docs``
    with these names are replaced. Null texts count as empty; every document
    ends with ``end_id``; null keys come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    own = {"ids": T.ArrayType(T.IntegerType(), False), "n_tokens": T.LongType(), "block": T.IntegerType(), "block_start": T.LongType()}
    kept = [c for c in docs.columns if c != text and c not in own]
    order = [F.col(key), F.xxhash64(text)]
    ordered = docs.select(*kept, text).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("block", F.spark_partition_id())
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, t) for c, t in own.items()])

    def encode(batches):
        encoder, before = encoder_for(tokenizer), 0
        for b in batches:
            if b.num_rows:
                ids = encoder.encode(b.column(text).to_pylist(), end_id)
                n = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(n)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                made = [lists, pa.array(n), b.column("block"), pa.array(before + ends - n)]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([b.column(c) for c in kept] + made, names=schema.names)

    options = {
        "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes,
        "parquet.enable.dictionary": "true", **{f"parquet.enable.dictionary#{c}": "false" for c in (key, "n_tokens", "block_start")},
    }
    with arrow_rows(docs.sparkSession, ROWS_AT_ONCE):
        ordered.mapInArrow(encode, schema).write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each."""
    rows = spark.read.parquet(path)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(F.broadcast(blocks.select("block", before.alias("_before"))), "block").withColumn("start", F.col("_before") + F.col("block_start")).drop("_before")


def checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of each row, from its ids."""

    def add(batches):
        for b in batches:
            lists = b.column("ids")
            values, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[i:j]) for i, j in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([b.column(key), b.column("start"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                                             names=[key, "start", "n_tokens", "ids_crc32"])

    schema = T.StructType([tokens.schema[key], *(T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32"))])
    return tokens.select(key, "start", "ids").mapInArrow(add, schema)


def encode_documents(spark: SparkSession, source_dir: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each one's ids.

    The vocabulary file is looked for in the folder that TOKENIZER_DIR names.
    """
    path = fresh_folder(spark, "tokens")
    write_tokens(read_table(spark, source_dir, "documents").select("doc_id", "text"), path, os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), end_id)
    return checksums(read_tokens(spark, path))
