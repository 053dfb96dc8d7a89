"""A corpus as compressed token ids on disk, in document order.

Texts are encoded, closed with an end id and written in ascending order of the
document id.  A file row is one block: the ids of whole documents, coded by
``rans`` with one frequency table for the corpus, with the documents' ids and
lengths, checkpoints and a checksum.  The table comes from the counts of all
tokens and lies beside the blocks, so the folder can be read on its own, and
every block on any executor.

Defined results for odd rows: a null or empty text is its end id alone.  Null
document ids come first; equal ones stay next to each other.  An empty table
gives an empty folder that reads back as no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from ipwarden.llm import rans
from ipwarden.llm.bpe import text_batches, tokenizer_of
from ipwarden.llm.tables import column

#: A block closes with the document that brings it to this many ids.
BLOCK_IDS = 1 << 19
END_ID = 2

BLOCK = StructType([
    StructField("part", IntegerType()), StructField("block", IntegerType()),
    StructField("doc_ids", ArrayType(LongType())), StructField("lengths", ArrayType(LongType())),
    StructField("n_tokens", LongType()), StructField("words", BinaryType()),
    StructField("places", BinaryType()), StructField("states", BinaryType()),
    StructField("crc32", LongType())])


def token_counts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> np.ndarray:
    """How often each id occurs in the corpus: one number per vocabulary entry."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_json)
        total = np.zeros(tokenizer.size, np.int64)
        for _, texts in text_batches(batches):
            total += tokenizer.counts(texts)
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = docs.select(column(text).cast("string")).mapInArrow(counted, "id long, n long")
    counts = np.zeros(tokenizer_of(tokenizer_json).size, np.int64)
    for row in rows.groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write(docs: DataFrame, folder: str, tokenizer_json: str, key: str = "doc_id",
          text: str = "text", end_id: int = END_ID) -> None:
    """Encode the texts and write their ids to a new folder."""
    spark = docs.sparkSession
    rows = docs.select(column(key).cast("long").alias("key"), column(text).cast("string").alias("text"))
    counts = token_counts(rows, tokenizer_json)
    counts[end_id] += 1
    table = rans.Table.from_counts(counts)
    spark.createDataFrame([(table.freq.astype("<u4").tobytes(),)], "freq binary").coalesce(
        1).write.parquet(f"{folder}/table")
    shared = spark.sparkContext.broadcast(table.freq)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, codes = tokenizer_of(tokenizer_json), rans.Table(shared.value)
        part, number, size = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        lengths: list[int] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            coded = rans.encode(ids, codes)
            words = coded.words.astype("<u4").tobytes()
            row = {"part": part, "block": number, "doc_ids": keys, "lengths": lengths,
                   "n_tokens": len(ids), "words": words, "places": coded.places.astype("<i8").tobytes(),
                   "states": coded.states.astype("<u8").tobytes(), "crc32": zlib.crc32(words)}
            return pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

        for batch, texts in text_batches(batches):
            ids, begins = tokenizer.encode_all(texts)
            for i, doc in enumerate(batch.column(0).to_pylist()):
                keys.append(doc)
                parts += [ids[begins[i]:begins[i + 1]], np.array([end_id], np.uint32)]
                lengths.append(int(begins[i + 1] - begins[i]) + 1)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, lengths, size, number = [], [], [], 0, number + 1
        if keys:
            yield block()

    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        blocks, BLOCK).write.parquet(f"{folder}/blocks")


ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("words", pa.binary()),
    ("places", pa.binary()), ("states", pa.binary()), ("crc32", pa.int64())])


@lru_cache(maxsize=1)
def _codes(freq: bytes) -> rans.Table:
    return rans.Table(np.frombuffer(freq, "<u4").astype(np.uint64))


def block_ids(row: dict, table: rans.Table) -> np.ndarray:
    """The ids of a block row, after a check of its checksum."""
    if zlib.crc32(row["words"]) != row["crc32"]:
        raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
    coded = rans.Block(row["n_tokens"], np.frombuffer(row["words"], "<u4"),
                       np.frombuffer(row["places"], "<i8"),
                       np.frombuffer(row["states"], "<u8").reshape(-1, rans.LANES))
    return rans.decode(coded, table)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents: doc_id, start, n_tokens and ids (32-bit, little-endian).

    ``start`` counts the ids of all documents before it.
    """
    freq = spark.read.parquet(f"{folder}/table").first()["freq"]
    stored = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = block_ids(row, _codes(freq)).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                begins = np.append(0, np.cumsum(lengths))
                ids = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer((begins * 4).astype(np.int32)), pa.py_buffer(data)])
                same = lambda value: pa.array(np.full(len(lengths), value, np.int32))
                yield pa.record_batch(
                    [same(row["part"]), same(row["block"]), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(begins[:-1]), pa.array(lengths), ids],
                    ["part", "block", "doc_id", "at", "n_tokens", "ids"])

    docs = stored.mapInArrow(
        documents, "part int, block int, doc_id long, at long, n_tokens long, ids binary")
    # running sums over the blocks of a part, and over the parts: few rows each
    in_part = Window.partitionBy("part").orderBy("block")
    sizes = stored.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    places = sizes.withColumn("ran", F.sum("n_tokens").over(in_part) - F.col("n_tokens")).join(
        parts, "part").select("part", "block", (F.col("before") + F.col("ran")).alias("begin"))
    return docs.join(places, ["part", "block"]).select(
        "doc_id", (F.col("begin") + F.col("at")).alias("start"), "n_tokens", "ids")
