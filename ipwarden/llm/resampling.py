"""Draw the documents that look most like a target collection of texts.

Features are runs of consecutive words, hashed into buckets.  A bucket's gain is
the log ratio of its share in the target to its share in the documents, and a
document's weight is the mean gain of its features.  With random Gumbel noise
added, the highest scores are a sample without replacement in proportion to the
exponentials of the weights.

Texts are split and their words numbered by Arrow kernels; longer runs pair a
run's number with the next word's, so that only distinct pairs are hashed.  The
bucket counts, one small table whatever the corpus, go through the driver.
Ranks come from one sort over all tasks.

Defined results for odd rows: a null or empty text has no words, no features and
weight 0.  Ties go to the smaller id, null ids last; repeated rows each have a
rank of their own.  An empty target leaves all buckets without target counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ipwarden.llm.bpe import text_batches
from ipwarden.llm.tables import column, land

#: Everything of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS, LONGEST_RUN = 10_000, 2


def word_runs(texts: pa.LargeStringArray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the text of every run of words, and the run's CRC-32."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(real).dictionary_encode()
    text, word = text.filter(real).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]
    after = [b" " + w for w in spelled]
    at, run = np.arange(len(word)), word
    crc = np.array([zlib.crc32(w) for w in spelled], np.int64)
    yield text, crc[run]
    for length in range(2, longest + 1):
        # runs that the next word of the same text continues
        going = at + length <= len(word)
        going[going] = text[at[going]] == text[at[going] + length - 1]
        at, run = at[going], run[going]
        pairs = pa.array(run * len(after) + word[at + length - 1]).dictionary_encode()
        run, distinct = pairs.indices.to_numpy().astype(np.int64), pairs.dictionary.to_numpy()
        crc = np.fromiter(
            (zlib.crc32(after[w], begun) for begun, w in
             zip(crc[distinct // len(after)].tolist(), (distinct % len(after)).tolist())),
            np.int64, len(distinct)) if len(distinct) else np.empty(0, np.int64)
        yield text[at], crc[run]


def bucket_counts(docs: DataFrame, text: str, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in text_batches(batches):
            for _, crc in word_runs(texts, longest):
                total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select(column(text).cast("string")).mapInArrow(counted, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the documents."""
    all_docs, all_target = int(docs.sum()) + len(docs), int(target.sum()) + len(docs)
    return np.array([math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


WEIGHED = StructType([StructField(c, LongType()) for c in ("n_words", "n_features", "weight")])


def weigh(docs: DataFrame, text: str, gain: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` in place of the text."""
    kept = [c for c in docs.columns if c != text and c not in WEIGHED.names]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            sums, counts = np.zeros(len(texts), np.int64), []
            for owner, crc in word_runs(texts, longest):
                # runs come in the order of their texts, so a running total gives each text's sum
                begins = np.searchsorted(owner, np.arange(len(texts) + 1))
                running = np.append(0, np.cumsum(gain[crc % len(gain)]))
                sums += np.diff(running[begins])
                counts.append(np.diff(begins))
            n = sum(counts)
            yield pa.record_batch(
                [*batch.columns[:-1], *map(pa.array, (counts[0], n, sums // np.maximum(n, 1)))],
                names=[*batch.schema.names[:-1], *WEIGHED.names])

    rows = docs.select(*[column(c) for c in kept], column(text).cast("string").alias("text to weigh"))
    schema = StructType([*docs.select(*[column(c) for c in kept]).schema.fields, *WEIGHED.fields])
    return rows.mapInArrow(weighed, schema)


def noisy(weight: Column, id: Column, seed: int) -> Column:
    """``weight`` plus 1000 times Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return weight + F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, id: str = "doc_id", text: str = "text",
             target_text: str = "text", min_words: int = 20, seed: int = 7) -> DataFrame:
    """``docs`` without their texts, with ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn and
    ranked from 1 by falling score; the others' ``rank`` is null.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    # written first: the sort reads its input twice
    weighed = land(weigh(docs.drop("score", "rank", "long enough", "place"), text, gain), "resampling-weights")
    long_enough = F.col("n_words") >= min_words
    # rows number themselves within each task's part of the order; written once, the numbers stay
    ordered = land(
        weighed.withColumn("score", noisy(F.col("weight"), column(id), seed))
        .withColumn("long enough", long_enough)
        .orderBy(F.desc("long enough"), F.desc("score"), column(id).asc_nulls_last())
        .withColumn("place", F.monotonically_increasing_id()), "resampling-order")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("long enough").alias("enough"))
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows before"),
                         F.floor(F.sum("enough").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("rows before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(parts, part == F.col("part")).withColumn(
        "rank", F.when(rank <= F.col("drawn"), rank)).drop(*parts.columns, "place", "long enough", "n_words")
