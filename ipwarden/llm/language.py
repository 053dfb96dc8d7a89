"""Language identification by fusing text, declared tag, address suffix and host.

Each text gets a likelihood per language from hashed character trigrams, whose
frequencies are counted over all documents that declare a language.  The other
evidence enters by Bayes' rule: how often a declared tag goes with each language,
and how the languages are spread on the document's host.  Hosts with few
documents lean on their address suffix, and suffixes on the whole corpus.  These
tables come from grouped sums of the text-only posteriors, so every document
counts and no declaration has to be right.

A background model of evenly spread trigrams stands for text in no known
language; documents that it explains best, or whose best language stays under
``MIN_CONFIDENCE``, are rejected.

Defined results for odd rows: texts without letters (null, empty, digits only)
have no language and are rejected.  A null host or tag is no evidence.  Repeated
rows are judged alike.  Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ipwarden.llm.bpe import text_batches, text_buffer
from ipwarden.llm.tables import column, land

LANGUAGES = ("de", "en", "es", "fr")
MIN_CONFIDENCE = 0.5
TRIGRAM_BITS = 14
BATCH_BYTES = 2 << 20
#: Documents that a parent table weighs as much as in its child.
PRIOR_WEIGHT = 20.0
#: Letters' logarithms count this much: neighbouring trigrams are not independent.
TEXT_WEIGHT = 0.3

RESULTS = ("language", "confidence", "kept")


def trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes from each place on, letters in lower case."""
    lower = np.where((data > 64) & (data < 91), data + 32, data).astype(np.uint32)
    # digits, punctuation and white space all count as one separator
    lower[((data < 65) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128)))] = 32
    mixed = lower[:-2] * np.uint32(0x9E3779B1) + lower[1:-1] * np.uint32(0x85EBCA77) + lower[2:] * np.uint32(
        0xC2B2AE3D)
    mixed >>= np.uint32(32 - TRIGRAM_BITS)
    mixed[(lower[:-2] == 32) & (lower[1:-1] == 32)] = 1 << TRIGRAM_BITS  # no letters: no evidence
    mixed[(lower[1:-1] == 32) & (lower[2:] == 32)] = 1 << TRIGRAM_BITS
    return mixed


def count_trigrams(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Trigram counts per declared language: a table of fixed size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), (1 << TRIGRAM_BITS) + 1), np.int64)
        for batch, texts in text_batches(batches, BATCH_BYTES):
            tags = batch.column(0).to_numpy(zero_copy_only=False)
            for i, language in enumerate(languages):
                data, _ = text_buffer(texts.filter(pa.array(tags == language)))
                if len(data) > 2:
                    total[i] += np.bincount(trigrams(data), minlength=total.shape[1])
        i, bucket = np.nonzero(total)
        yield pa.record_batch([pa.array(i), pa.array(bucket), pa.array(total[i, bucket])], ["i", "bucket", "n"])

    counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    rows = docs.where(F.col("declared").isin(*languages)).select("declared", "text").mapInArrow(
        counted, "i long, bucket long, n long").groupBy("i", "bucket").agg(F.sum("n").alias("n"))
    for row in rows.where(F.col("bucket") < 1 << TRIGRAM_BITS).collect():
        counts[row["i"], row["bucket"]] = row["n"]
    return counts


def likelihoods(counts: np.ndarray) -> np.ndarray:
    """Logarithms by trigram (last row: no evidence) and language (last: background)."""
    size = counts.shape[1]
    smooth = counts + 0.5
    table = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    table = np.vstack([table, np.full(size, -np.log(size))]).T
    return np.vstack([table, np.zeros(table.shape[1])]).astype(np.float32)


def text_scores(texts: pa.LargeStringArray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log likelihood per text and language, and how many trigrams each text has."""
    data, ends = text_buffer(texts)
    scores, n = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), np.int64)
    if len(data) < 3:
        return scores, n
    buckets = trigrams(data)
    first, last = ends[:-1], np.maximum(ends[:-1], ends[1:] - 2)
    known = np.append(0, np.cumsum(buckets < 1 << TRIGRAM_BITS))
    n = known[last] - known[np.minimum(first, last)]
    for i in range(table.shape[1]):
        sums = np.append(0, np.cumsum(table[buckets, i], dtype=np.float64))
        scores[:, i] = (sums[last] - sums[first]) * TEXT_WEIGHT
    return scores, n


def posterior(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of the languages, with the parent's shares as ``PRIOR_WEIGHT`` documents."""
    total = F.aggregate(counts, F.lit(PRIOR_WEIGHT), lambda a, x: a + x)
    return F.zip_with(counts, parent, lambda n, p: (n + p * PRIOR_WEIGHT) / total)


def identify(docs: DataFrame, text: str = "text", declared: str | None = "lang",
             host: str | None = "source", languages: tuple[str, ...] = LANGUAGES,
             min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``docs`` with ``language``, ``confidence`` and ``kept``."""
    names = [c for c in docs.columns if c not in RESULTS]
    none = F.lit(None).cast("string")
    site = F.lower(column(host).cast("string")) if host else none
    rows = docs.select(
        F.struct(*[column(c) for c in names if c != text]).alias("doc"), site.alias("host"),
        # the part after the last dot of the host, if it has one
        F.when(F.instr(site, ".") > 0, F.substring_index(site, ".", -1)).alias("suffix"),
        (F.lower(F.substring(column(declared).cast("string"), 1, 2)) if declared else none).alias("declared"),
        column(text).cast("string").alias("text"))
    table = likelihoods(count_trigrams(rows, languages))
    n = len(languages)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, BATCH_BYTES):
            scores, found = text_scores(texts, table)
            shares = posterior(scores)[:, :n] * (found > 0)[:, None]
            yield pa.record_batch(
                [*batch.columns[:3], *map(pa.array, shares.T)],
                ["host", "suffix", "declared", *[f"p{i}" for i in range(n)]])

    sums = [F.sum(f"p{i}").alias(f"p{i}") for i in range(n)]
    counts = F.array(*[F.col(f"p{i}") for i in range(n)])
    evidence = land(rows.select("host", "suffix", "declared", "text").mapInArrow(
        summed, "host string, suffix string, declared string, " + ", ".join(f"p{i} double" for i in range(n))
    ).groupBy("host", "suffix", "declared").agg(*sums), "language-evidence")

    overall = np.array([x or 0.0 for x in evidence.agg(*sums).first()]) + 1.0
    corpus = F.array(*map(F.lit, (overall / overall.sum()).tolist()))
    by_suffix = evidence.where("suffix is not null").groupBy("suffix").agg(*sums).select(
        F.col("suffix").alias("at"), _smoothed(counts, corpus).alias("shares"))
    hosts = evidence.where("host is not null").groupBy("host", "suffix").agg(*sums)
    priors = land(hosts.join(by_suffix, F.col("suffix") == F.col("at"), "left").select(
        F.col("host").alias("of_host"), _smoothed(counts, F.coalesce("shares", corpus)).alias("prior")),
        "language-priors")
    # languages that go with each known tag; other tags say nothing
    tags = {r["declared"]: np.array([r[f"p{i}"] for i in range(n)]) for r in evidence.where(
        F.col("declared").isin(*languages)).groupBy("declared").agg(*sums).collect()}
    said = {t: np.log((tags.get(t, 0.0) + 1.0) / (overall + n)) for t in languages}
    spread = np.log(overall / overall.sum())

    others = [f for f in docs.schema.fields if f.name in names and f.name != text]
    result = StructType([
        *others, StructField(text, StringType()), StructField("language", StringType()),
        StructField("confidence", DoubleType()), StructField("kept", BooleanType())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, BATCH_BYTES):
            scores, found = text_scores(texts, table)
            scores[:, :n] += [spread if p is None else np.log(p) for p in batch.column(2).to_pylist()]
            scores[:, :n] += [said.get(t, np.zeros(n)) - (said[t].max() if t in said else 0)
                              for t in batch.column(1).to_pylist()]
            # as unlikely a priori as a twentieth of the documents
            scores[:, n] += np.log(0.05)
            shares = posterior(scores)
            top, at = shares[:, :n].max(axis=1), shares[:, :n].argmax(axis=1)
            kept = (found > 0) & (top >= min_confidence)
            yield pa.record_batch(
                [*batch.column(0).flatten(), batch.column(3),
                 pa.array(np.array(languages, object)[at], pa.string(), mask=~kept),
                 pa.array(np.where(found > 0, top, 0.0)), pa.array(kept)],
                names=result.names)

    known = rows.join(priors, F.col("host") == F.col("of_host"), "left").select("doc", "declared", "prior", "text")
    return known.mapInArrow(judged, result).select(*[column(c) for c in (*names, *RESULTS)])
