"""The corpus pipeline: from raw documents to the token ids of a weighted mix.

Each stage takes (spark, docs, data_dir) and returns documents for the next; all
but the last keep the columns doc_id, text, lang, source and n_chars.  ``run``
writes every stage's result to the shared checkpoint folder, so a lost executor
costs at most the work of one stage.

Odd rows: a null or empty text is in no known language and leaves at the first
stage.  Of equal rows one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.llm import bpe, language, mixing, pii, simhash
from ipwarden.llm.jobs import tokenizer_json
from ipwarden.llm.tables import bound_batches, land
from ipwarden.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the identified one."""
    bound_batches(spark)
    return language.identify(docs).where("kept").withColumn("lang", F.col("language")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 3 bits."""
    bound_batches(spark)
    return simhash.deduplicate(docs, shingle_words=3, max_bits=3).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by marks such as <EMAIL>."""
    marked = pii.annotate(docs).withColumn("text", pii.redact(F.col("text"), F.col("spans")))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's words by weight: a row is the part of a document in one slot."""
    parts = mixing.mix(docs).rows
    return parts.select("doc.doc_id", "text", "doc.lang", "doc.source",
                        F.length("text").cast("long").alias("n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row, with the text that they decode to."""
    bound_batches(spark)
    tokenizer = tokenizer_json()
    encoded = bpe.encode(docs, tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).withColumnRenamed("decoded", "text")


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
