"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.llm import (
    bpe,
    language,
    mixing,
    neighbours,
    pii,
    quality,
    resampling,
    scoring,
    simhash,
    urls,
    whitening,
)
from ipwarden.llm import token_files as token_file
from ipwarden.llm.tables import land, n_words, read_documents
from ipwarden.llm.token_counts import count_tokens
from ipwarden.session import new_work_dir
from ipwarden.sources.tables import read_table


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    rows = quality.ledger(read_documents(spark, data_dir))
    base_ok = quality.passes("base-1")
    return rows.select(
        "doc_id", *quality.MEASURES, "failures",
        (~base_ok).alias("base_failed"),
        (base_ok & quality.passes("prose-1")).alias("kept"))


#: List entries of the URL policy: host, path prefix, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Sites on the block list, for URLs that no rule of the policy covers.
LISTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: policy rules first, then the site list."""
    listed = [(*rule, 1) for rule in URL_RULES]
    listed += [(f"{site}.example.{zone}", "", "block", 0)
               for site in LISTED_SITES for zone in ("com", "net", "org")]
    listed = spark.createDataFrame(listed, "host string, path string, verdict string, priority int")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, listed).select(
        "page_id", "host", "path", F.when(F.col("priority") == 1, F.col("entry")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.col("entry").alias("list_entry"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's target."""
    docs = read_documents(spark, data_dir)
    mixed = mixing.mix(docs.select("doc_id", "source", n_words("text").alias("size")),
                       text=None, size=F.col("size"))
    taken = mixed.parts.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    sources = mixed.sources.select(F.col("source").alias("of"), "source_size", "target")
    return mixed.documents.join(sources, F.col("source").eqNullSafe(F.col("of"))).join(
        taken, "row_no", "left").select(
        "doc.doc_id", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data and secrets in every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rows = pii.annotate(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in pii.KINDS]
    return rows.select("doc_id", *counts, F.sha2(pii.joined(base), 256).alias("base_sha256"),
                       pii.joined(F.col("spans")).alias("spans"))


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in ``$TOKENIZER_DIR``.

    Read once by the driver and shipped with the job, so executors need no copy.
    """
    with open(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_json()
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read every document back."""
    folder = new_work_dir(spark, "token-files")
    token_file.write(read_documents(spark, data_dir), folder, tokenizer_json())
    return token_file.read(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = land(simhash.fingerprints(
        read_documents(spark, data_dir).select("doc_id", "text")).drop("text"), "fingerprints")
    groups = simhash.groups(docs)
    return docs.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is sure enough to keep the document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    return language.identify(docs).drop("text")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return scoring.score(docs, held_out, tokenizer_json())


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every vector, one row each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit(vectors, "embedding", most=8)
    rows = land(whitening.apply(vectors, "embedding", fitted), "whitened")
    error = whitening.identity_error(rows, len(fitted.variances))
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return rows.select(
        "vec_id", F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2048 tokens."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    tokenizer = tokenizer_json(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return count_tokens(docs, tokenizer, limit=2048)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, by likeness to the benchmark's texts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, data_dir, "benchmark"), percent=25)
