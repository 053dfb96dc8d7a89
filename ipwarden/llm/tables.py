"""Helpers the corpus operators share."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.sources.tables import land, read_table

__all__ = ["WORD", "bound_batches", "column", "land", "n_words", "read_documents", "release_memory"]

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows go to Python workers in batches of at most about this many bytes.
ARROW_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches in which this session hands rows to Python workers.

    Thousands of long texts at once may not fit in a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents``, for operators that hand its texts to Python workers."""
    bound_batches(spark)
    return read_table(spark, data_dir, "documents")


def release_memory() -> None:
    """Give memory that a worker no longer uses back to the system.

    Idle workers are kept for later tasks, beside those that run.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def n_words(text: str) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def column(name: str) -> Column:
    """A top-level column, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")
