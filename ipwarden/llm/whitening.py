"""Whitening of embeddings: uncorrelated leading components of equal spread.

Components are eigenvectors of the vectors' covariance, found by spectrum
slicing (see ``spectrum``).  Entries count in steps of 1/1024, so the sums and
the covariance are sums of whole numbers: exact, and the same however the rows
are dealt out.  Three passes over the vectors give the means, the covariance
around them and the whitened vectors.  What reaches the driver is one number for
each pair of dimensions, whatever the number of rows.

Defined results for odd rows: vectors that are null or empty, hold a null or
non-finite entry or one beyond ``LARGEST``, or are of another length than most,
take no part and have no row in the result.  Equal vectors, or none, vary in no
direction and have no components.  Repeated ids are separate rows.  Columns of
the input named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from ipwarden.llm import spectrum
from ipwarden.llm.tables import column

STEPS = 1024
#: Entries beyond this count as non-finite, so that whole numbers stay exact.
LARGEST = 2.0**30
#: Whole numbers up to this size are exact as doubles.
EXACT = 2**53


@dataclass
class Whitening:
    """``components`` are unit eigenvectors as rows; ``variances`` are in squared steps."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def usable(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows take part, and their entries in whole steps."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    row = pc.list_parent_indices(vectors).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore"):
        odd = ~(np.abs(entries) <= LARGEST)
    taken = (lengths == size) & (np.bincount(row[odd], minlength=len(vectors)) == 0)
    return taken, np.floor(STEPS * entries[taken[row]]).reshape(-1, size).astype(np.int64)


def products(steps: np.ndarray) -> np.ndarray:
    """Exact sums of the products of each pair of dimensions, as Python integers."""
    peak = int(np.abs(steps).max(initial=1))
    if peak**2 > EXACT:
        steps = steps.astype(object)
        return steps.T @ steps
    total = np.zeros((steps.shape[1],) * 2, object)
    at_once = EXACT // peak**2
    for at in range(0, len(steps), at_once):
        part = steps[at:at + at_once].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The whole numbers that ``measure`` gives for the usable vectors, summed over all rows."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + measure(usable(batch.column(0), size)[1]).astype(object)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total))), pa.array(total.tolist(), pa.decimal128(38))],
                                  names=["place", "total"])

    rows = vectors.mapInArrow(summed, "place long, total decimal(38,0)").groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()
    return [int(r["total"]) for r in rows]


def fit(table: DataFrame, vector: str, most: int = 8) -> Whitening:
    """The leading components of all usable vectors, at most ``most``."""
    vectors = table.select(column(vector).alias("vector"))
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    n, *sums = (size and totals(vectors, size, lambda x: np.append(len(x), x.sum(axis=0)))) or [0]
    if n == 0:
        return Whitening(0, [0] * size, np.empty(0), np.empty((0, size)), np.empty(0))
    middle = np.array([round(s / n) for s in sums])
    upper = np.triu_indices(size)
    around = totals(vectors, size, lambda x: products(x - middle)[upper])
    # what the rounded means leave over is taken off exactly before the one division
    left = [s - n * int(m) for s, m in zip(sums, middle)]
    covariance = np.zeros((size, size))
    for i, j, total in zip(*upper, around):
        covariance[i, j] = covariance[j, i] = (n * total - left[i] * left[j]) / n**2
    variances, components = spectrum.leading(covariance, most)
    return Whitening(n, sums, variances, components, variances / max(np.trace(covariance), 1e-300))


def deviations(steps: np.ndarray, fitted: Whitening) -> list[int]:
    """Per vector the sum of (n * entry - sum of the dimension)^2, exact."""
    reach = int(np.abs(steps).max(initial=0)) * fitted.n + max(map(abs, fitted.sums), default=0)
    kind = np.int64 if reach**2 * max(1, steps.shape[1]) < 2**63 else object
    apart = steps.astype(kind) * fitted.n - np.array(fitted.sums, kind)
    return (apart * apart).sum(axis=1).tolist()


WHITENED = StructType([StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))])


def apply(table: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Usable rows of ``table`` with ``deviation`` and ``whitened`` in place of the vector."""
    kept = [c for c in table.columns if c != vector and c not in WHITENED.names]
    scaled = fitted.components.T / np.sqrt(fitted.variances)
    means = np.array([s / fitted.n for s in fitted.sums])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, steps = usable(batch.column(batch.num_columns - 1), len(means))
            values = (steps - means) @ scaled
            ends = np.arange(len(steps) + 1, dtype=np.int32) * values.shape[1]
            yield pa.record_batch(
                [*batch.filter(pa.array(taken)).columns[:-1],
                 pa.array(deviations(steps, fitted), pa.decimal128(38)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                names=[*batch.schema.names[:-1], *WHITENED.names])

    rows = table.select(*[column(c) for c in kept], column(vector).alias("vector to whiten"))
    schema = StructType([*table.select(*[column(c) for c in kept]).schema.fields, *WHITENED.fields])
    return rows.mapInArrow(whitened, schema)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Largest entry of the whitened vectors' covariance, less the identity matrix."""
    pairs = list(combinations_with_replacement(range(n_components), 2))
    if not pairs:
        return 0.0
    entries = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"{i}-{j}")
                             for i, j in pairs]).first()
    return max(abs(e - (i == j)) for (i, j), e in zip(pairs, entries))
