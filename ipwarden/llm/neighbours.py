"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Every vector is hashed by random Gaussian projections cut into cells.  A query
visits all buckets that are likely enough to hold a neighbour for the wanted
recall; their vectors are then ranked by their exact inner product.  One more
coordinate makes all vectors equally long, so that the largest inner product is
the smallest distance.  The distance that neighbours are first expected at is
measured by comparing ``PILOTS`` queries with all vectors.  A query whose ``k``-th
result lies farther searches again with that distance, and one with fewer than
``k`` results is compared with all vectors.

Work is dealt out by bucket: each task holds about ``SLOT_ROWS`` vectors and at most
about ``ASKED_ROWS`` queries, and large buckets are divided among tasks.  The task
itself finds out which query visits which of its buckets, so visits are never
stored.  Of vectors that are exactly equal, only the ``k + 1`` with the smallest
ids can ever be returned, so only they are hashed.

Defined results for odd rows: vectors that are null, zero, of another length
than most, or that hold a null or non-finite component take no part.  Where
fewer than ``k`` other vectors exist, all are returned.  An empty table gives no
rows.  Repeated ids are separate vectors, but no vector with a query's own id is
a neighbour of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.llm.tables import column, land

K, RECALL = 20, 0.95
CELL = 2.0
#: Mean number of vectors in a bucket, which sets the number of projections.
BUCKET_ROWS = 400
SLOT_ROWS, ASKED_ROWS = 65_536, 32_768
#: Queries and vectors that a task compares at once, and results it holds before it drops the worse ones.
BLOCK, STRETCH, HELD = 256, 4096, 1 << 17
PILOTS = 64
SEED = 7


def usable(vector: Column) -> Column:
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column_: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    flat = column_.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column_), -1)


class Hashing:
    """The projections, for vectors scaled to a length of at most 1."""

    def __init__(self, dims: int, n_hashes: int, longest: float):
        rng = np.random.default_rng(SEED)
        self.longest = longest
        self.axes = rng.normal(size=(dims + 1, n_hashes))
        self.shift = rng.uniform(0, CELL, n_hashes)
        self.mix = rng.integers(1, 2**62, n_hashes) * 2 + 1
        # where neighbours may lie around a query, in units of their distance
        self.around = rng.normal(size=(256, n_hashes))
        self.grid = np.linspace(-6, 6, 2401)
        self.below = np.array([math.erf(x / math.sqrt(2)) / 2 for x in self.grid])

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Places on the axes, in cells: vector x hash."""
        scaled = vectors / self.longest
        rest = np.zeros(len(scaled)) if query else np.sqrt(
            np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        if query:  # only a query's direction matters
            scaled = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return (np.column_stack([scaled, rest]) @ self.axes + self.shift) / CELL

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.places(vectors, False)).astype(np.int64)

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """One number for each row of cells."""
        return (cells * self.mix).sum(axis=-1)

    def visits(self, queries: np.ndarray, distance: np.ndarray, cells: np.ndarray, chance: float) -> np.ndarray:
        """Which queries visit which buckets, given as rows of cells; without a distance, all.

        A neighbour's projection is normal around the query's, with its distance
        as deviation, and the axes are independent.  Neighbours drawn at random show
        how likely the least likely bucket is that ``chance`` asks for.
        """
        every = np.isnan(distance)
        spread = np.where(every, 1, distance) / CELL
        places = self.places(queries, True)
        home = np.floor(places).astype(np.int64)
        reach = math.ceil(4 * spread.max())
        edges = np.arange(-reach, reach + 2) - (places - home)[:, :, None]
        inside = np.diff(np.interp(edges / spread[:, None, None], self.grid, self.below), axis=2)
        # the cells at both ends stand for all that lie farther
        odds = np.log(np.maximum(np.pad(inside, ((0, 0), (0, 0), (1, 1))), 1e-12))
        drawn = np.floor(places[:, None] + self.around * spread[:, None, None]).astype(np.int64)

        def likelihood(at: np.ndarray) -> np.ndarray:
            total = np.zeros(at.shape[:2])
            for k in range(at.shape[2]):
                near = np.clip(at[:, :, k] - home[:, k, None] + reach + 1, 0, 2 * reach + 2)
                total += np.take_along_axis(odds[:, k], near, axis=1)
            return total

        least = np.quantile(likelihood(drawn), 1 - chance, axis=1)
        found = likelihood(np.broadcast_to(cells, (len(queries), *cells.shape)))
        return every[:, None] | (found >= least[:, None] - 1e-9)


def best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the largest inner product: exact scores and places."""
    rough = vectors @ query
    if len(rough) > k:
        # the fast product may round equal vectors apart, so near ties stay in
        limit = np.partition(rough, len(rough) - k)[-k]
        at = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, abs(limit)))
    else:
        at = np.arange(len(rough))
    scores = (vectors[at] * query).sum(axis=1)
    order = np.lexsort([ids[at], -scores])[:k]
    return scores[order], at[order]


def best_in_buckets(ids: np.ndarray, vectors: np.ndarray, ends: np.ndarray, query_ids: np.ndarray,
                    queries: np.ndarray, visits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query among the buckets it visits: query, id, score.

    Bucket b holds the rows ends[b]:ends[b + 1].
    """
    bound = np.full(len(queries), -np.inf)
    none = np.empty(0, np.int64)
    held, size = [(none, none)], 0

    def kept() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, row = (np.concatenate(x) for x in zip(*held, strict=True))
        exact = (vectors[row] * queries[query]).sum(axis=1)
        # an id counts once for a query, with its best score
        order = np.lexsort([-exact, ids[row], query])
        query, row, exact = query[order], row[order], exact[order]
        new = np.append(True, (query[1:] != query[:-1]) | (ids[row[1:]] != ids[row[:-1]]))[:len(query)]
        query, row, exact = query[new], row[new], exact[new]
        order = np.lexsort([ids[row], -exact, query])
        query, row, exact = query[order], row[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        bound[query[last]] = np.maximum(bound[query[last]], exact[last])
        return query[rank < k], row[rank < k], exact[rank < k]

    for b in np.flatnonzero(visits.any(axis=0)):
        asking = np.flatnonzero(visits[:, b])
        for low in range(ends[b], ends[b + 1], STRETCH):
            high = min(low + STRETCH, ends[b + 1])
            scores = queries[asking] @ vectors[low:high].T
            scores[query_ids[asking][:, None] == ids[None, low:high]] = -np.inf

            def good() -> np.ndarray:
                # the fast product may round equal vectors apart, so near ties stay in
                least = bound[asking]
                least = least - 1e-9 * np.maximum(1, np.where(np.isfinite(least), np.abs(least), 1))
                return (scores >= least[:, None]) & (scores > -np.inf)

            found = good()
            if high - low > k and found.sum() > 4 * k * len(asking):
                # the k-th best score of some rows bounds that of all from below
                bound[asking] = np.maximum(bound[asking], np.partition(scores, -k, axis=1)[:, -k])
                found = good()
            i, j = np.nonzero(found)
            held.append((asking[i], low + j))
            size += len(i)
            if size > HELD:
                query, row, _ = kept()
                held, size = [(query, row)], 0
    query, row, exact = kept()
    return query, ids[row], exact


def neighbour_distance(vectors: DataFrame, queries: DataFrame, longest: float, k: int) -> float:
    """Distance within which most pilot queries have their ``k`` neighbours."""
    pilots = [(r["id"], r["vector"]) for r in queries.orderBy(F.xxhash64("id"), "id").limit(PILOTS).collect()]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            for i, (own, query) in enumerate(pilots):
                other = ids != own
                scores, _ = best(rows[other], ids[other], np.array(query, np.float64), k)
                yield pa.record_batch([pa.array(np.full(len(scores), i)), pa.array(scores)], ["pilot", "score"])

    ranked = vectors.select("id", "vector").mapInArrow(scored, "pilot long, score double").withColumn(
        "rank", F.row_number().over(Window.partitionBy("pilot").orderBy(F.desc("score"))))
    last = ranked.where(F.col("rank") <= k).groupBy("pilot").agg(F.min("score").alias("score")).collect()
    distances = [math.sqrt(max(1e-6, 2 - 2 * r["score"] / (longest * float(np.linalg.norm(pilots[r["pilot"]][1])))))
                 for r in last]
    return float(np.quantile(distances, 0.75)) if distances else 1.0


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = K, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, id, score): each query row's nearest others, by inner product."""
    rows = vectors.select(column(key).cast("long").alias("id"), column(vector).alias("vector"),
                          is_query.alias("asks")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    dims = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = dims["n"] if dims else 1
    same = Window.partitionBy("vector").orderBy("id")
    rows = land(rows.where(F.size("vector") == dims), "ann-vectors")
    queries = rows.where("asks").select("id", "vector")
    indexed = land(rows.select("id", "vector", F.row_number().over(same).alias("copy")).where(
        F.col("copy") <= k + 1).drop("copy"), "ann-indexed")
    n_rows, longest = indexed.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).first()
    n_hashes = max(0, round(math.log2(max(1, n_rows) / BUCKET_ROWS)))
    hashing = Hashing(dims, n_hashes, longest or 1.0)
    distance = neighbour_distance(indexed, queries, longest or 1.0, k)
    n_slots = max(1, round(n_rows / SLOT_ROWS))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hashing.keys(hashing.cells(matrix(batch.column(1))))
            yield pa.record_batch([pa.array(keys), *batch.columns], ["bucket", "id", "vector"])

    of_type = indexed.schema["vector"].dataType.simpleString()
    index = indexed.mapInArrow(hashed, f"bucket long, id long, vector {of_type}")
    large = index.groupBy("bucket").count().where(F.col("count") > SLOT_ROWS).select(
        "bucket", F.ceil(F.col("count") / SLOT_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    index = land(index.join(F.broadcast(large), "bucket", "left").select(
        F.pmod(F.xxhash64("bucket", part), F.lit(n_slots)).cast("int").alias("slot"), "id", "vector"), "ann-slots")

    def candidates(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks())
            cells = hashing.cells(vectors)
            keys = hashing.keys(cells)
            order = np.argsort(keys, kind="stable")
            ids, vectors, cells = ids[order], vectors[order], cells[order]
            starts = np.unique(keys[order], return_index=True)[1]
            for lo in range(0, len(asked), BLOCK):
                some = asked.slice(lo, BLOCK)
                query_ids, queries = some["query_id"].to_numpy(), matrix(some["query"].combine_chunks())
                expected = some["distance"].to_numpy().astype(np.float64)
                visits = hashing.visits(queries, expected, cells[starts], recall)
                at, near, scores = best_in_buckets(
                    ids, vectors, np.append(starts, len(ids)), query_ids, queries, visits, k)
                found.append(pa.table({"query_id": query_ids[at], "id": near, "score": scores}))
        kind = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables([kind.empty_table(), *found])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

    asking = max(1, round(queries.count() / ASKED_ROWS))

    def upto(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: DataFrame) -> DataFrame:
        """Results of queries (id, vector, distance); without a distance, they visit all vectors."""
        sent = asked.select(F.pmod(F.xxhash64("id"), F.lit(asking)).cast("int").alias("group"), upto(n_slots).alias(
            "slot"), F.col("id").alias("query_id"), F.col("vector").alias("query"), "distance")
        held = index.select(upto(asking).alias("group"), "slot", "id", "vector")
        return ranked(held.groupBy("slot", "group").cogroup(sent.groupBy("slot", "group")).applyInArrow(
            candidates, "query_id long, id long, score double"))

    asked = queries.distinct()
    found = land(search(asked.withColumn("distance", F.lit(distance))), "ann-found")
    last = found.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    reached = F.sqrt(F.greatest(F.lit(1e-6), 2 - 2 * F.col("score") / (F.lit(longest or 1.0) * length)))
    again = land(asked.join(last, "id", "left").select(
        "id", "vector", F.when(F.col("n") >= k, reached).alias("distance")).where(
        F.col("distance").isNull() | (F.col("distance") > distance)), "ann-again")
    return ranked(found.drop("rank").unionByName(search(again).drop("rank")))
