"""Near-duplicate groups by SimHash and tables of distances to pivots.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it.  Two fingerprints within ``max_bits`` agree on enough of ``BLOCKS`` bit
blocks that they share the bits under at least one of a fixed set of masks, so
rows are grouped by masked value.  Within a group, the distances of every
fingerprint to a set of pivots are computed once; a pair whose distances to some
pivot differ by more than ``max_bits`` cannot be close (triangle inequality)
and is discarded, and the rest are verified bit by bit.  Groups report only the
links that hold them together, never all pairs.

Copies share a fingerprint and are one row here.  A masked value that more than
``GROUP_ROWS`` fingerprints share is split by further bits, again so that no
close pair is separated; this repeats as often as needed.

Defined results for odd rows: null and empty texts and those of white space have
fingerprint zero and are linked like any other.  Repeated rows fall into the
same group.  A group's id is its smallest document id; ids that are null are
passed over, and a group without any has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ipwarden.operators.components import components
from ipwarden.llm.tables import column, land

SHINGLE_WORDS, MAX_BITS = 3, 3
SEED = 42
BLOCKS = 5
GROUP_ROWS = 2048
#: Groups up to this size are compared pair by pair, larger ones by growing groups.
SMALL_GROUP = 8
N_PIVOTS = 16
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, N_PIVOTS, np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle_words + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(
        starts[:last].tolist(), ends[-last:].tolist(), strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        values = [fingerprint(x, shingle_words) for x in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return docs.select(*[column(c) for c in docs.columns if c != "fingerprint"],
                       of(column(text).cast("string")).alias("fingerprint"))


def masks(bits: list[int], n_blocks: int, max_bits: int) -> list[int]:
    """Masks over ``bits``, of which any two values within ``max_bits`` agree under one."""
    blocks = [bits[i * len(bits) // n_blocks:(i + 1) * len(bits) // n_blocks] for i in range(n_blocks)]
    return [sum(1 << b for block in chosen for b in block)
            for chosen in combinations(blocks, n_blocks - max_bits)]


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def pivot_distances(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def close(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs a[i], b[i] are within ``max_bits``; to_a and to_b are pivot distances."""
    maybe = np.flatnonzero((np.abs(to_a - to_b) <= max_bits).all(axis=-1))
    a, b = np.broadcast_arrays(a, b)
    return maybe[np.bitwise_count(a[maybe] ^ b[maybe]) <= max_bits]


def group_links(values: np.ndarray, to_pivots: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that hold the close values of one group together, one for each value but the first."""
    left = np.arange(len(values))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            found = close(values[left], values[at], to_pivots[left], to_pivots[at], max_bits)
            for i in left[found].tolist():
                yield at, i
                reached.append(i)
            left = np.delete(left, found)


def links_in_runs(key: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (a, b) between close values in runs of equal keys."""
    to_pivots = pivot_distances(values)
    starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))) if len(key) else key
    sizes = np.diff(starts, append=len(key))
    pairs = [np.empty((0, 2), np.int64)]
    in_small = np.repeat(sizes <= SMALL_GROUP, sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    for step in range(1, SMALL_GROUP):
        first = np.flatnonzero((run[step:] == run[:-step]) & in_small[step:])
        found = first[close(values[first], values[first + step], to_pivots[first],
                            to_pivots[first + step], max_bits)]
        pairs.append(np.stack([found, found + step], axis=1))
    for at, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        part = slice(at, at + size)
        tied = list(group_links(values[part], to_pivots[part], max_bits))
        if tied:
            pairs.append(np.array(tied, np.int64) + at)
    return values[np.concatenate(pairs)]


def _links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links between close fingerprints that share a masked value."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            # the last group may go on in the next batch
            same = (rest[:, :2] == rest[-1, :2]).all(axis=1)
            done = len(rest) - int(np.argmin(same[::-1])) if not same.all() else 0
            yield found(rest[:done])
            rest = rest[done:]
        yield found(rest)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        tied = links_in_runs(rows[:, :2], rows[:, 2].astype(np.uint64), max_bits).view(np.int64)
        return pa.record_batch([pa.array(tied[:, 0]), pa.array(tied[:, 1])], ["a", "b"])

    return rows.select("mask", "value", "fingerprint").repartition("mask", "value").sortWithinPartitions(
        "mask", "value").mapInArrow(linked, "a long, b long")


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other."""
    under = lambda m: F.struct(F.lit(signed(m)).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(signed(m))).alias("value"))
    level = masks(list(range(64)), max(BLOCKS, max_bits + 1), max_bits)
    rows = distinct.select("fingerprint", F.explode(F.array(*map(under, level))).alias("at")).select(
        "fingerprint", "at.*")
    links = None
    while True:
        counts = land(rows.groupBy("mask", "value").count().where(F.col("count") > group_rows),
                      "simhash-large")
        large = counts.select("mask", "value")
        if not counts.head(1):
            found = _links(rows, max_bits)
            return found if links is None else links.unionByName(found)
        small = _links(rows.join(large, ["mask", "value"], "left_anti"), max_bits)
        links = small if links is None else links.unionByName(small)
        # a group that is still large is split by parts of the bits its mask leaves open
        finer = {m: [m | x for x in masks([b for b in range(64) if not m >> b & 1], max_bits + 1, max_bits)]
                 for m in {r["mask"] % 2**64 for r in large.select("mask").distinct().collect()}}
        split = None
        for m, parts in finer.items():
            part = F.when(F.col("mask") == signed(m), F.array(*map(under, parts)))
            split = part if split is None else F.coalesce(split, part)
        rows = land(rows.join(large, ["mask", "value"], "left_semi").select(
            "fingerprint", F.explode(split).alias("at")).select("fingerprint", "at.*").distinct(),
            "simhash-split")


def groups(marked: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component, component_id) for every fingerprint of ``marked``.

    ``component`` is one of the group's fingerprints.  ``component_id`` is the smallest document id within reach of links of at
    most ``max_bits`` differing bits.
    """
    distinct = land(marked.groupBy("fingerprint").agg(F.min(column(key)).alias("first_id")),
                    "simhash-distinct")
    tied = components(close_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(tied, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return land(grouped.join(firsts, "component").select("fingerprint", "component", "component_id"),
                "simhash-groups")


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    marked = fingerprints(docs.select(F.struct(*[column(c) for c in docs.columns]).alias("doc"),
                                      column(text).alias("text")), "text", shingle_words).drop("text")
    # written with its row numbers, so that they mean the same rows below
    marked = land(marked.withColumn("row", F.monotonically_increasing_id()), "simhash-documents")
    light = marked.select("row", "fingerprint", F.col("doc").getField(key).alias("id"))
    first = light.join(groups(light, "id", max_bits), "fingerprint").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    return marked.join(first.select("first.row"), "row", "left_semi").select("doc.*")
