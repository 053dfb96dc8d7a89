"""URL filter: a blocked Bloom filter in front of an exact join with a URL list.

List entries are a host and a path prefix; an entry covers its host, every
subdomain of it and every path that starts with the prefix.  Each URL is cut
into the canonical (host suffix, path prefix) keys that entries of the list's
shapes could have.  A Bloom filter of the list, one 64-bit word per block,
drops almost all keys that are not listed; the rest meet the list in an exact
join, which removes the filter's false positives.  The filter has at most
``MAX_BLOCKS`` words, so it can be broadcast; a longer list only lets more keys
through to the exact join.

Defined results for odd rows: a URL that is null or lacks ``://`` has an empty
host and path and matches no entry.  Repeated rows are judged each for
themselves.  Input columns named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.llm.tables import column

MAX_BLOCKS = 1 << 20
#: Entries per 64-bit word of the filter: 16 bits for each.
ENTRIES_PER_BLOCK = 4
BITS_PER_KEY = 3

RESULTS = ("host", "path", "entry", "verdict", "priority")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case, and path, of a URL column."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    place = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, place, i), F.lit(""))
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _key_bits(key: Column) -> Column:
    """The bits that a key sets in its block's word."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        at = F.shiftrightunsigned(F.xxhash64(key), 64 - 6 * (i + 1)).bitwiseAND(F.lit(63))
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int")))
    return bits


def _block(key: Column, n_blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(n_blocks - 1)).cast("int")


def bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """(block, bits) of the keys; at most ``n_blocks`` rows."""
    return keys.groupBy(_block(F.col("key"), n_blocks).alias("block")).agg(
        F.expr("bit_or(bits)").alias("bits"))


def judge(urls: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with host, path and the winning list entry.

    ``listed`` has columns host, path, verdict and priority.  Of the entries
    that cover a URL, the highest priority wins, then the longest host, then
    the longest path; ``entry``, ``verdict`` and ``priority`` are null where
    none does.
    """
    entries = listed.groupBy("host", "path").agg(
        F.max(F.struct("priority", "verdict")).alias("best")).select(
        F.concat_ws("\n", "host", "path").alias("key"),
        _labels(F.col("host")).alias("labels"), F.length("path").alias("path_length"),
        F.struct(
            F.col("best.priority").alias("priority"), F.length("host").alias("host_length"),
            F.length("path").alias("path_length"), F.concat("host", "path").alias("entry"),
            F.col("best.verdict").alias("verdict")).alias("hit"))
    # one row per combination of label count and prefix length: both are bounded
    # by the longest URL that anyone lists, however long the list
    shapes = entries.groupBy("labels", "path_length").count().collect()
    n_blocks = 1
    while n_blocks < min(MAX_BLOCKS, sum(s["count"] for s in shapes) / ENTRIES_PER_BLOCK):
        n_blocks *= 2

    host, path = host_and_path(column(url))
    rows = urls.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[column(c) for c in urls.columns if c not in RESULTS],
                 host.alias("host"), path.alias("path")).alias("url"))
    host, path = F.col("url.host"), F.col("url.path")
    keys = [
        F.when((_labels(host) >= s["labels"]) & (F.length(path) >= s["path_length"])
               & (host != ""),
               F.concat_ws("\n", F.substring_index(host, ".", -s["labels"]),
                           F.substring(path, 1, s["path_length"])))
        for s in shapes]
    # the null key keeps a row for the URLs that no shape fits
    keys = F.concat(F.array_compact(F.array(F.lit(None).cast("string"), *keys)),
                    F.array(F.lit(None).cast("string")))
    rows = rows.withColumn("probe", F.explode(keys))
    words = bloom_filter(entries.withColumn("bits", _key_bits(F.col("key"))), n_blocks)
    probed = rows.join(F.broadcast(words), _block(F.col("probe"), n_blocks) == F.col("block"), "left")
    bits = _key_bits(F.col("probe"))
    passed = probed.select(
        "row", "url", F.when(F.col("bits").bitwiseAND(bits) == bits, F.col("probe")).alias("probe"))
    hits = passed.join(entries.select("key", "hit"), F.col("probe") == F.col("key"), "left")
    best = hits.groupBy("row").agg(F.first("url").alias("url"), F.max("hit").alias("hit"))
    return best.select("url.*", "hit.entry", "hit.verdict", "hit.priority")
