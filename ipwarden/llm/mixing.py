"""Mixing sources to target weights by blocks of words.

The documents of a source, in a pseudorandom order, form one stream of words
that is packed into blocks of ``BLOCK_WORDS``.  The mix needs a number of block
slots per source; each slot is dealt to one output shard by a uniform draw, so
the source counts of a shard are a multinomial draw while every source's total
is exact.  Slots map to blocks through a pseudorandom permutation of the
source's block numbers, a new one for each pass over the source, and the blocks
are joined to the slots by their number.

No step orders or holds a whole source: small rows without texts are cut into
ranges of even size, and the stream position of a document is the sum of earlier
ranges plus a running sum within its own.  Slots are made in runs of ``RUN`` from
small rows.  Texts are shuffled once, at the end, to meet the places they take.

Defined results for odd rows: texts without words (null, empty, white space)
have size 0 and are never taken.  A null source is a source of its own and
comes last.  Equal rows are interchangeable: together they are taken as often
as their words ask for.  An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipwarden.llm.tables import WORD, column, land, n_words

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 512
SLOTS_PER_SHARD = 256
RUN = 1 << 14
SLOTS_PER_TASK = 1 << 20
ROUNDS = 24


def _numbered(sources: DataFrame) -> DataFrame:
    """Sources with ``source_no``: 0, 1, 2 ... by code point, null last.

    Range-partitioned and counted per partition, so that no task sees them all.
    """
    order = [F.col("source").isNull(), F.col("source")]
    parts = land(
        sources.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*", F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")),
        "mix-sources")
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # one row per partition, so this window without groups stays small
    earlier = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias(
        "before"))
    return parts.join(earlier, "part").select(
        "source", "source_size", (F.col("before") + F.col("at")).alias("source_no"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, source_no, target) from rows of (source, size).

    Targets share the sum of all sizes by weight; a target stops at
    ``max_passes`` times its source's size and the others share the excess.
    """
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    sources = land(sources.withColumn("weight", weight), "mix-weights")
    limit = F.col("source_size") * float(max_passes)
    share = 0.0  # words per unit of weight; grows until no further source stops at its limit
    while True:
        full = F.col("weight") * share > limit
        at_limit, free_weight, total = sources.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
            F.sum("source_size")).first()
        if not free_weight:
            break
        grown = ((total or 0) - (at_limit or 0.0)) / free_weight
        if grown <= share:
            break
        share = grown
    return sources.withColumn("target", F.least(limit, F.col("weight") * share)).drop("weight")


def shuffled(index: Column, n: Column, key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 ... n-1 set by ``key``.

    Each round pairs every number x with (k - x) mod n and swaps the pair or
    not by a hash of its larger member, so each round is a permutation.
    """
    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), n) - x, n)
        swap = F.xxhash64(F.greatest(x, partner), turn, key).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, step)


@dataclass(frozen=True)
class Mix:
    """``sources`` has a row per source with its size and target; ``rows`` the mix.

    ``documents`` has every document once, with a ``row_no``; ``parts`` the places of
    the mix by that number, without the documents.
    """

    sources: DataFrame
    documents: DataFrame
    parts: DataFrame
    rows: DataFrame


def _slots(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per block slot: which block it takes, and how many of its words."""
    size, target = F.col("source_size"), F.round("target").cast("long")
    per_pass = F.ceil(size / block_words).cast("long")
    runs = sources.where(size > 0).select(
        "source_no", (size / block_words).cast("long").alias("n_full"), per_pass.alias("per_pass"),
        (target / size).cast("long").alias("passes"), F.pmod(target, size).alias("rest"))
    n_slots = F.col("per_pass") * F.col("passes") + F.ceil(F.col("rest") / block_words)
    runs = runs.withColumn("n_slots", n_slots.cast("long")).where("n_slots > 0").withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("n_slots") - 1) / RUN).cast("long"))))
    all_slots = runs.where("run = 0").agg(F.sum("n_slots")).first()[0] or 0
    # a fixed number of tasks: by their bytes, these rows would be joined into a few
    slots = runs.repartition(1 + all_slots // SLOTS_PER_TASK, "source_no", "run").withColumn(
        "slot", F.explode(F.sequence(
            F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, F.col("n_slots")) - 1)))
    turn, at = (F.col("slot") / F.col("per_pass")).cast("long"), F.pmod("slot", "per_pass")
    # the last, shorter block closes each pass, so a pass that stops early is exact
    block = F.when(at < F.col("n_full"), shuffled(
        at, F.col("n_full"), F.xxhash64(F.lit(seed), "source_no", turn))).otherwise(at)
    n_shards = F.greatest(F.lit(1), F.ceil(F.col("all_slots") / SLOTS_PER_SHARD))
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), n_shards)
    return slots.withColumn("all_slots", F.lit(all_slots)).select(
        draw.cast("long").alias("shard"), "source_no", "slot", block.alias("block"),
        F.when(turn < F.col("passes"), F.lit(block_words)).otherwise(
            F.col("rest") - at * block_words).alias("limit"))


def _starts(sized: DataFrame) -> DataFrame:
    """Rows of (source_no, row_no, order, size) with ``start``, their place in the source's stream.

    The ranges are cut by row number too, so equal rows in any number are split.
    """
    ranges = land(sized.repartitionByRange("source_no", "order", "row_no").withColumn(
        "range", F.spark_partition_id()), "mix-ranges")
    sums = ranges.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    earlier = sums.select("source_no", "range", (
        F.sum("words").over(_upto(["source_no"], "range")) - F.col("words")).alias("before"))
    ran = F.sum("size").over(_upto(["source_no", "range"], "order", "row_no")) - F.col("size")
    return ranges.withColumn("ran", ran).join(earlier, ["source_no", "range"]).withColumn(
        "start", F.col("before") + F.col("ran"))


def _places(starts: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The mix without its documents: which words of which row lie in which slot."""
    blocks = F.sequence((F.col("start") / block_words).cast("long"),
                        ((F.col("start") + F.col("size") - 1) / block_words).cast("long"))
    begin = F.greatest(F.col("block") * block_words, F.col("start"))
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    parts = starts.withColumn("block", F.explode(blocks)).select(
        "source_no", "row_no", "block", (begin - F.col("block") * block_words).alias("offset"),
        (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words"))
    return parts.join(slots, ["source_no", "block"]).withColumn(
        "n_words", F.least("n_words", F.col("limit") - F.col("offset"))).where("n_words > 0").select(
        "row_no", "shard", "slot", "source_no", "offset", "from_word", "n_words")


def mix(docs: DataFrame, text: str | None = "text", source: str = "source",
        size: Column | None = None, weights=WEIGHTS, max_passes: int = MAX_PASSES,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> Mix:
    """The documents' words, mixed so that each source has its target.

    A row of the mix is the part of one document that lies in one slot:
    ``shard``, ``slot``, ``source_no``, ``from_word``, ``n_words`` and the
    document as struct ``doc``, with ``text`` cut to that part.  With
    ``text=None`` and a ``size`` column, only the bookkeeping is done.
    """
    # written once, so that a row keeps its number
    documents = land(docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("doc"),
        column(source).cast("string").alias("source"),
        (n_words(text) if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), *[column(c) for c in docs.columns]).alias("order"),
        F.monotonically_increasing_id().alias("row_no")), "mix-documents")
    sources = land(source_targets(documents.select("source", "size"), weights, max_passes), "mix-targets")
    sized = documents.where("size > 0").join(
        sources.select(F.col("source").alias("of"), "source_no"),
        F.col("source").eqNullSafe(F.col("of"))).select("source_no", "row_no", "order", "size")
    # written first: the planner would take the small rows that slots are made from
    # for their size, and broadcast them however many there are
    slots = land(_slots(sources, block_words, seed), "mix-slots")
    parts = _places(_starts(sized), slots, block_words)

    place = ["shard", "slot", "source_no", "offset", "from_word", "n_words"]
    per_row = parts.groupBy("row_no").agg(F.collect_list(F.struct(*place)).alias("parts"))
    # never broadcast: the places grow with the documents
    taken = documents.select("row_no", "doc").join(per_row.hint("shuffle_hash"), "row_no")
    light = F.struct(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != text]).alias("doc")
    if text is None:
        rows = taken.select(light, F.explode("parts").alias("part"))
        return Mix(sources, documents, parts, rows.select("part.*", "doc"))
    # exploding keeps the word list a column that is made once per document
    words = F.explode(F.array(F.regexp_extract_all(
        F.col("doc").getField(text), F.lit(rf"(?:^[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"), F.lit(0))))

    def cut(part: Column) -> Column:
        own = F.slice("words", (part["from_word"] + 1).cast("int"), part["n_words"].cast("int"))
        return part.withField("text", F.array_join(own, ""))

    rows = taken.select(light, "parts", words.alias("words")).select(
        "doc", F.explode(F.transform("parts", cut)).alias("part"))
    return Mix(sources, documents, parts, rows.select(*[f"part.{c}" for c in place], "doc", "part.text"))


def _upto(groups: list[str], *order: str):
    return Window.partitionBy(*groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
