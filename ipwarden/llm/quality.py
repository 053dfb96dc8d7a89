"""Rule ledger: every quality rule is evaluated once and kept as one bit.

``ledger`` measures each text once and stores, beside the measurements, a
bitmask ``failures`` with one bit per failed rule.  A policy is a named mask
over those bits, so changing or versioning a policy never reads a text again:
``judge`` tests the mask, and ``ablation`` tells from grouped bitmasks how many
documents each rule alone removes.

Defined results for odd rows: a null or empty text has no words, so every
count is zero and the rule on short texts fails.  Repeated rows are measured
each for themselves; columns of the input that share a name with a measurement
are replaced by it.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

REPEAT_SPAN = 8
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_stutters", "n_letters", "n_upper", "n_exclamations")


def repeated_words(words: list[bytes], span: int = REPEAT_SPAN) -> int:
    """Words lying in a window of ``span`` (a power of two) words found more than once."""
    n = len(words)
    if n <= span:
        return 0
    first: dict[bytes, int] = {}
    ids = np.array(list(map(first.setdefault, words, range(n))), dtype=np.uint64)
    if len(first) == n:
        return 0
    # equal windows have equal hashes, so texts without equal hashes are done
    hashed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, width = 0xD6E8FEB86659FD93, 1
    while width < span:
        hashed = hashed[:-width] * np.uint64(factor) + hashed[width:]
        factor = factor * factor % 2**64
        width *= 2
    ordered = np.sort(hashed)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # exact: number the windows of 2, 4, 8 ... words by the pairs they are made of
    ranks, width = ids.astype(np.int64), 1
    while width < span:
        ranks = np.unique(ranks[:-width] * n + ranks[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    covered = np.zeros(n + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + span, -1)
    return int(np.count_nonzero(np.cumsum(covered[:n]) > 0))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at space and \\t to \\r only
    if not words:
        return (0, 0, len(data) - len(data.translate(None, SYMBOLS)), data.count(b"\n") + 1,
                0, 0, 0, 0, 0, 0)
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    lines = Counter(data.split(b"\n"))
    repeats = sum(k - 1 for line, k in lines.items() if k > 1 and line.strip())
    return (
        len(words),
        len(text) - spaces,
        len(data) - len(data.translate(None, SYMBOLS)),
        lines.total(),
        repeats,
        repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
        len(data) - len(data.translate(None, LETTERS)),
        len(data) - len(data.translate(None, UPPER)),
        data.count(b"!"),
    )


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measured(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(x) for x in text], columns=MEASURES)


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for the texts that break the rule; ``bit`` never changes."""

    name: str
    bit: int
    fails: Callable[[], Column]


def _share(part: str, of: str, percent: int) -> Column:
    return F.col(part) * 100 > F.col(of) * percent


RULES = (
    Rule("too_few_words", 0, lambda: F.col("n_words") < 20),
    Rule("repeated_passages", 1, lambda: _share("n_repeat_words", "n_words", 30)),
    Rule("symbols", 2, lambda: _share("n_symbols", "n_words", 25)),
    Rule("repeated_lines", 3, lambda: _share("n_dup_lines", "n_lines", 50)),
    Rule("capitals", 4, lambda: _share("n_upper", "n_letters", 50)),
    Rule("exclamations", 5, lambda: _share("n_exclamations", "n_words", 25)),
    Rule("long_words", 6, lambda: F.col("word_chars") > F.col("n_words") * 40),
    Rule("stutters", 7, lambda: _share("n_stutters", "n_words", 20)),
)
BASE_RULES = ("too_few_words", "repeated_passages")

#: Policies by version: the rules a document must pass.  Versions are only added.
POLICIES = {
    "base-1": BASE_RULES,
    "prose-1": tuple(r.name for r in RULES),
}


def policy_mask(version: str) -> int:
    return sum(1 << r.bit for r in RULES if r.name in POLICIES[version])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``, one bit per broken rule."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, "failures", "_measured")]
    out = docs.select(*kept, measured(F.col(text)).alias("_measured"))
    out = out.select(*[F.col(f"`{c}`") for c in out.columns if c != "_measured"], "_measured.*")
    bits = [F.when(r.fails(), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return out.withColumn("failures", failures.cast("long"))


def passes(version: str) -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger_rows: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that no other rule fails.

    Documents are first counted by their bitmask (at most 2^rules groups), so
    the texts and the document rows are read once for all rules.
    """
    mask = policy_mask(version)
    patterns = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = [r for r in RULES if r.name in POLICIES[version]]
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
        for r in rules])).alias("r")
    return patterns.select("bits", "n", per_rule).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)
              ).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)
              ).alias("n_failed_alone"))
