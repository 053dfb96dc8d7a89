"""Personal data and secrets in texts: fixed patterns plus weakly supervised spans.

Emails, IP addresses, payment cards and phone numbers are found by their
patterns and checks.  Credentials have no fixed pattern, so candidate strings
are judged by labelers that vote for, against or not at all: a key format, a
gazetteer of words that announce a credential, and the shape of the string and
its surroundings.  Expectation maximisation over the counts of vote patterns
estimates how reliable each labeler is; its posteriors then train a naive Bayes
classifier over span features, which also decides spans that no labeler knows.
Only counts per vote pattern and feature value, both of fixed number, reach the
driver; texts are searched by built-in functions alone.

Defined results for odd rows: a null or empty text has no spans.  Repeated rows
each get their spans.  Columns of the input named like a result are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.llm.tables import column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# Each pattern may only start where its first run of characters starts, or where
# the match before it ended: the leftmost matches stay the same, and a long run
# without a match is read once instead of once for each of its characters.
_LOCAL, _DOMAIN = r"A-Za-z0-9._%+-", r"A-Za-z0-9-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_DOMAIN}]++(?:\.[{_DOMAIN}]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Characters kept from before a span, as context for the labelers.
CONTEXT = 24
#: Words that announce a credential.
CREDENTIAL_WORDS = ("api_key", "apikey", "auth", "bearer", "credential", "key", "passwd",
                    "password", "private", "pwd", "secret", "token")

SPAN = "struct<start:int,end:int,value:string,before:string>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their places in code points."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # the text between the matches and the matches themselves add up to the places
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    return F.aggregate(pairs, start.cast(f"struct<at:int,spans:array<{SPAN}>>"),
                       lambda d, p: add(d, p).cast(f"struct<at:int,spans:array<{SPAN}>>"),
                       lambda d: d["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    from_right = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                 d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(from_right, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": n.between(13, 19) & luhn(_digits(value)),
        "phone": n.between(9, 15),
        "secret": F.lit(True),
    }[kind]


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``found``: per kind, the valid base spans and the candidates."""
    body = column(text)

    def of(kind: str) -> Column:
        return F.filter(matches(body, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))

    spans = F.struct(*[of(kind).alias(kind) for kind in KINDS])
    none = F.struct(*[F.array().cast(f"array<{SPAN}>").alias(kind) for kind in KINDS])
    # every kind needs a digit or an @, which most texts lack
    spans = F.when(F.regexp_like(body, F.lit("[0-9@]")), spans).otherwise(none)
    # exploding keeps the spans a column that is made once per text
    return docs.select(*[column(c) for c in docs.columns if c != "found"],
                       F.explode(F.array(spans)).alias("found"))


def votes(span: Column) -> list[Column]:
    """The labelers' votes on a candidate: 1 for, -1 against, 0 for no opinion."""
    value, before = span["value"], F.lower(span["before"])
    digits = F.length(_digits(value)) / F.length(value)
    key_format = F.when(F.regexp_like(value, F.lit("^(?:AKIA|ASIA)[A-Z0-9]{16}$")), 1).when(
        F.regexp_like(value, F.lit("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$")), 1).otherwise(0)
    announced = F.when(F.regexp_like(before, F.lit(
        rf"(?:{'|'.join(CREDENTIAL_WORDS)})[\x20\"':=]*$")), 1).otherwise(0)
    mixed = F.when(digits.between(0.08, 0.92), 1).otherwise(-1)
    in_address = F.when(F.regexp_like(before, F.lit(r"[/?&.@]$")), -1).otherwise(0)
    return [key_format, announced, mixed, in_address]


def features(span: Column) -> list[Column]:
    """Span features of few values each, as small integers."""
    value = span["value"]
    return [
        F.least(F.length(value) / 4, F.lit(15)).cast("int"),
        (F.length(_digits(value)) * 8 / F.length(value)).cast("int"),
        F.when(F.regexp_like(value, F.lit("^[a-z0-9]+$")), 0).when(
            F.regexp_like(value, F.lit("^[A-Z0-9]+$")), 1).otherwise(2),
        F.when(F.regexp_like(span["before"], F.lit(r"[=:\"']$")), 0).when(
            F.regexp_like(span["before"], F.lit(r"(?:^|\s)$")), 1).otherwise(2),
    ]


def posteriors(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of a true span for each vote pattern, by expectation maximisation.

    Votes are taken as independent given the truth.  The start trusts the
    majority; add-one counts keep every reliability inside (0, 1).
    """
    belief = {p: 0.5 + 0.4 * max(-1, min(1, sum(p))) for p in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        true = sum(n * belief[p] for p, n in counts.items())
        prior = (true + 1) / (total + 2)
        odds = {p: math.log(prior / (1 - prior)) for p in counts}
        for i in range(len(next(iter(counts), ()))):
            for vote in (-1, 0, 1):
                having = [p for p in counts if p[i] == vote]
                yes = sum(counts[p] * belief[p] for p in having)
                no = sum(counts[p] for p in having) - yes
                ratio = math.log((yes + 1) / (true + 3)) - math.log((no + 1) / (total - true + 3))
                for p in having:
                    odds[p] += ratio
        belief = {p: 1 / (1 + math.exp(-max(-50.0, min(50.0, odds[p])))) for p in counts}
    return belief


def train(found: DataFrame) -> tuple[float, list[dict[int, float]]]:
    """The span classifier: a bias and one weight per feature value, as log odds."""
    span = F.col("span")
    rows = found.select(F.explode("found.secret").alias("span")).groupBy(
        F.array(*votes(span)).alias("votes"), F.array(*features(span)).alias("features")
    ).count().collect()
    counts: dict[tuple[int, ...], float] = {}
    for r in rows:
        counts[tuple(r["votes"])] = counts.get(tuple(r["votes"]), 0) + r["count"]
    belief = posteriors(counts)
    yes = sum(r["count"] * belief[tuple(r["votes"])] for r in rows)
    no = sum(r["count"] for r in rows) - yes
    weights: list[dict[int, float]] = [{} for _ in range(4)]
    for i, by_value in enumerate(weights):
        for value in {r["features"][i] for r in rows}:
            having = [r for r in rows if r["features"][i] == value]
            a = sum(r["count"] * belief[tuple(r["votes"])] for r in having)
            b = sum(r["count"] for r in having) - a
            by_value[value] = math.log((a + 0.5) / (yes + 1)) - math.log((b + 0.5) / (no + 1))
    return math.log((yes + 1) / (no + 1)), weights


def annotate(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: array of (kind, start, end), by kind and then start."""
    found = find(docs, text)
    bias, weights = train(find(docs.select(column(text).alias("text"))))

    def is_secret(span: Column) -> Column:
        score = F.lit(bias)
        for value, by_value in zip(features(span), weights, strict=True):
            if by_value:
                table = F.create_map(*[F.lit(x) for pair in by_value.items() for x in pair])
                score = score + F.coalesce(F.element_at(table, value), F.lit(0.0))
        return score > 0

    place = lambda kind: lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    by_kind = [F.transform(F.col("found")[kind] if kind != "secret" else
                           F.filter(F.col("found.secret"), is_secret), place(kind)) for kind in KINDS]
    return found.select(*[column(c) for c in docs.columns if c not in ("found", "spans")],
                        F.concat(*by_kind).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    Where spans overlap, one mark with the kind of the earliest covers them all.
    """
    place = "struct<start:int,end:int,kind:string>"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = "struct<at:int,parts:array<string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        mark = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                        F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.array_append(done["parts"], mark))
                        .otherwise(done["parts"]).alias("parts")).cast(state)

    cut = F.aggregate(ordered.cast(f"array<{place}>"), start.cast(state), add, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
