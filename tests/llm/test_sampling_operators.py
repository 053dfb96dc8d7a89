"""Token counts, resampling towards a target and whitening, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ipwarden.llm import resampling, spectrum, token_counts, whitening


@pytest.fixture(scope="module")
def word_tokenizer_json() -> str:
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


# -- token counts ----------------------------------------------------------
#: Made-up pieces where a cut would go wrong: contractions, marks, jamo, special tokens.
PIECES = ["it's", "we'll", "''re", "<|endoftext|>", "<|startoftext|>x", "é", "ạ̇", "한",
          "İ", "漢字", "。", "12 345", "!!??", "क़", "naïve", "́̂", "‍", "ς", "\x00", "word"]


def test_huge_texts_count_like_whole_ones(word_tokenizer_json):
    library = Tokenizer.from_str(word_tokenizer_json)
    rng = random.Random(4)
    for chunk, overlap in ((60, 40), (100, 2), (300, 64)):
        counter = token_counts.TokenCounter(word_tokenizer_json, chunk, overlap)
        for spaces in (["", " "], [""], [" ", "\n\n", " "]):
            for _ in range(40):
                text = "".join(rng.choice(PIECES) + rng.choice(spaces) for _ in range(rng.randrange(400)))
                want = len(library.encode(text, add_special_tokens=False))
                assert counter.count_huge(text) == want, (chunk, text)
                assert counter.count(pa.array([text], pa.large_string())).tolist() == [want]
        for text in ("x" * 5000, " " * 5000, "'" * 999 + "s", "́" * 700, "漢字。" * 500):
            assert counter.count_huge(text) == len(library.encode(text, add_special_tokens=False))


def test_token_counts_of_odd_rows(odd_docs, word_tokenizer_json):
    library = Tokenizer.from_str(word_tokenizer_json)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    counted = token_counts.count_tokens(odd_docs, word_tokenizer_json, limit=50)
    assert counted.columns == ["doc_id", "lang", "source", "failures", "n_bytes", "n_tokens", "over_limit"]
    rows = counted.collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = len(library.encode(texts[r.doc_id], add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), want, want > 50)
    assert token_counts.count_tokens(odd_docs.limit(0), word_tokenizer_json).count() == 0


# -- resampling ------------------------------------------------------------
def plain_features(text: str | None, longest: int = 2) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_python(odd_docs):
    docs = odd_docs.withColumn("rank", F.lit("replaced"))
    target = docs.sparkSession.createDataFrame([("Rain on GREEN hills.",), (None,), ("stone, stone",)], "t string")
    count = lambda texts: Counter(zlib.crc32(f.encode()) % 10_000 for x in texts for f in plain_features(x))
    texts = {r.doc_id: r.text for r in docs.collect()}
    s, t = count(texts.values()), count([r.t for r in target.collect()])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want = {}
    for i, text in texts.items():
        features = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = [i for i in want if len(plain_features(texts[i], 1)) >= 20]
    drawn = sorted(enough, key=lambda i: (-want[i][2], i))[:25 * len(enough) // 100]
    for rank, i in enumerate(drawn, 1):
        want[i][3] = rank
    rows = resampling.resample(docs.repartition(5), target, 25, target_text="t").collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == want and len(drawn) > 5


def test_resampling_ties_repeats_and_empty_tables(odd_docs):
    target = odd_docs.select("text")
    doubled = odd_docs.union(odd_docs).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    ranks = [r["rank"] for r in resampling.resample(doubled, target.limit(0), 50).where("rank is not null").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and ranks
    assert resampling.resample(odd_docs.limit(0), target, 25).count() == 0


def test_longer_runs():
    found = Counter()
    for text, crc in resampling.word_runs(pa.array(["a b c a b c", "", "c"], pa.large_string()), 3):
        found.update(zip(text.tolist(), crc.tolist()))
    want = Counter((i, zlib.crc32(f.encode())) for i, t in enumerate(["a b c a b c", "", "c"]) for f in plain_features(t, 3))
    assert found == want


# -- whitening -------------------------------------------------------------
def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    m = turn @ np.diag(values) @ turn.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    [5.0, 3, 2, 1, 0.5], [4.0, 4, 4, 1, 1], [7.0, 7 - 1e-7, 1, 0, 0], [1e9, 1, 1e-3, 0, 0], [2.0], [0.0, 0.0]])
def test_leading_eigenvalues(values):
    m = symmetric(values)
    for shift in np.random.default_rng(1).normal(size=9) * 4:
        assert spectrum.count_above(m, shift) == (np.linalg.eigvalsh(m) > shift).sum()
    found, vectors = spectrum.leading(m, 4)
    positive = [v for v in values if v > 1e-11 * max(values)][:4]
    assert found == pytest.approx(positive, rel=1e-9, abs=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-7)
    assert np.allclose(m @ vectors.T, vectors.T * found, atol=1e-11 * max(1, *values))


def test_counts_need_no_diagonal():
    # no single pivot exists at first; the eigenvalues are 1 and -1
    assert spectrum.count_above(np.array([[0.0, 1], [1, 0]]), 0.0) == 1
    assert spectrum.leading(np.eye(3), 2)[0] == pytest.approx([1.0, 1.0])


def test_whitening(spark):
    rng = np.random.default_rng(0)
    data = (rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) / 8).astype(np.float32)
    odd = [None, [], [1.0], [float("nan")] * 12, [None] + [0.5] * 11, [float("inf")] * 12, [1e30] * 12]
    rows = [(i, v, "x") for i, v in enumerate([*data.tolist(), *odd, data[0].tolist()])]
    table = spark.createDataFrame(rows, "id long, v array<float>, whitened string").repartition(7)
    fitted = whitening.fit(table, "v", 5)
    whole = np.floor(1024 * np.vstack([data, data[:1]]).astype(np.float64)).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert fitted.variances == pytest.approx(values[::-1][:5], rel=1e-12)
    assert fitted.explained == pytest.approx(values[::-1][:5] / values.sum(), rel=1e-12)
    out = whitening.apply(table, "v", fitted).cache()
    got = {r.id: r for r in out.collect()}
    assert set(got) == {*range(900), 907} and fitted.n == 901
    apart = 901 * whole - whole.sum(axis=0)
    want = (whole - whole.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = np.array([got[i].whitened for i in [*range(900), 907]])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert [int(got[i].deviation) for i in [*range(900), 907]] == (apart**2).sum(axis=1).tolist()
    assert whitening.identity_error(out, 5) < 1e-9


def test_whitening_without_spread(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "id long, v array<double>")
    fitted = whitening.fit(table, "v")
    assert len(fitted.variances) == 0 and [r.whitened for r in whitening.apply(table, "v", fitted).collect()] == [[], []]
    empty = whitening.fit(table.limit(0), "v")
    assert empty.n == 0 and whitening.apply(table.limit(0), "v", empty).count() == 0


def test_large_entries_stay_exact(spark):
    data = [[2.0**30, -1.0], [-(2.0**30), 3.0], [7.0, 1.0]]
    fitted = whitening.fit(spark.createDataFrame([(v,) for v in data], "v array<double>"), "v")
    x = [[int(1024 * e) for e in v] for v in data]
    sums = [sum(c) for c in zip(*x)]
    assert fitted.sums == sums
    assert whitening.deviations(np.array(x), fitted) == [sum((3 * e - s) ** 2 for e, s in zip(v, sums)) for v in x]
