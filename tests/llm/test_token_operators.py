"""Encoding, token files, language-model scores, source mix, vectors and URLs."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from ipwarden.llm import attention, bpe, jobs, mixing, neighbours, rans, scoring, token_files, urls
from ipwarden.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_encoding_equals_the_tokenizer_library(odd_docs, tokenizer_json):
    library = tokenizers.Tokenizer.from_str(tokenizer_json)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in bpe.decode(bpe.encode(odd_docs, tokenizer_json).drop("text"), tokenizer_json).collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 300_001])
def test_range_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 5000).astype(np.uint32)
    table = rans.Table.from_counts(np.bincount(ids, minlength=5001))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    step = rans.STEPS * rans.LANES
    for i in range(len(block.places)):
        assert (rans.decode(block, table, i, 1) == ids[i * step:(i + 1) * step]).all()


def test_token_files_keep_order_and_ids(odd_docs, tokenizer_json, monkeypatch):
    folder = new_work_dir(odd_docs.sparkSession, "token-files-test")
    token_files.write(odd_docs, folder, tokenizer_json)
    library, at = tokenizers.Tokenizer.from_str(tokenizer_json), 0
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = token_files.read(odd_docs.sparkSession, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        want = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.start == at
        at += len(want)


def test_damaged_block_is_noticed():
    table = rans.Table.from_counts(np.array([5, 1]))
    block = rans.encode(np.array([0, 1, 0], np.uint32), table)
    row = {"part": 0, "block": 0, "n_tokens": 3, "words": block.words.tobytes() + b"x", "crc32": zlib.crc32(b"")}
    with pytest.raises(ValueError, match="damaged"):
        token_files.block_ids(row, table)


def test_attention_gradients():
    model = attention.Attention(9, seed=1)
    rows = np.random.default_rng(0).integers(0, 9, (3, attention.WINDOW + 1))
    before = model._gradients(rows[:, :-1], rows[:, 1:])[0]
    after = model.fit(np.repeat(rows, 4, axis=0), steps=60, batch=12)
    assert after < before * 0.8


def test_context_tells_rare_ids_apart():
    # made-up texts: each of 200 equally rare ids is followed by one of its own; 400 is the end
    first = np.random.default_rng(0).integers(0, 200, (4000, attention.WINDOW // 2))
    texts = np.stack([first, 200 + first], axis=2).reshape(len(first), -1)
    model = attention.Attention(401, counts=np.bincount(texts.ravel(), minlength=401))
    model.fit(np.column_stack([np.full(3900, 400), texts[:3900]]))
    new = texts[3900:]
    scores = model.score(new.ravel(), np.arange(0, new.size + 1, attention.WINDOW)).reshape(new.shape)
    # counts alone give each of them 1 in 200
    assert scores[:, 1::2].mean() > math.log(0.2)


def test_every_token_is_scored_once_in_context():
    model = attention.Attention(9)
    classes, ends = np.random.default_rng(0).integers(0, 8, 200), np.array([0, 0, 90, 91, 200])
    scores = model.score(classes, ends)
    assert np.isfinite(scores).all() and (scores < 0).all()
    # a text's scores do not depend on its neighbours
    assert np.allclose(scores[91:], model.score(classes[91:], np.array([0, 109])), atol=1e-4)


def test_training_covers_every_document(odd_docs, tokenizer_json, monkeypatch):
    library = tokenizers.Tokenizer.from_str(tokenizer_json)
    end = library.encode(" \n").ids[0]
    steps = scoring.training_steps(odd_docs, end, tokenizer_json).cache()
    learned = Counter()
    for r in steps.collect():
        learned.update(np.frombuffer(r.windows, "<i4").reshape(-1, attention.WINDOW + 1)[:, 1:].ravel().tolist())
    texts = [" ".join(["", *re.sub("[A-Z]", lambda m: m.group().lower(), d.text or "").split()]) for d in odd_docs.collect()
             if not re.search("[^ -~\n\t]", d.text or "")]
    wanted = Counter(i for t in texts for i in library.encode(t, add_special_tokens=False).ids)
    assert all(learned[i] >= n for i, n in wanted.items())
    # several tasks learn side by side
    monkeypatch.setattr(scoring, "LEAST_STEPS", 1)
    counts = np.bincount([*learned.elements()], minlength=library.get_vocab_size())
    model = attention.Attention(len(counts), counts=counts, end=end)
    rows = np.concatenate([np.frombuffer(r.windows, "<i4").reshape(-1, attention.WINDOW + 1) for r in steps.collect()])
    loss = lambda: model._gradients(rows[:, :-1], rows[:, 1:])[0]
    before = loss()
    scoring.train(model, steps)
    assert loss() < before


def test_scores_against_word_counts(odd_docs, tokenizer_json):
    held_out = F.col("doc_id") % 5 == 1
    docs = odd_docs.collect()
    tokens = {d.doc_id: [*WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), d.text or "")), "\n"] for d in docs}
    counts = Counter(t for i, ts in tokens.items() if i % 5 != 1 for t in ts)
    n, total = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    for r in scoring.score(odd_docs, held_out, tokenizer_json).collect():
        mine = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 1, len(mine), n)
        assert r.n_known == sum(counts[t] > 0 for t in mine)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / total) for t in mine))
        assert math.isfinite(r.score) and r.score < 0


def test_mix_reaches_targets(odd_docs):
    mixed = mixing.mix(odd_docs, block_words=16)
    rows = mixed.rows.cache()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in odd_docs.collect()}
    taken = {r.source_no: r.n for r in rows.groupBy("source_no").agg(F.sum("n_words").alias("n")).collect()}
    sources = mixed.sources.orderBy("source_no").collect()
    assert [s.source for s in sources] == ["s0", "s1", "s2", "s3", None]
    for s in sources:
        assert abs(taken.get(s.source_no, 0) - s.target) <= 1 and s.target <= 3 * s.source_size + 1e-6
    assert sum(s.target for s in sources) == pytest.approx(sum(sizes.values()))
    for r in rows.groupBy("doc.doc_id").agg(F.sum("n_words").alias("n")).collect():
        assert r.n <= 3 * sizes[r.doc_id]
    assert all(len(WORD.findall(r.text)) == r.n_words for r in rows.collect())
    again = mixing.mix(odd_docs.repartition(5), block_words=16).rows.select("shard", "slot", "offset", "text")
    assert again.exceptAll(rows.select(*again.columns)).count() == 0
    assert mixing.mix(odd_docs.limit(0)).rows.count() == 0


def test_mix_of_repeated_rows_and_ids(spark, tmp_path):
    # half of all rows are equal; two ids repeat and some are null
    rows = [(7, "the same few words", "s0")] * 60 + [(None, f"row {i} has five words", "s0") for i in range(30)]
    rows += [(8, "other text " * (i + 1), "s1") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    taken = jobs.source_mix(spark, str(tmp_path)).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in taken)
    for source in ("s0", "s1"):
        of = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 1
    repeated = [r.text for r in mixing.mix(docs, block_words=8).rows.where("doc.doc_id = 7").collect()]
    assert repeated and all(text in "the same few words" for text in repeated)


def test_permutation_visits_every_block(spark):
    for n in (1, 2, 7, 100):
        rows = spark.range(n).select(mixing.shuffled(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(3000, 16)).astype(np.float32)
    data[100:400] = data[100]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), (5080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    right = 0
    for query, got in found.items():
        scores = (data.astype(np.float64) * data[query].astype(np.float64)).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(3000), -scores]) if i != query][:20]
        right += len(set(best) & {i for i, _ in got})
        assert len(got) == 20 and all(s == pytest.approx(scores[i], abs=1e-12) for i, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
    assert right >= 0.9 * 20 * len(found)


def test_vectors_and_queries_divided_among_tasks(spark, monkeypatch):
    for name, value in (("SLOT_ROWS", 300), ("ASKED_ROWS", 40), ("BUCKET_ROWS", 100), ("HELD", 500)):
        monkeypatch.setattr(neighbours, name, value)
    data = np.random.default_rng(1).normal(size=(2000, 8))
    data[500:1200] = data[500] + np.arange(700)[:, None] * 1e-9  # one bucket for several tasks
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    assert set(found) == set(range(0, 2000, 20)) and all(len(x) == 20 for x in found.values())
    right = [len(found[q] & {i for i in np.argsort(-(data @ data[q]))[:21].tolist() if i != q}) for q in found]
    assert np.mean(right) >= 0.9 * 20


@pytest.mark.parametrize("long_one", [False, True])
def test_lone_vectors_find_their_neighbours(spark, monkeypatch, long_one):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(6000, 32))
    if long_one:
        data[1] *= 30
    else:  # four of five vectors lie in tight groups of 40
        data[1200:] = np.repeat(data[1200:1320], 40, axis=0) + rng.normal(size=(4800, 32)) * 1e-3
        data /= np.linalg.norm(data, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    assert set(found) == set(range(0, 6000, 20)) and all(len(x) == 20 for x in found.values())
    right = [len(found[q] & {i for i in np.argsort(-(data @ data[q]))[:21].tolist() if i != q}) for q in range(0, 1200, 20)]
    assert np.mean(right) >= 0.9 * 20


def test_url_verdicts(spark):
    listed = spark.createDataFrame(
        [("org", "/", "allow", 1), ("a.org", "/x", "block", 1), ("a.org", "/x/y", "allow", 1), ("bad.com", "", "block", 0)],
        "host string, path string, verdict string, priority int")
    cases = {"http://A.org/x1?q": "block", "https://b.a.org/x/y#t": "allow", "http://za.org/x": "allow", "http://bad.com": "block",
             "http://notbad.com/": None, "bad.com/x": None, None: None, "": None, "s://x://y": None, "http://org": None}
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate([*cases, "http://A.org/x1?q"])], "id long, url string, verdict string")
    rows = urls.judge(pages, listed).collect()
    assert len(rows) == len(cases) + 1
    assert all(r.verdict == cases[r.url] for r in rows)
    assert urls.judge(pages, listed.limit(0)).where("verdict is null").count() == len(rows)
