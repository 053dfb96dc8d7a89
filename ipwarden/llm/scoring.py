"""Log probabilities of texts under a language model learned from the corpus.

A causal self-attention model reads a text's subword ids and predicts each next
one, up to the id that ends the text.  The score is the sum of their log
probabilities, so the probabilities of all texts, as chains of ids, add up to 1.
Beside it stands a base score from the words' shares of all training tokens.
Frequent words and attention weights are of fixed size and go to every task; all
other words meet their counts in a join.

The attention weights learn from every subword of every training document.
Tasks train side by side on their share of the windows, more of them for a larger
corpus, and after each of ``ROUNDS`` rounds their weights are averaged.  All texts
are scored whole.

Defined results for odd rows: a null or empty text is its end token alone.
Repeated rows score alike.  Rows without a document id are training rows.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipwarden.llm.attention import WINDOW, Attention
from ipwarden.llm.bpe import cut, gather, text_batches, text_buffer, tokenizer_of
from ipwarden.llm.tables import column, land

FREQUENT_WORDS = 200_000
#: Windows in a training step; a small corpus is repeated until ``LEAST_STEPS`` are made.
STEP_WINDOWS, LEAST_STEPS = 128, 600
ROUNDS, RATE = 5, 0.01
#: Rows of a weight matrix that are averaged together.
PART_ROWS = 512
BATCH_BYTES = 4 << 20
#: Closes every text.  Words hold no white space, so no word equals it.
END = "\n"


def words_of(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words and end tokens, each with a space before it, and each text's first.

    ASCII letters are in lower case.
    """
    plain = [b" ".join([b"", *x.lower().split(), END.encode()]) for x in texts.cast(pa.large_binary()).to_pylist()]
    data, ends = text_buffer(pa.array(plain, pa.large_binary()))
    return cut(data, ends, np.flatnonzero(data == 32))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, words as ``words_of`` gives them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, BATCH_BYTES):
            found = words_of(texts)[0].value_counts()
            yield pa.record_batch([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int = FREQUENT_WORDS) -> pd.DataFrame:
    """The most frequent words with their counts, at most ``limit`` of them.

    Words fall into classes of counts, eight for each doubling; whole classes are
    taken from the top while they fit, so no task or driver sorts the words.
    """
    count_class = F.floor(8 * F.log2("n"))
    least, reached = None, 0
    for row in counts.groupBy(count_class.alias("c")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("c")).collect():
        reached += row["words"]
        if reached > limit:
            break
        least = row["c"]
    return counts.where(F.lit(False) if least is None else count_class >= least).toPandas()


def count_subwords(words: DataFrame, tokenizer_json: str) -> np.ndarray:
    """How often each subword id occurs in the counted words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_json)
        total = np.zeros(tokenizer.size)
        for batch in batches:
            ids, begins = tokenizer.encode_all(batch.column(1).cast(pa.large_string()))
            total += np.bincount(ids, np.repeat(batch.column(0).to_numpy(), np.diff(begins)), tokenizer.size)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(tokenizer_of(tokenizer_json).size)
    for row in words.select("n", "word").mapInArrow(counted, "id long, n double").groupBy("id").agg(
            F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def _subwords(words: pa.LargeStringArray, tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of all texts in one array, and where each word's ids begin and end."""
    coded = words.dictionary_encode()
    ids, begins = tokenizer_of(tokenizer_json).encode_all(coded.dictionary)
    index = coded.indices.to_numpy()
    lengths = np.diff(begins)[index]
    return gather(ids, begins[index], lengths), np.append(0, np.cumsum(lengths))


def training_steps(docs: DataFrame, end_id: int, tokenizer_json: str) -> DataFrame:
    """(round, windows): all subwords of all texts, in windows dealt out to training steps.

    A window is ``WINDOW + 1`` ids, of which all but the first are learned.  The last
    window of a text reaches back to be full; a text shorter than that is filled with end ids.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for _, texts in text_batches(batches, BATCH_BYTES):
            words, first = words_of(texts)
            ids, begins = _subwords(words, tokenizer_json)
            ends = begins[first]
            sizes = np.diff(ends)
            starts = ends[:-1] + np.arange(len(sizes))
            ids = np.insert(ids, ends[:-1], end_id)
            n = -(-sizes // WINDOW)
            text = np.repeat(np.arange(len(n)), n)
            number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
            begin = starts[text] + np.minimum(number * WINDOW, np.maximum(sizes[text] - WINDOW, 0))
            order = rng.permutation(len(begin))
            found = []
            for lo in range(0, len(order), STEP_WINDOWS):
                some = order[lo:lo + STEP_WINDOWS]
                at = begin[some, None] + np.arange(WINDOW + 1)
                inside = at <= (starts + sizes)[text[some], None]
                found.append(np.where(inside, ids[np.minimum(at, len(ids) - 1)], end_id).astype("<i4").tobytes())
            yield pa.record_batch([pa.array(rng.integers(0, ROUNDS, len(found))), pa.array(found, pa.binary())],
                                  ["round", "windows"])

    return docs.select("text").mapInArrow(dealt, "round long, windows binary")


def train(model: Attention, steps: DataFrame) -> None:
    """Fit the model's weights to all windows of ``training_steps``."""
    context = steps.sparkSession.sparkContext
    n_steps = steps.count()
    # both the tasks and the steps of each grow with the corpus
    workers = max(1, round(n_steps**0.5 / 16))
    repeats = -(-LEAST_STEPS // max(1, n_steps))
    per_round = max(1, n_steps * repeats / workers / ROUNDS)
    for number in range(ROUNDS):
        shared = context.broadcast(model)

        def fitted(batches: Iterator[pa.RecordBatch], number: int = number,
                   shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            windows = (np.frombuffer(x.as_buffer(), "<i4").reshape(-1, WINDOW + 1).astype(np.int64)
                       for batch in batches for x in batch.column(0))
            if repeats > 1:
                windows = [*windows] * repeats
            done = lambda step: min(0.99, (number + step / per_round) / ROUNDS)
            _, changed = own.learn(windows, lambda step: RATE * (1 - done(step)))
            for name, values in own.p.items():
                for lo in range(0, len(values), PART_ROWS):
                    weight = changed[name][lo:lo + PART_ROWS]
                    if weight.any():
                        weighted = values[lo:lo + PART_ROWS].reshape(len(weight), -1) * weight[:, None]
                        yield pa.record_batch([pa.array([name]), pa.array([lo]), pa.array([
                            np.column_stack([weighted, weight]).astype("<f4").tobytes()])], ["name", "begin", "rows"])

        def summed(parts: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(x, "<f4").astype(np.float64) for x in parts["rows"])
            return parts.head(1).assign(rows=[total.astype("<f4").tobytes()])

        kind = "name string, begin long, rows binary"
        parts = steps.where(F.col("round") == number).select("windows").coalesce(workers).mapInArrow(fitted, kind)
        for part in parts.groupBy("name", "begin").applyInPandas(summed, kind).collect():
            values = model.p[part["name"]][part["begin"]:part["begin"] + PART_ROWS]
            rows = np.frombuffer(part["rows"], "<f4").reshape(len(values), -1)
            # a row weighs as many steps as changed it; one that no task changed stays
            new = rows[:, -1] > 0
            values[new] = (rows[new, :-1] / rows[new, -1:]).reshape(values[new].shape)
        shared.destroy()


def score(docs: DataFrame, held_out: Column, tokenizer_json: str, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Per document: key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents for which ``held_out`` is true are scored but not learned from.
    Scores are log10 probabilities: ``score`` is the model's of the text's subwords,
    the base score that of single words.
    """
    rows = docs.select(column(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       column(text).cast("string").alias("text"))
    learned = rows.where(~F.col("held_out"))
    counts = land(count_words(learned), "word-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = n_train + 0.5 * (n_distinct + 1)
    often = frequent_words(counts)
    tokenizer = tokenizer_of(tokenizer_json)
    end_id = int(tokenizer.encode(" " + END)[0])
    model = Attention(tokenizer.size, counts=count_subwords(counts, tokenizer_json), end=end_id)
    train(model, land(training_steps(learned, end_id, tokenizer_json), "training-steps"))
    shared = docs.sparkSession.sparkContext.broadcast(
        (often["word"].tolist(), often["n"].to_numpy(), model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, n, model = shared.value
        frequent = pa.array(frequent, pa.large_string())
        for batch, texts in text_batches(batches, BATCH_BYTES):
            words, first = words_of(texts)
            ids, begins = _subwords(words, tokenizer_json)
            upto = np.append(0, np.cumsum(model.score(ids, begins[first]), dtype=np.float64))
            place = pc.index_in(words, value_set=frequent).fill_null(-1).to_numpy(zero_copy_only=False)
            known = place >= 0
            count = np.where(known, n[np.maximum(place, 0)] if len(n) else 0, 0) + 0.5
            # the others wait for their counts
            add = lambda values: np.diff(np.append(0, np.cumsum(np.where(known, values, 0)))[first])
            others = np.append(0, np.cumsum(~known))[first].astype(np.int32)
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(np.diff(first)), pa.array(add(1)), pa.array(add(np.log10(count))),
                 pa.array(np.diff(upto[begins[first]]) / np.log(10)),
                 pa.ListArray.from_arrays(pa.array(others), words.filter(pa.array(~known)).cast(pa.string()))],
                ["key", "held_out", "n_tokens", "known", "base", "score", "words"])

    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.mapInArrow(scored, f"key {kind}, held_out boolean, n_tokens long, known long, base double, "
                            "score double, words array<string>")
    parts = land(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = parts.select("row", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_base"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return parts.join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", plus("known", "more_known").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        "score")
