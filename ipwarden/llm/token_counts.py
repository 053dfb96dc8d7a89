"""Exact token counts of texts of any length, as a tokenizer file's own library gives them.

A huge text is encoded in overlapping chunks with offsets, so memory does not
grow with it.  Neighbouring chunks are spliced where both start a word at the
same character.  Splitting a text into words looks at no character before a
word's start, so from such a place on both agree for good, given that

* the character there joins no earlier one when the text is normalised, and
* the earlier chunk goes on far enough to see that its word starts there, and
  no special token's text.

Where an overlap holds no such place, it is doubled, up to a chunk that takes
all text since the last splice.

Other texts are counted by their words between white space, where a word always
ends; each distinct word is encoded once per worker.  Words of plain letters go
straight to the merges.  All this rests on the tokenizer lower-casing text,
dropping white space and parting letters from punctuation, as ``word_bpe`` files do.

Defined results for odd rows: a null text counts as empty and has 0 bytes and 0
tokens.  Repeated rows are counted alike.  Columns of the input named like a
result are replaced.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ipwarden.llm.bpe import text_batches
from ipwarden.llm.tables import column

#: Characters of a chunk, and of its first overlap with the next; longer texts are huge.
CHUNK, OVERLAP = 32_768, 256
#: Characters after a splice that the earlier chunk must have seen: more than any special token.
SEEN_AHEAD = 32
#: Distinct words that a worker remembers, about 100 MB.
KNOWN_WORDS = 1_000_000
#: Marks after a word; a run of them is a word of its own to the tokenizer.
MARKS = ".,;:!?"
#: Documents are counted together up to this many bytes, as words recur more in more text.
BATCH_BYTES = 8 << 20


@lru_cache(maxsize=4096)
def starts_afresh(char: str) -> bool:
    """Whether a character stays apart from all earlier ones, and one, in normalised text."""
    return (unicodedata.category(char)[0] != "M" and not "ᄀ" <= char <= "ᇿ"
            and len(unicodedata.normalize("NFC", char).lower()) == 1)


class Chunk:
    """The tokens of ``text[begin:end]``, and where words start in a part of it."""

    def __init__(self, tokenizer: Tokenizer, text: str, begin: int, end: int):
        self.coded = tokenizer.encode(text[begin:end], add_special_tokens=False)
        self.begin, self.end, self.n_tokens = begin, min(end, len(text)), len(self.coded)

    def start(self, token: int) -> int:
        return self.begin + self.coded.token_to_chars(token)[0]

    def word_starts(self, begin: int, end: int) -> dict[int, int]:
        """Each character from ``begin`` to ``end`` where a word starts, with the tokens before it."""
        # tokens follow the text, so the first one of interest is found by halving
        first = bisect_left(range(self.n_tokens), begin, key=self.start)
        starts: dict[int, int] = {}
        for token in range(first, self.n_tokens):
            if self.start(token) > end:
                break
            if token == 0 or self.coded.token_to_word(token) != self.coded.token_to_word(token - 1):
                starts.setdefault(self.start(token), token)
        return starts


class TokenCounter:
    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}
        self.marks = {"": 0}

    def splice(self, text: str, left: Chunk, right: Chunk) -> tuple[int, int] | None:
        """The last character from which both chunks give the same tokens for good.

        Returned as the number of tokens before it in each chunk.
        """
        of_left = left.word_starts(right.begin, left.end - SEEN_AHEAD)
        of_right = right.word_starts(right.begin, left.end - SEEN_AHEAD)
        common = [p for p in of_left.keys() & of_right.keys() if starts_afresh(text[p])]
        return (of_left[max(common)], of_right[max(common)]) if common else None

    def count_huge(self, text: str) -> int:
        """Tokens of one text, encoded in overlapping chunks."""
        left, skipped = Chunk(self.tokenizer, text, 0, self.chunk), 0
        counted = 0
        while left.end < len(text):
            overlap, joint = self.overlap, None
            while joint is None:
                begin = max(left.begin, left.end - overlap)
                right = Chunk(self.tokenizer, text, begin, left.end + max(self.chunk, overlap))
                # a chunk that starts where the last one did takes its place
                joint = (skipped, skipped) if begin == left.begin else self.splice(text, left, right)
                overlap *= 2
            # of each chunk, the tokens before its first joint are the earlier chunk's
            counted += joint[0] - skipped
            left, skipped = right, joint[1]
        return counted + left.n_tokens - skipped

    def learn(self, words: list[str]) -> None:
        """Note how many tokens each of these words has."""
        merges, others = self.tokenizer.model, []
        for word in words:
            letters = word.rstrip(MARKS)
            if letters.isascii() and letters.isalpha():
                marks = word[len(letters):]
                if marks not in self.marks:
                    self.marks[marks] = len(self.tokenizer.encode(marks, add_special_tokens=False))
                self.known[word] = len(merges.tokenize(letters.lower())) + self.marks[marks]
            else:
                others.append(word)
        coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, map(len, coded)))

    def count_words(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Tokens of each text, from those of its words between white space."""
        split = pc.ascii_split_whitespace(texts)
        coded = pc.list_flatten(split).dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        self.learn(new)
        lengths = np.array([self.known[w] for w in words], np.int64)[coded.indices.to_numpy()]
        owner = pc.list_parent_indices(split).to_numpy()
        running = np.append(0, np.cumsum(lengths))
        return np.diff(running[np.searchsorted(owner, np.arange(len(texts) + 1))])

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        huge = pc.greater(pc.utf8_length(texts), self.chunk)
        n = self.count_words(pc.if_else(huge, "", texts))
        for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
            n[i] = self.count_huge(texts[int(i)].as_py())
        return n


@lru_cache(maxsize=1)
def counter_of(tokenizer_json: str) -> TokenCounter:
    """One tokenizer per worker process."""
    return TokenCounter(tokenizer_json)


COUNTED = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
                      StructField("over_limit", BooleanType())])


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` in place of the text."""
    kept = [c for c in docs.columns if c != text and c not in COUNTED.names]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer_json)
        for batch, texts in text_batches(batches, BATCH_BYTES):
            n = counter.count(texts)
            yield pa.record_batch(
                [*batch.columns[:-1], pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                names=[*batch.schema.names[:-1], *COUNTED.names])

    rows = docs.select(*[column(c) for c in kept], column(text).cast("string").alias("text to count"))
    schema = StructType([*docs.select(*[column(c) for c in kept]).schema.fields, *COUNTED.fields])
    return rows.mapInArrow(counted, schema)
