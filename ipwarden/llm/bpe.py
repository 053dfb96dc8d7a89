"""Byte-level BPE encoding that encodes text shared between documents once.

Texts are cut where a rolling hash of the last bytes hits a fixed value, so the
same passage is cut at the same places in every document.  A chunk is encoded
once for all the places where it occurs: chunks that recur across the corpus
are counted, encoded up front and sent to every task (up to ``SHARED_BYTES`` of
text); all others are encoded once per batch of documents.

Tokens may span the joint of two chunks, so a chunk's token ids are only used
between its first and last settled place: a space after a printable ASCII
or accented character, where a new token starts whatever surrounds it.  The
text from the last settled place of one chunk to the first of the next is
encoded again as a piece of its own.  A chunk without a settled place joins
that piece, which so grows until both sides agree with the encoding of the
whole text.

Defined results for odd rows: a null text counts as empty and has no tokens.
Repeated rows are encoded alike.  Columns of the input named like a result are
replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ipwarden.llm.tables import column, release_memory

#: Bytes that the rolling hash covers, and the mean length of a chunk.
HASH_SPAN, CHUNK_BYTES = 32, 512
#: Text of recurring chunks that is encoded up front and held by every task.
SHARED_BYTES = 8 << 20
#: Documents are encoded or decoded together up to this many bytes, which bounds the
#: memory that a worker needs beside its tokenizer.
BATCH_BYTES = 2 << 20

#: How this tokenizer file's ByteLevel step splits text before the merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes
    follow from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """Encodes and decodes with the vocabulary of a byte-level ``tokenizer.json``.

    Ids of the vocabulary follow the order of its merges, so the rank-based
    encoder gives the same ids as the file's own library.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_of_char()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in added}
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.size = max(tokens) + 1
        parts = [tokens.get(i, b"") for i in range(self.size)]
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._length = np.array([len(p) for p in parts], np.int64)
        self._begin = np.cumsum(self._length) - self._length
        self.starts_word = np.array([p[:1] == b" " for p in parts])

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_all(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end.

        Texts are cut at every settled place, and equal pieces encoded once.
        """
        data, ends = text_buffer(texts)
        pieces, first = cut(data, ends, settled_places(data))
        coded = pieces.dictionary_encode()
        ids, begins = self._encode_pieces(coded.dictionary)
        index = coded.indices.to_numpy()
        lengths = np.diff(begins)[index]
        return gather(ids, begins[index], lengths), np.append(0, np.cumsum(lengths))[first]

    def counts(self, texts: pa.LargeStringArray) -> np.ndarray:
        """How often each id occurs in the encoded texts."""
        data, ends = text_buffer(texts)
        coded = cut(data, ends, settled_places(data))[0].dictionary_encode()
        ids, begins = self._encode_pieces(coded.dictionary)
        times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
        return np.bincount(ids, np.repeat(times, np.diff(begins)), self.size).astype(np.int64)

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        # pieces that start with their only space and end with a character other
        # than white space can be encoded as one text: their first tokens, alone,
        # start with a space.  \\p{Z} and the controls make up Unicode's white space
        plain = pc.match_substring_regex(pieces, r"^ [^ ]*[^\t-\r\x{85}\p{Z}]$").to_numpy(
            zero_copy_only=False)
        joined = self.encode(text_buffer(pieces.filter(pa.array(plain)))[0].tobytes().decode())
        lengths = np.zeros(len(pieces), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self.starts_word[joined]), append=len(joined))
        others = [self.encode(x) for x in pieces.filter(pa.array(~plain)).to_pylist()]
        lengths[~plain] = [len(x) for x in others]
        ids = np.empty(int(lengths.sum()), np.uint32)
        is_plain = np.repeat(plain, lengths)
        ids[is_plain] = joined
        ids[~is_plain] = np.concatenate([np.empty(0, np.uint32), *others])
        return ids, np.append(0, np.cumsum(lengths))

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids; bytes that are not UTF-8 become U+FFFD."""
        data = gather(self._bytes, self._begin[ids], self._length[ids]).tobytes()
        return data.decode("utf-8", "replace").encode()


def gather(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[begin:begin + length], one after another."""
    shift = begins - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def split_places(data: np.ndarray, span: int = HASH_SPAN, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Places where the hash of the last ``span`` (a power of two) bytes asks for a cut."""
    if len(data) <= span:
        return np.empty(0, np.int64)
    rolled, factor, width = data.astype(np.uint32) + np.uint32(1), 0x9E3779B1, 1
    while width < span:
        rolled = rolled[:-width] * np.uint32(factor) + rolled[width:]
        factor = factor * factor % 2**32
        width *= 2
    # high bits depend on all bytes of the span; a mean of 512 takes nine of them
    return np.flatnonzero(rolled >> np.uint32(32 - (mean - 1).bit_length()) == 0) + span


def text_buffer(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the places where texts begin and end."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, buffer = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(buffer or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def settled_places(data: np.ndarray) -> np.ndarray:
    """Spaces after a character that is surely no white space: tokens never reach across them.

    Those are the printable ones of ASCII and all from U+00C0 to U+07FF, which
    take two bytes.
    """
    at = np.flatnonzero(data == 32)
    at = at[at > 1]
    before, lead = data[at - 1], data[at - 2]
    return at[((before > 32) & (before < 127)) | ((before > 127) & (lead > 0xC2) & (lead < 0xE0))]


def cut(data: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts cut at ``places``: all pieces, and the number of each text's first."""
    marked = np.zeros(len(data) + 1, bool)
    marked[ends] = True
    marked[places] = True
    bounds = np.flatnonzero(marked)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(bounds, ends)


def chunks(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Texts as pieces to encode apart: inner parts of chunks, and the joints between them."""
    data, ends = text_buffer(texts)
    settled = settled_places(data)
    cuts = np.union1d(split_places(data), ends)
    at = np.searchsorted(settled, cuts)
    has = at[1:] > at[:-1]
    return cut(data, ends, np.append(settled[at[:-1][has]], settled[at[1:][has] - 1]))


@dataclass
class ChunkEncoder:
    """Encodes batches of texts; ``shared`` holds pieces that recur in the corpus."""

    tokenizer: ByteBPE
    shared: pa.LargeStringArray = field(default_factory=lambda: pa.array([], pa.large_string()))

    def __post_init__(self):
        self.known = self.tokenizer.encode_all(self.shared)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end."""
        pieces, first = chunks(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.shared)
        new_ids, new_begins = self.tokenizer.encode_all(
            distinct.filter(place.is_null()))
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        # token ids of the shared pieces and of the new ones, in one array
        ids = np.concatenate([self.known[0], new_ids])
        begins, lengths = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        old = place >= 0
        begins[old] = self.known[1][place[old]]
        lengths[old] = np.diff(self.known[1])[place[old]]
        begins[~old] = new_begins[:-1] + len(self.known[0])
        lengths[~old] = np.diff(new_begins)
        index = coded.indices.to_numpy()
        upto = np.concatenate([[0], np.cumsum(lengths[index])])
        return gather(ids, begins[index], lengths[index]), upto[first]


@lru_cache(maxsize=1)
def tokenizer_of(tokenizer_json: str) -> ByteBPE:
    """One tokenizer per worker process."""
    return ByteBPE(tokenizer_json)


def text_batches(batches: Iterator[pa.RecordBatch],
                 limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Record batches of at most ``limit`` bytes of text (or one row).

    The texts are the last column; null ones come out empty.
    """
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_string()).fill_null("")
        for lo, hi in runs_within(texts, limit):
            yield batch.slice(lo, hi - lo), texts.slice(lo, hi - lo)
        release_memory()


def runs_within(values: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Begin and end of consecutive runs of at most ``limit`` bytes (or one value)."""
    size = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(values):
        before = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield lo, hi
        lo = hi


def shared_chunks(docs: DataFrame, text: str = "text", limit: int = SHARED_BYTES) -> list[str]:
    """The chunks whose reuse saves most, at most ``limit`` bytes of them.

    Every task reports the chunks it met more than once, with their counts.
    """
    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            pieces, _ = chunks(texts)
            counts = pieces.value_counts()
            values, n = counts.field(0), counts.field(1)
            often = pc.and_(pc.greater(n, 1), pc.greater(pc.binary_length(values), CHUNK_BYTES // 8))
            yield pa.record_batch([values.filter(often), n.filter(often)], ["chunk", "n"])

    counted = docs.select(column(text).cast("string").alias("text")).mapInArrow(
        recurring, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    # chunks average CHUNK_BYTES, so this many rows hold about the limit; the sum is exact below
    best = counted.orderBy((F.col("n") * F.length("chunk")).desc(), "chunk").limit(limit // CHUNK_BYTES)
    size, kept = 0, []
    for row in best.toLocalIterator():
        size += len(row["chunk"].encode())
        if size > limit:
            break
        kept.append(row["chunk"])
    return kept


ENCODED = StructType([StructField("ids", BinaryType()), StructField("n_tokens", LongType())])
DECODED = StructType([StructField("decoded", StringType())])


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, text))
    kept = [c for c in docs.columns if c not in ENCODED.names]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_of(tokenizer_json), pa.array(shared.value, pa.large_string()))
        for batch, texts in text_batches(batches):
            ids, begins = encoder.encode(texts)
            yield pa.record_batch(
                [*batch.columns[:-1],
                 pa.Array.from_buffers(pa.large_binary(), len(texts), [
                     None, pa.py_buffer(begins * 4), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary()),
                 pa.array(np.diff(begins))],
                names=[*batch.schema.names[:-1], *ENCODED.names])

    rows = docs.select(*[column(c) for c in kept], column(text).cast("string").alias("text to encode"))
    schema = StructType([*docs.select(*[column(c) for c in kept]).schema.fields, *ENCODED.fields])
    return rows.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its token ids."""
    kept = [c for c in encoded.columns if c != "decoded"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_json)
        for batch in batches:
            coded = batch.column(batch.schema.get_field_index(ids))
            for lo, hi in runs_within(coded, BATCH_BYTES):
                texts = [tokenizer.decode(np.frombuffer(x or b"", "<u4"))
                         for x in coded.slice(lo, hi - lo).to_pylist()]
                yield pa.record_batch(
                    [*batch.slice(lo, hi - lo).columns, pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[*batch.schema.names, "decoded"])
            release_memory()

    rows = encoded.select(*[column(c) for c in kept])
    return rows.mapInArrow(decoded, StructType([*rows.schema.fields, *DECODED.fields]))
