"""Pack documents into fixed-length token sequences, similar documents side by side.

Every document is tokenised once. Its tokens are hashed to random directions and averaged, which gives a
point in a few dimensions; documents are sorted by the point's place on a Hilbert curve, so neighbours
in the order share vocabulary. Each task then fills sequences with the documents of its stretch of the
curve, cutting a document where a sequence is full. Only the last sequence of a stretch has padding.

Equal documents have equal places on the curve; a hash of the id breaks ties, so that many copies still
spread over several tasks. Null texts count as empty and consist of the end token alone. Repeated rows
are packed as often as they occur. Where they follow one another, as the uses of a document in a mixed corpus do,
the first uses of all documents are packed along the curve, then the second ones and so on, so that no text is
read twice in a row. Text that spells the vocabulary's special token becomes that token.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.scratch import stored, table, tokenizer_file
from starmart.llm.text_batches import text_slices

LENGTH = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 10
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"
# the vocabulary's own rule for cutting text into words
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# white space that the rule reads across a space, so the text can't be cut there
JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")
CACHED_WORDS = 400_000
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Encoder(dict):
    """Token ids of whole texts as little-endian 16-bit numbers, remembering each word with its leading space."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table,
                                          special_tokens={SPECIAL: len(table)})

    def whole(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)
        return array("H", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.whole(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        if JOINED_SPACE.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (one row each) with coordinates of ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        bit, below = 1 << shift, (1 << shift) - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> shift & 1
    return key


def curve_places(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Hilbert keys of token id arrays."""
    means = np.stack([directions[d].mean(axis=0) if len(d) else np.zeros(DIMENSIONS) for d in documents])
    return hilbert_key(np.clip((means + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1), BITS)


def tokenised(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (16-bit, without the end token), ``place`` on the curve and ``use``.

    ``use`` counts the equal rows right before a row.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        directions = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        last, use = None, 0
        for batch in text_slices(batches):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            places = curve_places([np.frombuffer(i, np.uint16) for i in ids], directions)
            uses = []
            for row in zip(batch.column("doc_id").to_pylist(), ids):
                last, use = row, use + 1 if row == last else 0
                uses.append(use)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(places), pa.array(uses, pa.int64())],
                names=["doc_id", "ids", "place", "use"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, place long, use long")


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``ids`` holds the piece as little-endian 32-bit
    numbers, ``doc_tokens`` counts the document's ids with the end token, ``offset`` is the place in the sequence.
    """
    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 33, 0
        for batch in text_slices(batches, "ids"):
            pieces = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                whole = np.append(np.frombuffer(ids.as_buffer(), np.uint16).astype("<u4"), np.uint32(end_id))
                start = 0
                while start < len(whole):
                    if used == length:
                        sequence, used = sequence + 1, 0
                    n = min(length - used, len(whole) - start)
                    pieces.append((doc, start, n, whole[start:start + n].tobytes(), len(whole), sequence, used))
                    start, used = start + n, used + n
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names=names)

    ids = stored(tokenised(docs, vocabulary, id_col, text_col), "packing")
    along = ["use", "place", F.xxhash64("doc_id"), "doc_id"]
    return ids.repartitionByRange(*along).sortWithinPartitions(*along).mapInArrow(fill, PIECES)


def run_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048."""
    pieces = pack(table(spark, source_dir, "documents"), tokenizer_file(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
