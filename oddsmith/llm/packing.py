"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A document longer than the
context window is first split into full windows. Remainders and shorter documents are never split
further: in descending order of length, each is assigned to the open window it fits most tightly.

Each task packs its own partition, buffering a few thousand windows at a time, so tokens are never
shuffled. A buffer of that size already keeps padding well under one percent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.llm.batches import limit_arrow_batch_size, slice_batches
from oddsmith.llm.frames import doc_id, valid_utf8_text
from oddsmith.llm.tokens import Encoder, Vocabulary

SEQUENCES_SCHEMA = (
    "n_tokens bigint, tokens binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# Tokens are stored in the layout that training data loaders memory-map.
TOKEN_DTYPE = np.dtype("<u4")

POOL_TOKENS = 8 * 2**20
MAX_BUFFERED_PIECES = 2**17

# Smaller partitions are coalesced, since every task leaves its last window partly empty.
MIN_TASK_BYTES = 2 * 2**20

_SEQUENCES_PER_BATCH = 512


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise a corpus, append ``eos_id`` to each document, and return one row per sequence.

    ``tokens`` holds little-endian uint32 token ids. It is padded from ``n_tokens`` to ``window``,
    unless ``n_tokens`` is a power of two. ``pieces`` describes the layout: each piece is ``length``
    tokens of a document with ``doc_tokens`` in total, taken from token index ``start`` and placed
    at ``offset`` in the sequence.

    A null or empty text yields only the EOS token. Every row is packed, including rows with null or
    duplicate ids. Pieces of equal length keep their row order, so a file-backed corpus produces the
    same sequences when a task is retried. Other columns are ignored, and an empty corpus produces
    no sequences.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_into_pieces(batches, vocabulary.encoder(), window, eos_id)
        for sequence_batch in batched(
            _pack_pieces(pieces, window), _SEQUENCES_PER_BATCH
        ):
            rows = [
                _build_sequence_row(sequence, window, pad_id)
                for sequence in sequence_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    sequences = _coalesce_small_partitions(texts).mapInArrow(
        pack_partition, SEQUENCES_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's token ``ids``."""
    first_byte = (F.col("offset") * TOKEN_DTYPE.itemsize + 1).cast("int")
    ids = F.substring(
        "tokens", first_byte, (F.col("length") * TOKEN_DTYPE.itemsize).cast("int")
    )
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices packed into each window. No size may exceed ``capacity``."""
    windows: list[list[int]] = []
    open_windows = _CapacitySegmentTree(capacity)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_fit = open_windows.take_tightest(sizes[item_index])
        if best_fit is None:
            best_fit = len(windows), capacity
            windows.append([])
        window_index, remaining = best_fit
        windows[window_index].append(item_index)
        if remaining > sizes[item_index]:
            open_windows.add(window_index, remaining - sizes[item_index])
    return windows


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity.

    Each node stores the largest remaining capacity of any open window in its range, so a best-fit
    lookup is logarithmic in the window length, regardless of how many windows are open.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, window: int, remaining: int) -> None:
        self._with_room.setdefault(remaining, []).append(window)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window and return its index and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._n_leaves
        window_index = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set(remaining, 0)
        return window_index, remaining

    def _set(self, leaf: int, value: int) -> None:
        node = self._n_leaves + leaf
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, window: int, eos_id: int
) -> Iterator[_Piece]:
    """Tokenise each document and split it into full-window pieces plus any remainder."""
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(TOKEN_DTYPE), offsets[1:], eos_id)
        documents = np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1])
        for document_id, tokens in zip(
            batch["doc_id"].to_pylist(), documents, strict=True
        ):
            for start in range(0, len(tokens), window):
                chunk = tokens[start : start + window]
                yield _Piece(
                    document_id, start, len(chunk), len(tokens), chunk.tobytes()
                )


def _pack_pieces(pieces: Iterable[_Piece], window: int) -> Iterator[list[_Piece]]:
    """Yield sequences, emitting full windows immediately and buffering shorter pieces to pack."""

    def pack_buffer(buffer: list[_Piece]) -> Iterator[list[_Piece]]:
        for indices in best_fit_decreasing([piece.length for piece in buffer], window):
            yield [buffer[index] for index in indices]

    buffer, n_buffered_tokens = [], 0
    for piece in pieces:
        if piece.length == window:
            yield [piece]
            continue
        buffer.append(piece)
        n_buffered_tokens += piece.length
        if n_buffered_tokens >= POOL_TOKENS or len(buffer) >= MAX_BUFFERED_PIECES:
            yield from pack_buffer(buffer)
            buffer, n_buffered_tokens = [], 0
    yield from pack_buffer(buffer)


def _build_sequence_row(sequence: list[_Piece], window: int, pad_id: int) -> dict:
    piece_metadata, n_tokens = [], 0
    for piece in sequence:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    n_pads = 0 if n_tokens.bit_count() == 1 else window - n_tokens
    tokens = (
        b"".join(piece.ids for piece in sequence)
        + np.full(n_pads, pad_id, TOKEN_DTYPE).tobytes()
    )
    return {"n_tokens": n_tokens, "tokens": tokens, "pieces": piece_metadata}


def _coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce partitions without a shuffle, based on the optimiser's input size estimate."""
    n_bytes = int(
        str(texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return texts.coalesce(max(1, math.ceil(min(n_bytes, 2**50) / MIN_TASK_BYTES)))
