"""Encode texts as multiple distinct sampled SentencePiece segmentations, and decode them.

Training on varied segmentations makes a model robust to how words are tokenized (Kudo, "Subword
Regularization", 2018). Encoding and decoding are both shuffle-free and lossless: text is not
normalised apart from the leading space that SentencePiece adds, and out-of-vocabulary characters
fall back to byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.functions.columns import column, unique_column_name
from oddsmith.llm.batches import (
    to_binary_array,
    from_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    expand_run_lengths,
    splitmix64,
    slice_bounds,
    slice_batches,
)
from oddsmith.llm.frames import doc_id, valid_utf8_text
from oddsmith.llm.gumbel_search import GumbelSearch, SegmentationSample, RandomWalks
from oddsmith.llm.lattice import Lattice, PieceVocabulary, Trie

# Longer words are split at every position that no piece spans. All segmentations have a boundary
# there, so the lattice is unchanged, but its parts can be processed in parallel.
LONG_WORD_BYTES = 256

# Lattices use far more memory than their texts, so texts are processed in small slices.
_SLICE_BYTES = 2**19

_SAMPLES_SCHEMA = (
    "sample_no int, ids array<int>, log_probability double, log_inclusion double"
)
_SPACE_BYTE = ord(" ")


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    carry: Sequence[str] = (),
    with_decoded: bool = False,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text, or all if there are fewer.

    Returns ``doc_id``, the passthrough columns in ``carry``, a 1-based ``sample_no``, the piece
    ``ids``, their ``log_probability``, and ``log_inclusion``, the log inclusion probability given
    the sampling threshold. Weighting by the inverse of that probability makes sums over the samples
    unbiased. A lower ``alpha`` gives more diverse samples. ``with_decoded`` adds the decoded text
    as a ``decoded`` column, avoiding a second round trip to Python.

    Sampling depends only on ``seed``, the id and the text, so it is deterministic across
    partitionings and task retries, and duplicate rows get the same samples. A null id is treated
    like any other key. A null or empty text has one segmentation with no ids. An empty corpus
    returns no rows. Runs without spaces can be any length and are sampled from their full lattice.
    """
    if n_samples < 1 or alpha < 0:
        raise ValueError("Need at least one sample and an alpha that is not negative.")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = PieceVocabulary.load(model_path)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), vars(Trie.of(vocabulary)))
    )
    split_on_spaces = not any(
        b" " in piece.lstrip(b" ") for piece in vocabulary.spellings
    )
    sample_schema = StructType.fromDDL(
        _SAMPLES_SCHEMA + ", decoded string" * with_decoded
    )
    passthrough_df = docs.select(
        doc_id(), *[column(name) for name in carry if name not in sample_schema.names]
    )
    passthrough_cols = passthrough_df.columns
    text_col = unique_column_name("text")
    seed_col = unique_column_name("seed")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceVocabulary(**broadcast_model.value[0])
        trie = Trie(**broadcast_model.value[1])
        piece_bytes = pa.array(pieces.spellings, pa.binary())
        for batch in slice_batches(batches, text_col, _SLICE_BYTES):
            seeds = batch[seed_col].to_numpy().view(np.uint64)
            words, offsets = _words(batch[text_col], trie, split_on_spaces)
            lattice = Lattice(words.dictionary, pieces, trie, alpha)
            samples_by_text = _draw_samples(
                lattice, words.indices.to_numpy(), offsets, seeds, n_samples
            )
            row_indices, columns = _build_sample_columns(samples_by_text, lattice)
            if with_decoded:
                columns["decoded"] = _decode_ids(columns["ids"], piece_bytes)
            passthrough = batch.select(passthrough_cols).take(row_indices)
            yield pa.record_batch(
                [*passthrough.columns, *columns.values()],
                names=[*passthrough_cols, *columns],
            )

    input_df = docs.select(
        doc_id(),
        *map(column, passthrough_cols[1:]),
        valid_utf8_text().alias(text_col),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")).alias(seed_col),
    )
    return input_df.mapInArrow(
        sample_partition, StructType([*passthrough_df.schema, *sample_schema])
    )


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control pieces and null or out-of-range ids are skipped, and invalid UTF-8 bytes become
    replacement characters.
    """
    limit_arrow_batch_size(spark)
    broadcast_pieces = spark.sparkContext.broadcast(
        PieceVocabulary.load(model_path).spellings
    )

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        piece_bytes = pa.array(broadcast_pieces.value, pa.binary())
        chunks = (
            id_lists.slice(*bounds) for bounds in slice_bounds(id_lists.value_lengths())
        )
        return pa.concat_arrays([_decode_ids(chunk, piece_bytes) for chunk in chunks])

    return decode_pieces(ids.cast("array<int>"))


def _words(
    texts: pa.Array, trie: Trie, split_on_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries no piece spans, returning the words and per-text word offsets."""
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = from_binary_array(prefixed, np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE) & split_on_spaces
    )
    is_start[text_offsets] = True
    lengths = np.diff(np.flatnonzero(is_start))
    positions = np.flatnonzero(np.repeat(lengths > LONG_WORD_BYTES, lengths))
    max_ends = np.maximum.accumulate(trie.reach(data, is_start, positions))
    is_start[max_ends[max_ends == positions + 1]] = True
    starts = np.flatnonzero(is_start)
    return pc.dictionary_encode(to_binary_array(data, starts)), np.searchsorted(
        starts, text_offsets
    )


def _draw_samples(
    lattice: Lattice,
    word_indices: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    n_samples: int,
) -> list[list[SegmentationSample]]:
    """Sample segmentations for each text, given as a sequence of lattice word indices."""
    entry_nodes = lattice.entry[word_indices]
    text_indices, positions = expand_run_lengths(np.diff(offsets))
    word_seeds = splitmix64(seeds[text_indices] + positions.astype(np.uint64))
    walks = [
        RandomWalks(*lattice.walk(entry_nodes, splitmix64(word_seeds + i)))
        for i in range(n_samples)
    ]
    bounds = offsets.tolist()
    return [
        GumbelSearch(lattice, entry_nodes, range(start, stop), seed).run(walks)
        for start, stop, seed in zip(bounds, bounds[1:], seeds.tolist())
    ]


def _build_sample_columns(
    samples_by_text: list[list[SegmentationSample]], lattice: Lattice
) -> tuple[np.ndarray, dict]:
    """Return each sample's source row index and the output columns for the samples."""
    row_indices, sample_indices = expand_run_lengths(
        np.array([len(samples) for samples in samples_by_text])
    )
    paths, log_probabilities, log_inclusions = zip(
        *(sample for samples in samples_by_text for sample in samples)
    )
    offsets = lengths_to_offsets(np.array([len(path) for path in paths])).astype(
        np.int32
    )
    return row_indices, {
        "sample_no": pa.array(sample_indices + 1, pa.int32()),
        "ids": pa.ListArray.from_arrays(
            offsets, lattice.piece.take(np.concatenate(paths))
        ),
        "log_probability": pa.array(log_probabilities, pa.float64()),
        "log_inclusion": pa.array(log_inclusions, pa.float64()),
    }


def _decode_ids(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = piece_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes))))
    data, piece_offsets = from_binary_array(pieces, np.uint8)
    text_offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in to_binary_array(data, text_offsets).to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
