"""Lattice of all segmentations of a batch of words under a SentencePiece model.

A state is a position in a word, and an edge is a piece starting at that position. States are
ordered by distance from the end of their word, so each step of the backward pass or of a random
walk is vectorised across all words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from oddsmith.llm.batches import (
    from_binary_array,
    lengths_to_offsets,
    expand_run_lengths,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Sentinel for the next byte at the end of a word.
_END_OF_WORD = 256

# Knuth's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 6364136223846793005
_LCG_INCREMENT = 1442695040888963407


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's vocabulary, with each piece's bytes and log-probability indexed by piece id."""

    spellings: list[bytes]
    log_probabilities: np.ndarray
    ordinary_ids: list[int]
    id_of_byte: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a model file. Byte fallback is required so that any text can be encoded.

        Unigram models provide piece probabilities directly. BPE models provide only ranks, so their
        probabilities are derived using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_to_id = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(byte_to_id.tolist())):
            raise ValueError(f"The model {path} was not built with byte fallback.")
        ids = list(range(model.get_piece_size()))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ordinary_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()

        piece_bytes = [b""] * len(ids)
        for piece_id, piece in zip(
            ordinary_ids, model.id_to_piece(ordinary_ids), strict=True
        ):
            piece_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(byte_to_id):
            piece_bytes[piece_id] = bytes([byte])

        scores = np.array(model.get_score(ordinary_ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[ordinary_ids] = scores
        return cls(piece_bytes, log_probabilities, ordinary_ids, byte_to_id)


@dataclass(frozen=True)
class Trie:
    """Byte-level trie of the non-special pieces. Node 0 is the root and is never a child.

    ``piece`` holds each node's piece id, or -1. ``cells`` holds each non-root node's index in
    ``children``. Both are small, so the trie is built once and sent to tasks as these two arrays.
    """

    piece: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, pieces: PieceVocabulary) -> Trie:
        """Build a trie, numbering nodes by depth so that the most visited ones are contiguous."""
        piece_to_id = {
            pieces.spellings[piece_id]: piece_id for piece_id in pieces.ordinary_ids
        }
        prefixes = {
            piece[:length] for piece in piece_to_id for length in range(len(piece) + 1)
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        path_to_node = {path: node for node, path in enumerate(paths)}
        cells = [path[-1] * len(paths) + path_to_node[path[:-1]] for path in paths[1:]]
        return cls(
            np.array([piece_to_id.get(path, -1) for path in paths], np.int32),
            np.array(cells),
        )

    @cached_property
    def children(self) -> np.ndarray:
        """Flat transition table (0 if no child): one row per byte and an empty end-of-word row."""
        n_nodes = len(self.piece)
        children = np.zeros((_END_OF_WORD + 1) * n_nodes, np.min_scalar_type(n_nodes))
        children[self.cells] = np.arange(1, n_nodes)
        return children

    def reach(
        self, data: np.ndarray, is_word_start: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the end offset of the longest piece at each position, within word boundaries."""
        ends = positions + 1
        indices = np.arange(len(positions))
        cursors = positions
        nodes = 0
        while len(indices):
            nodes = self.children.take(
                data[cursors].astype(np.intp) * len(self.piece) + nodes
            )
            cursors = cursors + 1
            is_piece = self.piece[nodes] >= 0
            ends[indices[is_piece]] = cursors[is_piece]
            active = (nodes > 0) & ~is_word_start[cursors]
            indices = indices[active]
            cursors = cursors[active]
            nodes = nodes[active]
        return ends


class Lattice:
    """All segmentations of a batch of words, weighted by ``prod(piece probabilities) ** alpha``.

    Word ``w`` starts in state ``entry[w]``. The first ``n_final`` states are the word ends. The
    outgoing edges of state ``s`` are ``first_edge[s]`` up to ``first_edge[s + 1]``, longest piece
    first. Each edge has a ``piece``, a ``target`` state and a ``log_probability`` conditional on
    its source state.
    """

    def __init__(
        self, words: pa.Array, pieces: PieceVocabulary, trie: Trie, alpha: float
    ) -> None:
        data, offsets = from_binary_array(words, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_starts = lengths_to_offsets(level_sizes)
        self.n_final = len(words)
        self.entry = level_starts[lengths] + np.argsort(longest_first)

        level, rank = expand_run_lengths(level_sizes)
        next_byte = np.append(data, _END_OF_WORD)[
            offsets[1:][longest_first][rank] - level
        ]
        next_byte[: self.n_final] = _END_OF_WORD
        self._find_edges(next_byte, level_starts[level - 1] + rank, pieces, trie)
        self._weigh_edges(level_starts, alpha * pieces.log_probabilities)

    def walk(
        self, states: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a random walk from each state to the end of its word, using one seed per walk.

        Returns the concatenated edges of all walks and the offsets of each walk's edges.
        """
        lengths = np.zeros(len(states), np.int64)
        walk_ids, steps = np.arange(len(states)), []
        while len(walk_ids):
            seeds = seeds * _LCG_MULTIPLIER + _LCG_INCREMENT
            edges = self.first_edge.take(states)
            residual = (seeds >> 11).view(np.int64) * 2.0**-53 - self._share.take(edges)
            pending = np.flatnonzero(residual >= 0)
            residual = residual.take(pending)
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                residual -= self._share.take(next_edges)
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending.take(still_pending)
                residual = residual.take(still_pending)
            steps.append((walk_ids, edges))
            lengths[walk_ids] = len(steps)
            states = self.target.take(edges)
            active = np.flatnonzero(states >= self.n_final)
            walk_ids = walk_ids.take(active)
            states = states.take(active)
            seeds = seeds.take(active)
        offsets = lengths_to_offsets(lengths)
        path_edges = np.empty(offsets[-1], np.int64)
        for step, (walk_ids, edges) in enumerate(steps):
            path_edges[offsets.take(walk_ids) + step] = edges
        return path_edges, offsets

    def _find_edges(
        self,
        next_byte: np.ndarray,
        next_state: np.ndarray,
        pieces: PieceVocabulary,
        trie: Trie,
    ) -> None:
        """Match pieces from all states at once, advancing one byte per iteration."""
        non_final = np.arange(self.n_final, len(next_byte))
        degrees = np.zeros(len(next_byte), np.int16)
        row_offsets = next_byte * len(trie.piece)
        sources = non_final
        targets = non_final
        nodes = 0
        matches = []
        while len(sources):
            nodes = trie.children.take(row_offsets.take(targets) + nodes)
            active = np.flatnonzero(nodes > 0)
            sources = sources.take(active)
            nodes = nodes.take(active).astype(np.intp)
            targets = next_state.take(targets.take(active))
            piece_ids = trie.piece.take(nodes)
            hits = np.flatnonzero(piece_ids >= 0)
            matched = sources.take(hits)
            degrees[matched] = n_matches = degrees.take(matched) + 1
            matches.append(
                (matched, n_matches, piece_ids.take(hits), targets.take(hits))
            )

        # Fall back to a byte piece for states with no matching piece.
        unmatched = non_final[degrees[self.n_final :] == 0]
        matches.append(
            (
                unmatched,
                1,
                pieces.id_of_byte[next_byte[unmatched]],
                next_state[unmatched],
            )
        )
        degrees[unmatched] = 1

        self.first_edge = lengths_to_offsets(degrees)
        self.piece = np.empty(self.first_edge[-1], np.int32)
        self.target = np.empty(self.first_edge[-1], np.int64)
        for sources, n_matches, piece_ids, targets in matches:
            edges = self.first_edge[1:].take(sources) - n_matches
            self.piece[edges], self.target[edges] = piece_ids, targets

    def _weigh_edges(self, level_starts: np.ndarray, scores: np.ndarray) -> None:
        """Run the backward pass and normalise each edge's weight by its source state's total."""
        log_backward = np.zeros(level_starts[-1])
        self.log_probability = np.empty(len(self.piece))
        for start, stop in pairwise(level_starts[1:].tolist()):
            bounds = self.first_edge[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            first_edges = bounds[:-1]
            degrees = np.diff(bounds)
            weights = scores.take(self.piece[edges]) + log_backward.take(
                self.target[edges]
            )
            max_weights = np.maximum.reduceat(weights, first_edges - bounds[0])
            totals = np.add.reduceat(
                np.exp(weights - np.repeat(max_weights, degrees)),
                first_edges - bounds[0],
            )
            log_backward[start:stop] = max_weights + np.log(totals)
            self.log_probability[edges] = weights - np.repeat(
                log_backward[start:stop], degrees
            )
        # Each state's last edge absorbs any rounding error during sampling.
        self._share = np.exp(self.log_probability)
        self._share[self.first_edge[self.n_final + 1 :] - 1] = np.inf
