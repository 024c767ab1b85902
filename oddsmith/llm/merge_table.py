"""Vectorised byte-pair encoding (BPE) by speculative tokenisation and verification.

A token sequence is the BPE output if and only if every adjacent pair is the BPE output for its own
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy longest match
therefore proposes each word's tokens, all adjacent pairs are validated in a few array operations,
and only words with an incompatible pair fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from oddsmith.llm.batches import lengths_to_offsets

# Words of up to this many symbols are merged in a vectorised batch; longer words each use a heap.
MAX_SHORT_WORD_LENGTH = 48

_NO_MERGE = np.iinfo(np.int32).max


class Words(NamedTuple):
    """A batch of words: concatenated ``tokens`` and each token's non-decreasing ``word`` index."""

    tokens: np.ndarray
    word: np.ndarray

    def where(self, selector: np.ndarray) -> Words:
        """Select tokens by boolean mask, index array or slice."""
        return Words(self.tokens[selector], self.word[selector])

    def seams(self) -> np.ndarray:
        """Return the positions of tokens that are followed by another token in the same word."""
        return np.flatnonzero(self.word[1:] == self.word[:-1])


def interleave_words(parts: Sequence[Words]) -> Words:
    """Combine disjoint batches of words, sorted by word index."""
    tokens, word_idx = map(np.concatenate, zip(*parts))
    return Words(tokens, word_idx).where(np.argsort(word_idx, kind="stable"))


class MergeTable:
    """The BPE merge rules of a vocabulary, as (left, right, merged) id rows in rank order.

    ``symbols`` are the ids of the base alphabet, before any merge is applied.
    """

    def __init__(self, merges: np.ndarray, symbols: Sequence[int], n_ids: int) -> None:
        self._left, self._right, self._merged = merges.T.copy()
        ranks = np.arange(len(merges))
        self._made_at = np.full(n_ids, -1)
        self._made_at[self._merged] = ranks
        max_operand_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_operand_rank >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, which follows its parts' own."
            )
        self._pairs = _PairIndex(self._left, self._right)
        self._build_trie(symbols)

    def encode(self, words: Words) -> Words:
        """Encode words given as base symbols into BPE tokens."""
        proposed = self.propose(words)
        pair_starts = proposed.seams()
        is_compatible = self.are_compatible(
            proposed.tokens[pair_starts], proposed.tokens[pair_starts + 1]
        )
        needs_fallback = np.zeros(words.word.max(initial=0) + 1, bool)
        needs_fallback[proposed.word[pair_starts[~is_compatible]]] = True
        reencoded = self.merge(words.where(needs_fallback[words.word]))
        return interleave_words(
            [proposed.where(~needs_fallback[proposed.word]), reencoded]
        )

    def propose(self, words: Words) -> Words:
        """Tokenise each word from left to right by greedy longest match."""
        is_start = np.ones(len(words.word) + 1, bool)
        is_start[words.seams() + 1] = False
        longest, ends = self._longest_matches(words.tokens, is_start)
        is_selected = np.zeros(len(longest), bool)
        positions = np.flatnonzero(is_start[:-1])
        while len(positions):
            is_selected[positions] = True
            positions = ends[positions]
            positions = positions[~is_start[positions]]
        return Words(longest, words.word).where(is_selected)

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each token pair, whether BPE on its symbols yields exactly those two tokens.

        Merges are undone in reverse rank order. A pair is incompatible if the two parts at its
        boundary could have merged before the merge just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx, rank_limit = np.arange(len(left)), _NO_MERGE
        while len(pair_idx):
            has_conflict = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[has_conflict]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            split_left = left_rank > right_rank
            is_active = ~has_conflict & (split_left | (right_rank >= 0))
            pair_idx, left, right, split_left = (
                a[is_active] for a in (pair_idx, left, right, split_left)
            )
            undone_rank = np.maximum(left_rank, right_rank)[is_active]
            left = np.where(split_left, self._right[undone_rank], left)
            right = np.where(split_left, right, self._left[undone_rank])
            rank_limit = undone_rank + ~split_left
        return is_compatible

    def merge(self, words: Words) -> Words:
        """Repeatedly merge each word's leftmost lowest-rank pair until no merge applies."""
        lengths = np.bincount(words.word)
        starts = lengths_to_offsets(lengths)
        results = self._merge_short(
            words.where(lengths[words.word] <= MAX_SHORT_WORD_LENGTH)
        )
        for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            tokens = self._merge_long(
                words.tokens[starts[word_idx] : starts[word_idx + 1]].tolist()
            )
            results.append(Words(np.array(tokens), np.full(len(tokens), word_idx)))
        return interleave_words(results)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.find(left, right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_short(self, words: Words) -> list[Words]:
        """Apply one merge per word per pass, refreshing only the ranks of the adjacent pairs."""
        results = [words.where(slice(0))]
        ranks = np.full(len(words.word), _NO_MERGE)
        is_stale = np.ones(len(ranks), bool)
        while len(ranks):
            tokens = words.tokens
            is_start = np.diff(words.word, prepend=-1, append=-1) != 0
            stale_idx = np.flatnonzero(is_stale & ~is_start[1:])
            ranks[stale_idx] = self._rank(tokens[stale_idx], tokens[stale_idx + 1])
            offsets = np.flatnonzero(is_start)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(offsets))
            results.append(words.where(~is_active))
            positions = best[can_merge] & 0xFFFFFFFF
            tokens[positions], ranks[positions] = (
                self._merged[ranks[positions]],
                _NO_MERGE,
            )
            is_stale = np.zeros(len(ranks), bool)
            is_stale[positions] = is_stale[positions - 1] = True
            is_active[positions + 1] = False
            words = words.where(is_active)
            ranks = ranks[is_active]
            is_stale = is_stale[is_active]
        return results

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def rank_at(pos: int) -> int:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return -1
            return self._pairs.find_one(tokens[pos], tokens[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(len(tokens)) if (rank := rank_at(pos)) >= 0
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = self._merged.item(rank), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := rank_at(changed_pos)) >= 0:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    def _build_trie(self, symbols: Sequence[int]) -> None:
        """Build a trie of tokens keyed by their symbols, excluding tokens unreachable by BPE."""
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in np.stack(
            [self._left, self._right, self._merged], 1
        ).tolist():
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        ids = sorted(token_symbols)
        flat_symbols = np.array(
            [symbol for token in ids for symbol in token_symbols[token]]
        )
        encoded = self.merge(
            Words(
                flat_symbols,
                np.repeat(ids, [len(token_symbols[token]) for token in ids]),
            )
        )
        children, token_by_node = {}, {}
        for token in encoded.tokens[encoded.tokens == encoded.word].tolist():
            node = -1
            for symbol in token_symbols[token]:
                node = children.setdefault((node, symbol), len(children))
            token_by_node[node] = token
        self._trie = _PairIndex(*np.array(list(children)).T)
        self._token_at = np.array(
            [token_by_node.get(node, -1) for node in range(len(children))]
        )

    def _longest_matches(
        self, symbols: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each position, and its exclusive end position."""
        starts = np.arange(len(symbols))
        longest, ends = symbols.copy(), starts + 1
        nodes, length = np.full(len(symbols), -1), 0
        while len(starts):
            nodes = self._trie.find(nodes, symbols[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest[matched], ends[matched] = tokens[tokens >= 0], matched + length
            is_active = ~is_start[starts + length]
            starts = starts[is_active]
            nodes = nodes[is_active]
        return longest, ends


class _PairIndex:
    """A hash index from distinct integer pairs to their positions; missing pairs map to -1."""

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        self._keys = pd.Index(first << 32 | second)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(first << 32 | second)

    def find_one(self, first: int, second: int) -> int:
        key = first << 32 | second
        return self._keys.get_loc(key) if key in self._keys else -1
