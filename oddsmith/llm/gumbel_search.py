"""Sample segmentations without replacement using A* search with Gumbel-perturbed priorities.

After adding Gumbel noise to every segmentation's log-probability, the top k form a sample without
replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). The noise is sampled
top-down (Maddison et al., "A* Sampling", 2014). A priority queue holds disjoint subsets of
segmentations. A subset's priority is its maximum perturbed value: a Gumbel located at the subset's
exact log-mass and truncated at the priority of its parent subset.

The argmax of a subset is an ordinary random walk through it. Words are independent, so after the
word where a sample diverges from earlier samples, it reuses a walk precomputed for a batch of texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from oddsmith.llm.lattice import Lattice


class RandomWalks(NamedTuple):
    """Random walks for a batch of words, as concatenated ``edges`` with per-word ``offsets``."""

    edges: np.ndarray
    offsets: np.ndarray


class SegmentationSample(NamedTuple):
    """A sampled segmentation with its log-probability and log inclusion probability."""

    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _Path(NamedTuple):
    edges: np.ndarray
    # Suffix sums of the edge log-probabilities, with a trailing zero.
    rest: np.ndarray


class _SegmentationSubset(NamedTuple):
    """Segmentations that share the prefix of ``path`` up to ``step``, at ``word`` and ``state``.

    If ``barred`` is non-empty, the subset contains those that take any other edge at that step.
    Otherwise it contains those that diverge from the path at that step or any later one.
    """

    path: _Path
    step: int
    word: int
    state: int
    barred: tuple[int, ...] = ()


class GumbelSearch:
    """A* sampler for one text, given as a range of word indices into ``start_states``."""

    def __init__(
        self, lattice: Lattice, start_states: np.ndarray, word_range: range, seed: int
    ) -> None:
        self._lattice = lattice
        self._entries = start_states
        self._words = word_range
        self._random = Random(seed)
        self._agenda: list[tuple[float, int, _SegmentationSubset]] = []
        self._arrival = count()

    def run(self, walks: Sequence[RandomWalks]) -> list[SegmentationSample]:
        """Draw one sample per walk, or all segmentations if there are fewer, in priority order."""
        if not self._words:
            return [SegmentationSample(walks[0].edges[:0], 0.0, 0.0)]
        first_word = self._words.start
        paths = [self._path(self._ending(walks[0], first_word))]
        remaining = _SegmentationSubset(
            paths[0], 0, first_word, self._entries.item(first_word)
        )
        self._push(remaining, self._gumbel(0.0))
        while self._agenda and len(paths) < len(walks):
            neg_priority, _, subset = heapq.heappop(self._agenda)
            branch = self._narrow(subset, -neg_priority)
            paths.append(self._branch_off(branch, -neg_priority, walks[len(paths)]))
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            SegmentationSample(
                path.edges,
                path.rest[0],
                _log_inclusion_probability(path.rest[0] - threshold),
            )
            for path in paths
        ]

    def _narrow(
        self, subset: _SegmentationSubset, priority: float
    ) -> _SegmentationSubset:
        """Find the step where the subset's argmax diverges from the path and requeue the rest."""
        while not subset.barred:
            edge = subset.path.edges.item(subset.step)
            current = _SegmentationSubset(*subset[:-1], (edge,))
            later = self._after(subset, subset.path, edge)
            log_masses = self._log_mass(current), self._log_mass(later)
            diverges_here = self._gumbel(log_masses[0]) >= self._gumbel(log_masses[1])
            subset, remaining = (current, later) if diverges_here else (later, current)
            self._push(remaining, priority, log_masses[diverges_here])
        return subset

    def _branch_off(
        self, branch: _SegmentationSubset, priority: float, walk: RandomWalks
    ) -> _Path:
        """Sample the branch's argmax path and requeue its remaining segmentations."""
        lattice = self._lattice
        new_edges = [self._choose(branch.state, branch.barred)]
        while (state := lattice.target.item(new_edges[-1])) >= lattice.n_final:
            new_edges.append(self._choose(state, ()))
        parts = (
            branch.path.edges[: branch.step],
            new_edges,
            self._ending(walk, branch.word + 1),
        )
        path = self._path(np.concatenate(parts))
        self._push(branch._replace(barred=(*branch.barred, new_edges[0])), priority)
        self._push(self._after(branch, path, new_edges[0]), priority)
        return path

    def _after(
        self, subset: _SegmentationSubset, path: _Path, edge: int
    ) -> _SegmentationSubset:
        """Return the subset that takes ``edge`` at this step and diverges from ``path`` later."""
        word = subset.word
        state = self._lattice.target.item(edge)
        if state < self._lattice.n_final and word + 1 < self._words.stop:
            word, state = word + 1, self._entries.item(word + 1)
        return _SegmentationSubset(path, subset.step + 1, word, state)

    def _chances(
        self, state: int, excluded_edges: tuple[int, ...]
    ) -> tuple[int, list[float]]:
        """Return a state's first edge index and its edge probabilities, with excluded edges zeroed."""
        start = self._lattice.first_edge.item(state)
        stop = self._lattice.first_edge.item(state + 1)
        probs = list(map(math.exp, self._lattice.log_probability[start:stop].tolist()))
        for edge in excluded_edges:
            probs[edge - start] = 0.0
        return start, probs

    def _choose(self, state: int, excluded_edges: tuple[int, ...]) -> int:
        start, probs = self._chances(state, excluded_edges)
        edges = [
            edge
            for edge in range(start, start + len(probs))
            if edge not in excluded_edges
        ]
        return self._random.choices(edges, [probs[edge - start] for edge in edges])[0]

    def _log_mass(self, subset: _SegmentationSubset) -> float:
        suffix_log_prob = subset.path.rest.item(subset.step)
        if subset.barred:
            diverge_prob = sum(self._chances(subset.state, subset.barred)[1])
        else:
            diverge_prob = -math.expm1(suffix_log_prob)
        return (
            subset.path.rest.item(0) - suffix_log_prob + math.log(diverge_prob)
            if diverge_prob > 0
            else -math.inf
        )

    def _push(
        self,
        subset: _SegmentationSubset,
        upper_bound: float,
        log_mass: float | None = None,
    ) -> None:
        """Enqueue a subset with a Gumbel priority truncated at ``upper_bound``, unless it is empty."""
        log_mass = self._log_mass(subset) if log_mass is None else log_mass
        if log_mass > -math.inf:
            untruncated = self._gumbel(log_mass)
            priority = min(untruncated, upper_bound) - math.log1p(
                math.exp(-abs(untruncated - upper_bound))
            )
            heapq.heappush(self._agenda, (-priority, next(self._arrival), subset))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate() or math.ulp(0.0))

    def _ending(self, walk: RandomWalks, start_word: int) -> np.ndarray:
        return walk.edges[walk.offsets[start_word] : walk.offsets[self._words.stop]]

    def _path(self, edges: np.ndarray) -> _Path:
        suffix_log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_probability.take(edges)[::-1].cumsum(
            out=suffix_log_probs[-2::-1]
        )
        return _Path(edges, suffix_log_probs)


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a Gumbel exceeds a threshold ``margin`` below its location."""
    if margin < -30:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, 30))))
