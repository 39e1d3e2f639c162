"""Segmentation lattice with a forward Viterbi pass and a backward A* search.

Nodes are character boundaries, and edges are scored pieces. Many text chunks are concatenated
into one lattice, with no edges across chunk boundaries, so the forward pass can be vectorised
across all of them.
"""

from bisect import insort
from collections.abc import Mapping

import numpy as np
import pandas as pd

from cardsieve.llm.arrays import lengths_to_offsets

_NO_PIECE = -1
_CODE_POINT_BITS = 21
# Scores are quantised to multiples of this, so their sums are exact in any order.
_SCORE_UNIT = 2.0**-20
# Below this many chunks, a plain loop is faster than a vectorised step.
_MIN_VECTORISED_CHUNKS = 12


class PieceTrie:
    """Character trie of pieces. Characters with no single-character piece map to ``unknown_id``."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        states, transitions = {"": 0}, []
        for prefix in (
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        ):
            if prefix not in states:
                transitions.append(
                    states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                )
                states[prefix] = len(transitions)
        self._steps = pd.Index(np.array(transitions, np.int64))
        self._piece_of = np.array([pieces.get(prefix, _NO_PIECE) for prefix in states])
        self._longest = max(map(len, pieces))
        self._id_type = np.min_scalar_type(-len(scores))
        self._unknown = unknown_id
        self.scores = np.append(np.round(scores / _SCORE_UNIT) * _SCORE_UNIT, -np.inf)

    def edges(self, code_points: np.ndarray, chunk_lengths: np.ndarray) -> np.ndarray:
        """Return the piece ids matched within chunks, indexed by (last character, length - 1)."""
        edges = np.full((len(code_points), self._longest), _NO_PIECE, self._id_type)
        chunk_ends = np.repeat(np.cumsum(chunk_lengths), chunk_lengths)
        positions = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        for column in edges.T:
            states = (
                self._steps.get_indexer(
                    states << _CODE_POINT_BITS | code_points[positions]
                )
                + 1
            )
            column[positions] = self._piece_of[states]
            can_extend = (states > 0) & (positions + 1 < chunk_ends[positions])
            positions = positions[can_extend] + 1
            states = states[can_extend]
        edges[edges[:, 0] == _NO_PIECE, 0] = self._unknown
        return edges


class Lattice:
    """Lattice over chunks of code points. The forward pass runs on construction.

    For each chunk, ``totals`` holds the best path's score, ``gaps`` holds its margin over the
    second-best path (infinite if there is none), and ``offsets`` holds the first node.
    """

    def __init__(
        self, trie: PieceTrie, code_points: np.ndarray, chunk_lengths: np.ndarray
    ):
        self._scores = trie.scores
        self._edges = trie.edges(code_points, chunk_lengths)
        self.offsets = lengths_to_offsets(chunk_lengths)
        self._last_size = np.zeros(len(code_points) + 1, np.int16)
        # Each chunk starts from a zero score, so these two arrays are indexed by node + chunk.
        self._best = np.zeros(len(code_points) + len(chunk_lengths))
        self._gap = np.full(len(self._best), np.inf)

        chunks, step = np.arange(len(chunk_lengths)), 1
        while (
            len(chunks := chunks[chunk_lengths[chunks] >= step])
            >= _MIN_VECTORISED_CHUNKS
        ):
            self._advance_together(chunks, self.offsets[chunks] + step)
            step += 1
        for chunk in chunks.tolist():
            for node in range(self.offsets[chunk] + step, self.offsets[chunk + 1] + 1):
                self._advance_alone(chunk, node)

        end_slots = self.offsets[1:] + np.arange(len(chunk_lengths))
        self.totals, self.gaps = self._best[end_slots], self._gap[end_slots]
        prefix_scores = np.repeat(
            np.append(0, np.cumsum(self.totals)), np.append(chunk_lengths, 1)
        )
        self._forward = prefix_scores + np.append(np.delete(self._best, end_slots), 0)

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the best path through all chunks, and their start nodes."""
        is_end = np.zeros(len(self._forward), bool)
        chunk_starts = self.offsets[:-1]
        nodes = self.offsets[1:]
        while len(nodes) >= _MIN_VECTORISED_CHUNKS:
            chunk_starts, nodes = (
                chunk_starts[nodes > chunk_starts],
                nodes[nodes > chunk_starts],
            )
            is_end[nodes] = True
            nodes = nodes - self._last_size[nodes]
        for chunk_start, node in zip(chunk_starts.tolist(), nodes.tolist()):
            while node > chunk_start:
                is_end[node] = True
                node -= self._last_size.item(node)
        ends = np.flatnonzero(is_end)
        sizes = self._last_size[ends]
        return self._edges[ends - 1, sizes - 1], ends - sizes

    def best_paths(
        self, start_node: int, end_node: int, n_best: int
    ) -> list[tuple[float, list, list]]:
        """Return the n-best paths between two chunk boundaries.

        Each path is a tuple of its score gap to the best path, its piece ids and their start nodes.

        The A* search extends paths backwards from ``end_node``. A node's forward score is an exact
        heuristic for the rest of the path, so paths complete in best-first order and the agenda
        can be pruned to the number of paths still needed.
        """
        forward_score = self._forward.item
        agenda, paths = [(0.0, end_node, 0.0, None)], []
        while agenda and len(paths) < n_best:
            score_gap, node, backward_score, suffix = agenda.pop(0)
            if node == start_node:
                paths.append((score_gap, *_unroll_path(suffix)))
                continue
            for size, piece_id, score in self._edges_into(node):
                start = node - size
                extended_score = backward_score + score
                score_gap = (
                    forward_score(end_node) - forward_score(start) - extended_score
                )
                insort(
                    agenda,
                    (score_gap, start, extended_score, (piece_id, start, suffix)),
                    key=_priority,
                )
            del agenda[n_best - len(paths) :]
        return paths

    def _advance_together(self, chunks: np.ndarray, nodes: np.ndarray) -> None:
        """Run a vectorised Viterbi step for one node in each of the given chunks."""
        slots = nodes + chunks
        sizes = np.arange(1, self._edges.shape[1] + 1)
        path_scores = self._scores[self._edges[nodes - 1]]
        path_scores += self._best.take(slots[:, None] - sizes, mode="clip")
        best_indices = np.arange(len(nodes)), path_scores.argmax(axis=1)
        best_scores = path_scores[best_indices]
        best_sizes = best_indices[1] + 1
        path_scores[best_indices] = -np.inf
        self._best[slots], self._last_size[nodes] = best_scores, best_sizes
        self._gap[slots] = np.minimum(
            best_scores - path_scores.max(axis=1), self._gap[slots - best_sizes]
        )

    def _advance_alone(self, chunk: int, node: int) -> None:
        slot, best_score = node + chunk, self._best.item
        costs = [
            (-best_score(slot - size) - score, size)
            for size, _, score in self._edges_into(node)
        ]
        (best_cost, best_size), (second_cost, _), *_ = sorted([*costs, (np.inf, 0)])
        self._best[slot], self._last_size[node] = -best_cost, best_size
        self._gap[slot] = min(second_cost - best_cost, self._gap.item(slot - best_size))

    def _edges_into(self, node: int) -> list[tuple[int, int, float]]:
        """Return the size, id and score of each piece that ends at ``node``."""
        edges = enumerate(self._edges[node - 1].tolist(), 1)
        get_score = self._scores.item
        return [
            (size, piece_id, get_score(piece_id))
            for size, piece_id in edges
            if piece_id != _NO_PIECE
        ]


def _priority(hypothesis: tuple) -> tuple[float, int]:
    """Return the agenda sort key: smallest score gap first, then closest to completion."""
    return hypothesis[:2]


def _unroll_path(path: tuple | None) -> tuple[list[int], list[int]]:
    piece_ids, starts = [], []
    while path:
        piece_id, start, path = path
        piece_ids.append(piece_id)
        starts.append(start)
    return piece_ids, starts
