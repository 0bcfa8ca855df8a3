"""The lattice of all segmentations of a batch of words under a SentencePiece model, with Viterbi and n-best search.

The words are concatenated. A node is a byte offset, and an edge is a piece within one word.
"""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from playshelf.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

SPACE_MARK = "▁"

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10


class PieceTrie:
    """A byte-level trie of a model's pieces, with transition lookups vectorized over many positions."""

    def __init__(self, model: SentencePieceProcessor, ranked: bool = False):
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(i): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab):
            raise ValueError("The model has pieces that span several words")
        transitions, piece_id_by_state = {}, {}
        for piece, piece_id in vocab.items():
            state = 0
            for byte in piece.encode():
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_id_by_state[state] = piece_id
        self.steps = pd.Index(np.array(list(transitions)))
        self.piece_at = np.array(
            [piece_id_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )
        self.scores = np.array([model.get_score(i) for i in ids])
        normal_ids = list(piece_id_by_state.values())
        if ranked:
            self.scores[normal_ids] = _zipf_log_probs(self.scores[normal_ids])
        self.unknown_id, self.unknown_score = (
            model.unk_id(),
            self.scores[normal_ids].min() - UNKNOWN_PENALTY,
        )
        self.byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop, piece id and score of every edge within the words at the given offsets."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        is_unknown = np.ones(len(char_starts), bool)
        remaining_bytes = (
            np.repeat(offsets[1:], np.diff(offsets))[char_starts] - char_starts
        )
        edge_chunks = []
        active = np.arange(len(char_starts))
        states = np.zeros(len(char_starts), np.int64)
        depth = 0
        while len(active):
            states = (
                self.steps.get_indexer(states << 8 | data[char_starts[active] + depth])
                + 1
            )
            ids, depth = self.piece_at[states], depth + 1
            matched, ids = active[ids >= 0], ids[ids >= 0]
            is_unknown[matched[char_widths[matched] == depth]] = False
            edge_chunks.append(
                (
                    char_starts[matched],
                    char_starts[matched] + depth,
                    ids,
                    self.scores[ids],
                )
            )
            can_extend = (states > 0) & (remaining_bytes[active] > depth)
            active = active[can_extend]
            states = states[can_extend]

        starts = char_starts[is_unknown]
        char_widths = char_widths[is_unknown]
        if len(self.byte_ids):
            starts = concat_ranges(starts, char_widths)
            stops = starts + 1
            ids = self.byte_ids[data[starts]]
        else:
            stops = starts + char_widths
            ids = np.full(len(starts), self.unknown_id, np.int32)
        edge_chunks.append(
            (
                starts,
                stops,
                ids,
                np.where(data[starts] & 0xC0 != 0x80, self.unknown_score, 0),
            )
        )
        return [np.concatenate(column) for column in zip(*edge_chunks)]


class Lattice:
    """The edges for a batch of words, sorted by end node, with scores from a forward Viterbi pass over all words."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, self.offsets = flatten_bytes(words)
        edges = trie.edges(data, self.offsets)
        stop_order = np.argsort(edges[1], kind="stable")
        self.starts, self.stops, self.ids, scores = (
            column[stop_order] for column in edges
        )
        self.entering = lengths_to_offsets(
            np.bincount(self.stops, minlength=len(data) + 1)
        )

        word_starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))[self.starts]
        # Node 0 has score zero and serves as the start node of every word.
        source_nodes = np.where(self.starts > word_starts, self.starts, 0)
        depths = self.stops - word_starts
        self.forward = np.append(0.0, np.full(len(data), -np.inf))
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, stop in pairwise(run_offsets(depths[depth_order])):
            level_edges = depth_order[start:stop]
            np.maximum.at(
                self.forward,
                self.stops[level_edges],
                self.forward[source_nodes[level_edges]] + scores[level_edges],
            )
        # An edge's loss is the score lost by reaching its end node through it instead of by the best path.
        self.losses = self.forward[self.stops] - (self.forward[source_nodes] + scores)

    def best(self) -> pa.RecordBatch:
        """Return the ``ids`` and ``score`` of each word's best path, and its ``margin`` over the second best."""
        optimal_edges = np.flatnonzero(self.losses == 0)
        backpointers = np.zeros(len(self.forward), np.int64)
        np.maximum.at(backpointers, self.stops[optimal_edges], optimal_edges)
        on_path = np.zeros(len(self.ids), bool)
        visited = np.zeros(len(self.forward), bool)
        nodes = self.offsets[1:]
        word_starts = self.offsets[:-1]
        while len(nodes):
            on_path[backpointers[nodes]] = visited[nodes] = True
            nodes = self.starts[backpointers[nodes]]
            nodes, word_starts = (
                nodes[nodes > word_starts],
                word_starts[nodes > word_starts],
            )

        path = np.flatnonzero(on_path)
        word_edge_offsets = self.entering[self.offsets + 1]
        alternative_losses = np.where(
            visited[self.stops] & ~on_path, self.losses, np.inf
        )
        return pa.record_batch(
            {
                "ids": to_list_array(
                    self.ids[path], np.searchsorted(path, word_edge_offsets)
                ),
                "score": self.forward[self.offsets[1:]],
                "margin": np.minimum.reduceat(
                    alternative_losses, word_edge_offsets[:-1]
                ),
            }
        )

    def paths(
        self, first_word: int, last_word: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the paths through a range of words, best first, as (loss relative to the best, piece ids per word).

        Uses backward A* search. A hypothesis is ranked by its own score plus the forward score of the node it
        has reached, which is an exact heuristic for the rest of the path. That sum equals the best path's score
        minus the losses of the hypothesis's edges. Ties go to the hypothesis nearest the start.
        """
        word_offsets = self.offsets[first_word : last_word + 2].tolist()
        incoming_offsets = self.entering[word_offsets[0] : word_offsets[-1] + 2]
        edge_slice = slice(incoming_offsets[0], incoming_offsets[-1])
        edges = list(
            zip(
                self.starts[edge_slice].tolist(),
                self.ids[edge_slice].tolist(),
                self.losses[edge_slice].tolist(),
            )
        )
        incoming_offsets = (incoming_offsets - incoming_offsets[0]).tolist()
        tiebreaker = count(1)
        heap = [(0.0, word_offsets[-1], 0, None)]
        while heap:
            loss, node, _, suffix = heapq.heappop(heap)
            if node == word_offsets[0]:
                yield loss, _by_word(suffix, word_offsets)
                continue
            for edge in edges[
                incoming_offsets[node - word_offsets[0]] : incoming_offsets[
                    node - word_offsets[0] + 1
                ]
            ]:
                heapq.heappush(
                    heap, (loss + edge[2], edge[0], next(tiebreaker), (edge, suffix))
                )


def _zipf_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert rank-only scores to Zipf log probabilities, rounded to multiples of 1/1024 so that sums are exact."""
    ranks = np.unique(-scores, return_inverse=True)[1] + 1
    return np.round(-1024 * np.log(ranks * np.sum(1 / ranks))) / 1024


def _by_word(linked_edges: tuple | None, word_offsets: list[int]) -> list[list[int]]:
    ids_by_word = []
    while linked_edges:
        (start, piece_id, _), linked_edges = linked_edges
        if start == word_offsets[len(ids_by_word)]:
            ids_by_word.append([])
        ids_by_word[-1].append(piece_id)
    return ids_by_word
