"""Lattice of all possible word segmentations under a SentencePiece model.

A path's score is the sum of its pieces' `log_probabilities`. An out-of-vocabulary character scores
10 below the lowest-scoring piece. It is encoded with byte fallback if the model supports it, and as
the unknown piece otherwise.
"""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from draftroom.llm.batches import lengths_to_offsets
from draftroom.llm.tokens import ID_TYPE

WORD_MARK = "▁"

_CODE_BITS = 21
_END_OF_WORD = (1 << _CODE_BITS) - 1
_UNKNOWN_PENALTY = 10
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Quantize estimated scores to this step so that floating-point sums are exact in any order.
_SCORE_STEP = 2.0**-16


def log_probabilities(model: SentencePieceProcessor) -> np.ndarray:
    """Return each piece's log probability, read from a unigram model or estimated for BPE.

    BPE models store only merge ranks, and summing ranks would favour many early pieces over one
    later piece. Merges are learned in frequency order, so by Zipf's law a piece's probability is
    inversely proportional to its rank among all pieces. Single characters are not produced by any
    merge and are assigned the rank of the first merge.
    """
    piece_ids = range(model.get_piece_size())
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if (scores % 1).any():
        return scores
    scores[[len(model.id_to_piece(piece_id)) == 1 for piece_id in piece_ids]] = -1
    ranks = np.count_nonzero(scores == 0) + np.minimum(-scores, len(scores))
    return np.round(-np.log(1 + ranks) / _SCORE_STEP) * _SCORE_STEP


class Vocabulary:
    """A trie of a model's pieces, with the word boundary marker replaced by a space.

    Two sentinel ids follow the model's ids: `unknown` for an out-of-vocabulary character and `none`
    for a missing edge.
    """

    def __init__(self, model: SentencePieceProcessor):
        size = model.get_piece_size()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(piece_id).replace(WORD_MARK, " "): piece_id
            for piece_id in range(size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        scores = log_probabilities(model)
        self.unknown, self.none = size, size + 1
        self.scores = np.append(scores, [scores.min() - _UNKNOWN_PENALTY, -np.inf])
        self.longest = max(map(len, piece_ids))
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._unknown_id = model.unk_id()

        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)}
        )
        states = {"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = [
            states[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]) for prefix in prefixes
        ]
        self._steps = pd.Index(transitions)
        self._piece_of_state = np.array(
            [piece_ids.get(prefix, self.none) for prefix in prefixes]
        )

        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, _CONTINUATION_BYTES] = True
        byte_pairs = {pair for piece in piece_ids for pair in pairwise(piece.encode())}
        self._joinable[tuple(np.array([*byte_pairs], int).reshape(-1, 2).T)] = True

    def can_join(self, data: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent UTF-8 bytes can occur within a single piece."""
        return self._joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def edges(self, code_points: np.ndarray) -> np.ndarray:
        """Return a matrix of piece ids, indexed by [end position, length in code points - 1]."""
        edges = np.full((len(code_points), self.longest), self.none, np.int32)
        ends = np.arange(len(code_points))
        states = np.full(len(code_points), -1)
        for column in range(self.longest):
            states = self._steps.get_indexer(states << _CODE_BITS | code_points[ends])
            ends = ends[states >= 0] + 1
            states = states[states >= 0]
            edges[ends, column] = self._piece_of_state[states]
        char_edges = edges[1:, 0]
        char_edges[(char_edges == self.none) & (code_points[:-1] != _END_OF_WORD)] = (
            self.unknown
        )
        return edges

    def spell(
        self, pieces: np.ndarray, last_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the model's token ids for `pieces` and each piece's offsets into those ids.

        `last_codes` holds the last code point of each piece and is used for byte fallback.
        """
        is_unknown = pieces == self.unknown
        lengths = np.ones(len(pieces), np.int64)
        fallback_ids = self._unknown_id
        if self._byte_ids[0] != self._unknown_id:
            code_points = last_codes[is_unknown]
            lengths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
            encoded = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(encoded, np.uint8)]
        ids = np.repeat(pieces, lengths)
        ids[ids == self.unknown] = fallback_ids
        return ids.astype(ID_TYPE), lengths_to_offsets(lengths)


class Lattice:
    """Concatenated lattices for a batch of words, with a node at each character boundary.

    Attributes:
        starts, ends: Each word's first and last node.
        forward: Each node's Viterbi score, i.e. the best path score from the start of its word.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        self._vocabulary = vocabulary
        lengths = np.array([len(word) for word in words], np.int64)
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.ends = self.starts + lengths
        joined = " ".join([*words, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(joined, "<u4").astype(np.int64)
        self._codes[self.ends] = _END_OF_WORD
        self._edges = vocabulary.edges(self._codes)

        self.forward = np.zeros(len(self._codes))
        nodes, ends = self.starts, self.ends
        for prefix_length in range(1, lengths.max(initial=0) + 1):
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
            self.forward[nodes] = self._arrivals(nodes, prefix_length).max(axis=0)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best-path token ids, offsets and margin over the second-best path."""
        edge_lengths = np.zeros(len(self._codes), np.int64)
        margins = np.full(len(self.starts), np.inf)
        words = np.arange(len(self.starts))
        nodes = self.ends
        while len(words):
            scores = self._arrivals(nodes, self._vocabulary.longest)
            edge_lengths[nodes] = lengths = len(scores) - scores[::-1].argmax(axis=0)
            scores[lengths - 1, np.arange(len(nodes))] = -np.inf
            margins[words] = np.minimum(
                margins[words], self.forward[nodes] - scores.max(axis=0)
            )
            unfinished = nodes - lengths > self.starts[words]
            words = words[unfinished]
            nodes = (nodes - lengths)[unfinished]
        nodes = np.flatnonzero(edge_lengths)
        ids, offsets = self.ids_of(nodes, edge_lengths[nodes])
        return (
            ids,
            np.append(offsets[np.searchsorted(nodes, self.starts)], len(ids)),
            margins,
        )

    def search(self, groups: list[range]) -> Iterator[Iterator[tuple[float, list]]]:
        """Yield an iterator over all paths, best first, for each group of consecutive words.

        Each path is a (loss, edges) pair, where loss is the score gap to the best path and each
        edge is (end node, length).

        Runs A* backwards from the last node to the first. The heuristic is exact because a node's
        forward score is the best achievable score for the rest of the path. The queue priority is
        the best path's score minus (score + heuristic), which is a sum of per-edge losses.
        """
        nodes = np.arange(len(self._codes))
        losses = (self.forward - self._arrivals(nodes, self._vocabulary.longest)).T
        end, column = np.nonzero(np.isfinite(losses))
        edges = list(
            zip((column + 1).tolist(), losses[end, column].tolist(), strict=True)
        )
        edge_offsets = np.searchsorted(end, np.arange(len(nodes) + 1)).tolist()

        def iter_paths(start_node: int, end_node: int) -> Iterator[tuple[float, list]]:
            queue = [(0.0, end_node, 0, None)]
            tiebreaker = count(1)
            while queue:
                loss, node, _, suffix = heapq.heappop(queue)
                if node == start_node:
                    yield loss, list(_iter_linked_list(suffix))
                    continue
                if edge_offsets[node] == edge_offsets[node + 1]:
                    node -= 1
                for length, cost in edges[edge_offsets[node] : edge_offsets[node + 1]]:
                    extended = ((node, length), suffix)
                    heapq.heappush(
                        queue, (loss + cost, node - length, next(tiebreaker), extended)
                    )

        starts = self.starts.tolist()
        ends = self.ends.tolist()
        for words in groups:
            yield (
                iter_paths(starts[words[0]], ends[words[-1]])
                if words
                else iter_paths(0, 0)
            )

    def ids_of(
        self, nodes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-edge offsets for edges of the given lengths ending at `nodes`."""
        return self._vocabulary.spell(
            self._edges[nodes, lengths - 1], self._codes[nodes - 1]
        )

    def _arrivals(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best score via each incoming edge of nodes[i], indexed by [length - 1, i]."""
        pieces = self._edges[nodes, :max_length].T
        sources = nodes - np.arange(1, len(pieces) + 1)[:, None]
        return self.forward.take(sources, mode="clip") + self._vocabulary.scores.take(
            pieces
        )


def _iter_linked_list(node: tuple | None) -> Iterator:
    while node:
        value, node = node
        yield value
