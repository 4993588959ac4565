"""Apply a BPE merge list to each byte fragment independently.

The adjacent token pair with the lowest rank in the merge list is merged first, taking the leftmost
on ties. This repeats until no mergeable pair remains.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from draftroom.llm.batches import from_binary, lengths_to_offsets, to_binary
from draftroom.llm.tokens import ID_TYPE

# Vectorized merging takes quadratic time in a fragment's byte length. Longer fragments use a heap.
_MAX_VECTORIZED_LENGTH = 96

_LOW_32_MASK = (1 << 32) - 1


class MergeList:
    """BPE encoder built from each byte's id and one (left id, right id, merged id) row per rank."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray):
        pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        keep_mask = ~pairs.duplicated(keep="last")
        self._byte_ids = byte_ids
        self._pairs = pairs[keep_mask]
        self._merged = merges[keep_mask, 2]
        self._unlisted = len(self._pairs)

    def encode(self, fragments: pa.Array) -> pa.Array:
        """Encode each binary fragment as token ids. Fragments must be non-empty."""
        data, offsets = from_binary(fragments, np.uint8)
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        results = self._side_by_side(
            tokens[is_short.repeat(lengths)], lengths[is_short], is_short.nonzero()[0]
        )
        for fragment_id in np.flatnonzero(~is_short):
            merged = self._with_heap(
                tokens[offsets[fragment_id] : offsets[fragment_id + 1]]
            )
            results.append((merged, np.full(len(merged), fragment_id)))
        token_ids, fragment_ids = map(np.concatenate, zip(*results))
        ordered_ids = token_ids[fragment_ids.argsort(kind="stable")].astype(ID_TYPE)
        return to_binary(
            ordered_ids,
            lengths_to_offsets(np.bincount(fragment_ids, minlength=len(fragments))),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._unlisted, ranks)

    def _side_by_side(
        self, tokens: np.ndarray, lengths: np.ndarray, fragment_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per fragment per vectorized step. Return (tokens, fragment ids) pairs."""
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        results = [(tokens[:0], fragment_ids[:0])]
        while len(fragment_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._unlisted
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != self._unlisted
            keep_mask = can_merge.repeat(lengths)
            results.append(
                (
                    tokens[~keep_mask],
                    fragment_ids[~can_merge].repeat(lengths[~can_merge]),
                )
            )

            pos = best_merges[can_merge] & _LOW_32_MASK
            tokens[pos] = self._merged[ranks[pos]]
            ranks[pos - 1] = self._ranks(tokens[pos - 1], tokens[pos])
            ranks[pos] = self._ranks(tokens[pos], tokens.take(pos + 2, mode="clip"))
            keep_mask[pos + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            fragment_ids = fragment_ids[can_merge]
            lengths = lengths[can_merge] - 1
        return results

    def _with_heap(self, fragment: np.ndarray) -> np.ndarray:
        """Merge one fragment using a min-heap and a linked list, and return its final tokens."""
        ranks = self._ranks(fragment[:-1], fragment[1:])
        merge_positions = np.flatnonzero(ranks != self._unlisted)
        heap = np.sort(ranks[merge_positions] << 32 | merge_positions).tolist()
        # The trailing -1 is a sentinel for both ends. Merges also mark removed tokens with -1.
        tokens = [*fragment.tolist(), -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        pairs = self._pairs.to_numpy()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if tokens[pos] << 32 | tokens[next_pos[pos]] != pairs[rank]:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := tokens[left] << 32 | tokens[right]) in self._pairs:
                    heapq.heappush(heap, self._pairs.get_loc(pair) << 32 | left)
        return np.array([token for token in tokens if token >= 0])
