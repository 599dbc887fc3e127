"""Byte-pair encoding (BPE): merge the highest-scoring adjacent pair until no merges remain."""

import heapq

import numpy as np
import pandas as pd

from playtally.llm import arrays
from playtally.llm.piece_model import BYTE, NORMAL, PieceModel
from playtally.llm.piece_normalizer import is_utf8_start_byte

# Sentinel piece ids: not in the vocabulary, and merged into the preceding piece.
NO_PIECE, ABSORBED = -1, -2
# Words up to this many characters use the vectorised path, with one merge per word per step.
LONG_WORD_THRESHOLD = 64


def _pack_pair(left, right):
    """Pack two ids into one integer, which is negative if either id is a sentinel."""
    return left << 32 | right


class _PieceIdLookup:
    """Vectorised lookup from integer keys to piece ids."""

    def __init__(self, pieces: dict[int, int]):
        self._keys = pd.Index(arrays.hash_columns(np.array(list(pieces), np.int64)))
        self._values = np.array([*pieces.values(), NO_PIECE], np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(arrays.hash_columns(keys))]


class BpeMerger:
    """Tokenizes words into pieces from a model's vocabulary."""

    def __init__(self, model: PieceModel):
        self._pieces = len(model.texts)
        ids = {
            text: n for n, text in enumerate(model.texts) if model.kinds[n] == NORMAL
        }
        # Characters that only occur inside longer pieces still take part in merges.
        extra_chars = sorted(set("".join(ids)) - set(ids))
        ids.update(
            {character: n for n, character in enumerate(extra_chars, self._pieces)}
        )
        self._pairs = {
            _pack_pair(ids[text[:split_idx]], ids[text[split_idx:]]): piece
            for text, piece in ids.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in ids and text[split_idx:] in ids
        }
        self._pair_table = _PieceIdLookup(self._pairs)
        self._characters = _PieceIdLookup(
            {ord(text): n for text, n in ids.items() if len(text) == 1}
        )
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        self._ranks = np.append(ranks, len(ranks))
        self._byte_pieces = np.zeros(256, np.int64)
        for piece, (surface, piece_type) in enumerate(
            zip(model.surfaces(), model.kinds)
        ):
            if piece_type == BYTE:
                self._byte_pieces[surface[0]] = piece

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and offsets for UTF-8 words. Unknown characters fall back to bytes."""
        char_starts = np.flatnonzero(is_utf8_start_byte(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._characters(code_points.astype(np.int64))
        word_offsets = np.searchsorted(char_starts, offsets)
        is_long = np.diff(word_offsets) > LONG_WORD_THRESHOLD
        words = arrays.offsets_to_row_indices(word_offsets)
        self._merge_side_by_side(symbols, words, np.flatnonzero(~is_long[words]))
        for word in np.flatnonzero(is_long):
            word_slice = slice(word_offsets[word], word_offsets[word + 1])
            symbols[word_slice] = self._merge_long_word(symbols[word_slice].tolist())
        is_unknown = (symbols == NO_PIECE) | (symbols >= self._pieces)
        pieces = np.full(len(data), ABSORBED)
        pieces[char_starts] = symbols
        is_fallback = np.repeat(is_unknown, np.diff(char_starts, append=len(data)))
        pieces[is_fallback] = self._byte_pieces[data[is_fallback]]
        starts = np.flatnonzero(pieces != ABSORBED)
        return pieces[starts].astype(np.int32), np.searchsorted(starts, offsets)

    def _merge_side_by_side(
        self, symbols: np.ndarray, words: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge the symbols at the ``active`` positions in place. Ties go to the leftmost pair."""

        def lookup_merges(idx: np.ndarray) -> np.ndarray:
            next_idx = np.minimum(idx + 1, len(active) - 1)
            merged = self._pair_table(
                _pack_pair(symbols[active[idx]], symbols[active[next_idx]])
            )
            return np.where(
                (words[idx] == words[next_idx]) & (idx < next_idx), merged, NO_PIECE
            )

        words = words[active]
        candidates = lookup_merges(np.arange(len(active)))
        while len(active):
            word_starts = arrays.find_run_starts(words)
            priorities = self._ranks[candidates] << 32 | np.arange(len(active))
            best = np.minimum.reduceat(priorities, word_starts) & 0xFFFFFFFF
            has_merge = candidates[best] != NO_PIECE
            best = best[has_merge]
            symbols[active[best]], symbols[active[best + 1]] = (
                candidates[best],
                ABSORBED,
            )
            remaining = np.repeat(has_merge, np.diff(word_starts, append=len(active)))
            remaining[best + 1] = False
            changed = np.zeros(len(active), bool)
            changed[best], changed[best - 1] = True, True
            remaining = np.flatnonzero(remaining)
            active, words, candidates = (
                active[remaining],
                words[remaining],
                candidates[remaining],
            )
            changed = np.flatnonzero(changed[remaining])
            candidates[changed] = lookup_merges(changed)

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length in O(n log n) using a heap."""
        size, heap = len(symbols), []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def lookup_merge(idx: int) -> int | None:
            if idx < 0 or next_idx[idx] == size:
                return None
            return self._pairs.get(_pack_pair(symbols[idx], symbols[next_idx[idx]]))

        def push_candidate(idx: int) -> None:
            if (piece := lookup_merge(idx)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece]), idx, piece))

        for idx in range(size):
            push_candidate(idx)
        while heap:
            _, idx, piece = heapq.heappop(heap)
            if lookup_merge(idx) == piece:
                symbols[idx], symbols[next_idx[idx]] = piece, ABSORBED
                next_idx[idx] = next_idx[next_idx[idx]]
                prev_idx[next_idx[idx]] = idx
                push_candidate(prev_idx[idx])
                push_candidate(idx)
        return symbols
