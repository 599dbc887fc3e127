"""Minimizers (Roberts et al., 2004): sampled n-grams shared by identical windows of text."""

import numpy as np

from playtally.llm import arrays

# Any large odd number works as the base of the rolling hash.
HASH_BASE = 0x9E3779B97F4A7C15
# Text is hashed in chunks of this size so that they fit in the CPU cache.
STRETCH = 1 << 15


class RollingHash:
    """Polynomial rolling hash of every n-gram in an input of up to ``max_symbols`` symbols."""

    def __init__(self, ngram_size: int, max_symbols: int):
        self._length = ngram_size
        self._powers = np.cumprod(
            np.full(max_symbols, HASH_BASE, np.uint64)
        ) * np.uint64(HASH_BASE)
        self._inverses = np.cumprod(
            np.full(max_symbols, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols.astype(np.uint64) * self._powers[: len(symbols)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self._length :] - prefix_sums[: -self._length]
        hashes *= self._inverses[: len(hashes)]
        return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> np.ndarray:
    """Group each text's sliding windows into runs that share the same anchor occurrence.

    A window's anchor (minimizer) is its smallest n-gram hash, so identical windows have the same
    anchor but fall in different runs. Returns an array with three rows: the position of each run's
    first window, its window count, and its anchor.
    """
    hasher = RollingHash(ngram_size, STRETCH + window_size)
    num_windows = len(symbols) - window_size + 1
    # Windows starting at or after these positions would cross into the next text.
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[offsets], is_boundary[start_limits] = True, True
    chunk_runs = [np.zeros((2, 0), np.int64)]
    for chunk_start in range(0, num_windows, STRETCH):
        hashes = hasher(symbols[chunk_start : chunk_start + STRETCH + window_size])
        minima = _sliding_minima(hashes, window_size - ngram_size + 1)
        anchor_exits_window = hashes[: len(minima) - 1] == minima[:-1]
        is_boundary[
            chunk_start + 1 : chunk_start + len(minima)
        ] |= anchor_exits_window | (minima[1:] != minima[:-1])
        starts = np.flatnonzero(
            is_boundary[chunk_start : min(chunk_start + STRETCH, num_windows)]
        )
        chunk_runs.append(np.vstack([chunk_start + starts, minima[starts]]))
    starts, anchors = np.hstack(chunk_runs)
    runs = np.vstack([starts, np.diff(starts, append=num_windows), anchors])
    return runs.compress(
        starts < start_limits[np.searchsorted(offsets, starts, "right") - 1], axis=1
    )


def hash_windows(
    symbols: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash every full window in the given runs, which must be sorted by position."""
    span_starts, span_ends = arrays.merge_spans(starts, starts + window_counts)
    lengths = span_ends - span_starts + window_size - 1
    span_symbols = symbols[arrays.concat_ranges(span_starts, lengths)]
    hasher = RollingHash(window_size, STRETCH + window_size)
    hashes = np.zeros(len(span_symbols), np.int64)
    for chunk_start in range(0, len(span_symbols) - window_size + 1, STRETCH):
        chunk_hashes = hasher(
            span_symbols[chunk_start : chunk_start + STRETCH + window_size - 1]
        )
        hashes[chunk_start : chunk_start + len(chunk_hashes)] = chunk_hashes
    return hashes[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], span_ends - span_starts
        )
    ]
