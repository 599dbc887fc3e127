"""A run-length Burrows-Wheeler (BWT) index over byte strings (Gagie, Navarro and Prezza, 2018).

The BWT of repetitive text has few runs of equal symbols. The index stores one entry per run and
samples the suffix array only at run boundaries, which is enough to compute matching statistics.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playtally.llm import arrays

BYTE_VALUES = 256
# The initial sort key packs as many symbols as fit into this many bits.
FIRST_KEY_BITS = 44
MAX_STRIDE = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique symbol.

    Each iteration sorts only the suffixes that still share their prefix with another.
    """
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = max(FIRST_KEY_BITS // symbol_bits, 1)
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | np.roll(text, -offset)
    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    rows = tied = suffixes.copy()
    while len(rows):
        keys, order = arrays.sort_with_order(keys)
        suffixes[rows] = tied = tied[order]
        run_starts = arrays.find_run_starts(keys)
        run_lengths = np.diff(run_starts, append=len(rows))
        ranks[tied] = np.repeat(rows[run_starts], run_lengths)
        still_tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        rows = rows[still_tied]
        tied = tied[still_tied]
        run_lengths = run_lengths[run_lengths > 1]
        keys = (
            np.repeat(np.arange(len(run_lengths)) * len(text), run_lengths)
            + ranks[tied + prefix_length]
        )
        prefix_length *= 2
    return suffixes


def compute_common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of the suffixes at ``left`` and ``right``.

    The two suffixes in each pair must differ.
    """
    padded = np.pad(text, (0, MAX_STRIDE))
    lengths = np.zeros(len(left), np.int64)
    pairs, stride = np.arange(len(left)), 8
    while len(pairs):
        windows = sliding_window_view(padded, stride)
        mismatches = windows[left] != windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[pairs] += np.where(all_equal, stride, first_mismatch)
        pairs = pairs[all_equal]
        left = left[all_equal] + stride
        right = right[all_equal] + stride
        stride = min(2 * stride, MAX_STRIDE)
    return lengths


class RunLengthIndex:
    """Indexes the strings in ``data`` delimited by ``offsets``. Matches never span two strings."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        num_strings = len(offsets) - 1
        # String n is terminated by symbol n, so its backward traversal starts at BWT row n.
        shifted = (
            data.astype(np.min_scalar_type(num_strings + BYTE_VALUES)) + num_strings
        )
        text = np.insert(shifted, offsets[1:], np.arange(num_strings))
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        self.first_rows = arrays.find_run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(text)) - 1
        self.symbols = bwt[self.first_rows]
        self.first_samples, self.last_samples = (
            suffixes[self.first_rows],
            suffixes[self.last_rows],
        )
        # The LF mapping (one step backward in the text) moves whole runs into symbol order.
        lf_order = np.argsort(self.symbols, kind="stable")
        run_lengths = (self.last_rows - self.first_rows + 1)[lf_order]
        self.shifts, self.above, self.below = np.zeros((3, len(lf_order)), np.int64)
        self.shifts[lf_order] = (
            arrays.lengths_to_offsets(run_lengths)[:-1] - self.first_rows[lf_order]
        )
        # For runs that are adjacent after the mapping, the LCP comes from their boundary samples.
        upper = self.last_samples[lf_order[:-1]] - 1
        lower = self.first_samples[lf_order[1:]] - 1
        lcp = compute_common_prefix_lengths(text, upper % len(text), lower % len(text))
        self.above[lf_order[1:]], self.below[lf_order[:-1]] = lcp, lcp

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All strings are traversed backward through the BWT in lockstep. Within a run, the LCPs with
        the rows above and below grow by one; at run boundaries they are reset from the samples.
        """
        lengths = np.diff(self.offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self.offsets[1:][rows]
        statistics = np.zeros(self.offsets[-1], np.int64)
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        for step, count in enumerate(active_counts.tolist(), 1):
            rows = rows[:count]
            runs = np.searchsorted(self.last_rows, rows)
            lcp_above = np.where(
                rows == self.first_rows[runs], self.above[runs], lcp_above[:count] + 1
            )
            lcp_below = np.where(
                rows == self.last_rows[runs], self.below[runs], lcp_below[:count] + 1
            )
            statistics[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.shifts[runs]
        return statistics
