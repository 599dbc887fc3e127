"""SentencePiece normalisation that tracks the source offset of every output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from playtally.llm import arrays

SPACE = ord(" ")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Aligned(NamedTuple):
    """A batch of texts, stored as ``data`` and ``offsets``, aligned to the original bytes.

    ``sources`` holds each byte's source offset, and ``source_ends`` each text's source end offset.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return a copy without the bytes at ``positions``, which must be in ascending order."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        data = np.delete(self.data, positions)
        sources = np.delete(self.sources, positions)
        return Aligned(data, offsets, sources, self.source_ends)


class CharacterMap:
    """Compiled rules: a byte-level double-array trie followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & (1 << 31 | 0xFF)
        self._has_value = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._values = units & (1 << 31) - 1
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)

    def _longest_prefixes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length and trie value of the longest match at each byte, or 0 if none."""
        longest = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(is_utf8_start_byte(data))
        max_lengths = np.repeat(offsets[1:], np.diff(offsets))[starts] - starts
        nodes, depth = np.full(len(starts), self._children[0]), 0
        while len(starts):
            byte = data[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            matched = np.flatnonzero(self._labels[nodes] == byte)
            starts, max_lengths, nodes = (
                starts[matched],
                max_lengths[matched],
                nodes[matched],
            )
            is_terminal, nodes = self._has_value[nodes], self._children[nodes]
            longest[0, starts[is_terminal]] = depth
            longest[1, starts[is_terminal]] = self._values[nodes[is_terminal]]
            starts, nodes, max_lengths = [
                column[max_lengths > depth] for column in (starts, nodes, max_lengths)
            ]
        return longest

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the non-overlapping, leftmost-longest rule matches.

        Returns four rows: start and length in the text, and start and length of the replacement.
        """
        lengths, values = self._longest_prefixes(data, offsets)
        starts = np.flatnonzero(lengths)
        ends = starts + lengths[starts]
        is_selected = np.ones(len(starts), bool)
        for i in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
            if is_selected[i]:
                is_selected[i + 1 : np.searchsorted(starts, ends[i])] = False
        starts = starts[is_selected]
        terminators = np.flatnonzero(self.replacements == 0)
        values = values[starts]
        replacement_lengths = terminators[np.searchsorted(terminators, values)] - values
        return np.vstack([starts, lengths[starts], values, replacement_lengths])


@dataclass(frozen=True)
class Normalizer:
    """Applies the character map, removes extra spaces and adds a prefix space, as configured."""

    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        sources = np.maximum.accumulate(np.arange(len(data)) * is_utf8_start_byte(data))
        text = Aligned(data, offsets, sources, offsets[1:])
        source_starts = offsets[:-1]
        is_space = data == SPACE
        if self.character_map:
            text, is_space = _replace(text, CharacterMap(self.character_map))
        if self.squeeze_spaces:
            non_spaces = np.append(np.flatnonzero(~is_space), len(data))
            text = _collapse_spaces(text)
            source_starts = non_spaces[np.searchsorted(non_spaces, source_starts)]
        if self.add_prefix:
            text = _prefix(text, source_starts)
        text = _marks_to_spaces(text)
        return _strip_trailing_spaces(text) if self.squeeze_spaces else text


def _replace(text: Aligned, rules: CharacterMap) -> tuple[Aligned, np.ndarray]:
    """Return the text with the rules applied, and a mask of input bytes mapped to a single space."""
    starts, lengths, repl_starts, repl_lengths = rules.matches(text.data, text.offsets)
    replaced = arrays.concat_ranges(starts, lengths)
    is_space = text.data == SPACE
    is_space[replaced] = np.repeat(
        (repl_lengths == 1) & (rules.replacements[repl_starts] == SPACE), lengths
    )
    widths = np.ones(len(text.data), np.int64)
    widths[replaced] = 0
    widths[starts] = repl_lengths
    positions = arrays.lengths_to_offsets(widths)
    data = np.repeat(text.data, widths)
    data[arrays.concat_ranges(positions[starts], repl_lengths)] = rules.replacements[
        arrays.concat_ranges(repl_starts, repl_lengths)
    ]
    sources = np.repeat(text.sources, widths)
    return Aligned(data, positions[text.offsets], sources, text.source_ends), is_space


def _collapse_spaces(text: Aligned) -> Aligned:
    is_space = text.data == SPACE
    follows_space = np.append(True, is_space)
    follows_space[text.offsets] = True
    return text.without(np.flatnonzero(is_space & follows_space[:-1]))


def _prefix(text: Aligned, source_starts: np.ndarray) -> Aligned:
    is_nonempty = source_starts < text.source_ends
    positions = text.offsets[:-1][is_nonempty]
    data = np.insert(text.data, positions, SPACE)
    sources = np.insert(text.sources, positions, source_starts[is_nonempty])
    return Aligned(
        data,
        text.offsets + arrays.lengths_to_offsets(is_nonempty),
        sources,
        text.source_ends,
    )


def _marks_to_spaces(text: Aligned) -> Aligned:
    """Replace each ``SPACE_MARK`` with a space, since SentencePiece cannot distinguish the two."""
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(text.data[:-2] == first)
    marks = marks[(text.data[marks + 1] == second) & (text.data[marks + 2] == third)]
    if not len(marks):
        return text
    result = text.without(arrays.concat_ranges(marks + 1, np.full(len(marks), 2)))
    result.data[marks - 2 * np.arange(len(marks))] = SPACE
    return result


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    non_space_ends = np.append(0, np.flatnonzero(text.data != SPACE) + 1)
    content_ends = non_space_ends[
        np.searchsorted(non_space_ends, text.offsets[1:], "right") - 1
    ]
    trim_starts = np.maximum(content_ends, text.offsets[:-1])
    lengths = text.offsets[1:] - trim_starts
    source_ends = text.source_ends.copy()
    source_ends[lengths > 0] = text.sources[trim_starts[lengths > 0]]
    return text.without(arrays.concat_ranges(trim_starts, lengths))._replace(
        source_ends=source_ends
    )
