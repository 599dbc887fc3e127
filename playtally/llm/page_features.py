"""Extract two separate feature views of a page: content and metadata.

The *content* view contains hashed words and token shapes. The *metadata* view has no word
features, only the page's source, language, size and layout statistics.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm import arrays

VIEWS_SCHEMA = "terms array<int>, weights array<float>, metadata array<float>"
# Words and shapes are each hashed to this many bits.
TERM_BITS = 30
CATEGORY_SLOTS = 32
NUM_LAYOUT_FEATURES = 8


def _build_character_classes() -> np.ndarray:
    """Build a byte lookup table mapping letters and digits to their class, and non-ASCII to ``a``."""
    classes = np.arange(256, dtype=np.uint8)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    classes[128:] = ord("a")
    return classes


def metadata_width(categories: Sequence[str]) -> int:
    return NUM_LAYOUT_FEATURES + CATEGORY_SLOTS * len(categories)


def page_views(categories: Sequence[str], pages: pa.RecordBatch) -> list[pa.Array]:
    """Compute the ``VIEWS_SCHEMA`` columns from ``text`` and the columns in ``categories``."""
    words = arrays.split_words(pages["text"])
    metadata = np.column_stack(
        [
            _extract_layout_features(pages["text"], words),
            *(_one_hot_encode(pages[name]) for name in categories),
        ]
    ).astype(np.float32)
    offsets = np.arange(len(metadata) + 1) * metadata.shape[1]
    return [
        *_extract_content_features(words),
        arrays.build_list_array(metadata.ravel(), offsets),
    ]


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's character classes with runs collapsed, e.g. ``Aa,`` for ``Hello,``."""
    data, offsets = arrays.to_byte_buffer(tokens)
    classes = _build_character_classes()[data]
    runs = arrays.find_run_starts(classes, arrays.offsets_to_row_indices(offsets))
    shapes = arrays.from_bytes(
        classes[runs], np.searchsorted(runs, offsets)
    ).dictionary_encode()
    return arrays.hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _extract_content_features(words: arrays.EncodedWords) -> list[pa.Array]:
    """Return hashed terms and weights: 1 for words, square root of relative frequency for shapes.

    A token identical to the previous token is assigned a special shape.
    """
    mask = (1 << TERM_BITS) - 1
    rows = arrays.offsets_to_row_indices(words.offsets)
    normalized = pc.ascii_trim(pc.ascii_lower(words.dictionary), string.punctuation)
    shapes = (_hash_token_shapes(words.dictionary) & mask)[words.codes]
    shapes[1:][(words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])] = 0
    terms = np.vstack(
        [(arrays.hash_strings(normalized) & mask)[words.codes], shapes + mask + 1]
    )
    keys = np.sort((rows << 32 | terms).ravel())
    run_starts = arrays.find_run_starts(keys)
    rows = keys[run_starts] >> 32
    terms = keys[run_starts].astype(np.int32)
    frequencies = np.diff(run_starts, append=len(keys)) / np.diff(words.offsets)[rows]
    weights = np.where(terms > mask, np.sqrt(frequencies), 1).astype(np.float32)
    offsets = np.searchsorted(rows, np.arange(len(words.offsets)))
    return [
        arrays.build_list_array(terms, offsets),
        arrays.build_list_array(weights, offsets),
    ]


def _extract_layout_features(texts: pa.Array, words: arrays.EncodedWords) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(texts)
    sizes = np.diff(offsets) + 1
    num_tokens = np.diff(words.offsets) + 1

    def count_chars(chars: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(chars.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    keys = np.sort(arrays.offsets_to_row_indices(words.offsets) << 32 | words.codes)
    num_distinct = (
        np.bincount(keys[arrays.find_run_starts(keys)] >> 32, minlength=len(sizes)) + 1
    )
    num_lines = count_chars("\n") + 1
    classes = (string.ascii_uppercase, string.digits, string.punctuation)
    log_features = np.log(
        [sizes, num_lines, sizes / num_tokens, num_tokens / num_distinct]
    )
    return np.vstack(
        [
            log_features,
            num_distinct / num_tokens,
            *(count_chars(chars) / sizes for chars in classes),
        ]
    ).T


def _one_hot_encode(values: pa.Array) -> np.ndarray:
    slots = arrays.hash_strings(values.cast(pa.string()).fill_null("")) % CATEGORY_SLOTS
    return np.eye(CATEGORY_SLOTS)[slots]
