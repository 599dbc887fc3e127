"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Ids and decoded texts match the sentencepiece library. The operators work row by row without a
shuffle, and each distinct word in a batch is tokenised only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm import arrays
from playtally.llm.piece_merges import BpeMerger
from playtally.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel
from playtally.llm.piece_normalizer import SPACE
from playtally.llm.rows import with_computed_columns

ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
# Python's surrogateescape handler decodes each invalid byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenise ``text``, adding the piece ``ids`` and their ``starts`` and ``ends`` to each row.

    Spans are half-open UTF-8 byte ranges in the text before normalisation. When one character or
    rule yields several pieces, the last gets the span and the others get empty spans, as do the
    BOS and EOS tokens. Null text is treated as empty. Invalid bytes are first replaced by U+FFFD.
    """
    encoder = Encoder(model, add_start, add_end)
    return with_computed_columns(
        docs, lambda batch: encoder(batch["text"]), ENCODED_SCHEMA
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null or empty lists decode to an empty string. Null and out-of-vocabulary ids map to the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = Decoder(model)
    return with_computed_columns(
        df, lambda batch: [decoder(batch["ids"])], "decoded string", sized_by="ids"
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with the ``encode`` columns and a ``lossless`` round-trip flag."""
    encoder = Encoder(model, add_start=False, add_end=True)
    decoder = Decoder(model)

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, *spans = encoder(batch["text"])
        return [ids, *spans, pc.equal(decoder(ids), batch["text"].fill_null(""))]

    passthrough_cols = [name for name in docs.columns if name != "text"]
    return with_computed_columns(
        docs, round_trip_batch, f"{ENCODED_SCHEMA}, lossless boolean", passthrough_cols
    )


def _decode_utf8(values: pa.BinaryArray) -> pa.StringArray:
    """Decode the values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
        )


class Encoder:
    """Encodes a batch of texts into the list columns of ``ENCODED_SCHEMA``."""

    def __init__(self, model: PieceModel, add_start: bool, add_end: bool):
        self._normalize = model.normalizer
        self._merger = BpeMerger(model)
        self._lengths = np.array([len(surface) for surface in model.surfaces()])
        self._start_id = model.texts.index(model.start_piece) if add_start else None
        self._end_id = model.texts.index(model.end_piece) if add_end else None

    def _piece_ids(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[offsets] = True
        words = arrays.from_bytes(
            data, np.flatnonzero(is_word_start)
        ).dictionary_encode()
        pieces = arrays.build_list_array(
            *self._merger.split(*arrays.to_byte_buffer(words.dictionary))
        )
        return pieces.take(words.indices).flatten().to_numpy()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        source, source_offsets = arrays.to_byte_buffer(
            _decode_utf8(arrays.from_bytes(*arrays.to_byte_buffer(texts)))
        )
        normalized = self._normalize(source, source_offsets)
        ids = self._piece_ids(normalized.data, normalized.offsets)
        piece_offsets = arrays.lengths_to_offsets(self._lengths[ids])[:-1]
        offsets = np.searchsorted(piece_offsets, normalized.offsets)
        counts = np.diff(offsets)
        starts = (
            normalized.sources[piece_offsets] - np.repeat(source_offsets[:-1], counts)
        ).astype(np.int32)
        ends = np.roll(starts, -1)
        ends[offsets[1:][counts > 0] - 1] = (
            normalized.source_ends - source_offsets[:-1]
        )[counts > 0]
        columns, offset_shifts = (ids, starts, ends), np.arange(len(offsets))
        if self._start_id is not None:
            special_token = (self._start_id, 0, 0)
            columns = [
                np.insert(c, offsets[:-1], value)
                for c, value in zip(columns, special_token)
            ]
            offsets = offsets + offset_shifts
        if self._end_id is not None:
            special_token = (
                self._end_id,
                np.diff(source_offsets),
                np.diff(source_offsets),
            )
            columns = [
                np.insert(c, offsets[1:], value)
                for c, value in zip(columns, special_token)
            ]
            offsets = offsets + offset_shifts
        return [arrays.build_list_array(column, offsets) for column in columns]


class Decoder:
    """Decodes a batch of id lists into texts."""

    def __init__(self, model: PieceModel):
        kinds = np.array(model.kinds)
        normalizer = model.normalizer
        self._surfaces = pa.array(model.surfaces())
        self._unknown_id = model.kinds.index(UNKNOWN)
        has_leading_space = np.array([text.startswith(" ") for text in model.texts]) & (
            kinds == NORMAL
        )
        self._loses_space = has_leading_space & (
            normalizer.add_prefix or normalizer.squeeze_spaces
        )
        # Flag the pieces that decode to nothing at the start of a text.
        is_single_space = np.array([text == " " for text in model.texts])
        self._silent = (kinds == CONTROL) | is_single_space & normalizer.squeeze_spaces

    def __call__(self, id_lists: pa.Array) -> pa.StringArray:
        values, offsets = arrays.flatten_lists(id_lists)
        ids = values.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = arrays.to_byte_buffer(self._surfaces.take(ids))
        visible = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        leading_ends = np.minimum(
            visible[np.searchsorted(visible, offsets[:-1])] + 1, offsets[1:]
        )
        leading = arrays.concat_ranges(offsets[:-1], leading_ends - offsets[:-1])
        prefix_positions = piece_offsets[leading[self._loses_space[ids[leading]]]]
        text_offsets = piece_offsets[offsets] - np.searchsorted(
            prefix_positions, piece_offsets[offsets]
        )
        return _decode_utf8(
            arrays.from_bytes(np.delete(data, prefix_positions), text_offsets)
        )
