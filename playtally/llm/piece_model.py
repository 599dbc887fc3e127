"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from playtally.llm.piece_normalizer import SPACE_MARK, Normalizer

# Field numbers and enum values from the public SentencePiece protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
MODEL_DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
TRAINER_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_UNKNOWN_TEXT = 44
TRAINER_START_PIECE, TRAINER_END_PIECE = 46, 47
BPE_MODEL_TYPE = 2
CHARACTER_MAP = 2
ADD_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
WIRE_VARINT, WIRE_SIZED = 0, 2
WIRE_FIXED_SIZES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == WIRE_VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == WIRE_SIZED
                else (WIRE_FIXED_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Piece texts use spaces in place of ``SPACE_MARK``."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    normalizer: Normalizer
    start_piece: str
    end_piece: str
    unknown_text: str

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model from a file local to the driver, which then ships it to the executors."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ``ValueError`` if its encoding cannot be reproduced."""
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value)) for number, value in fields if number == MODEL_PIECE
        ]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (MODEL_TRAINER, MODEL_NORMALIZER, MODEL_DENORMALIZER)
        )
        texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        types = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]
        requirements = {
            "be a BPE model": trainer_spec.get(TRAINER_TYPE) == BPE_MODEL_TYPE,
            "fall back to bytes": types.count(BYTE) == 256,
            "have no user-defined or unused pieces": set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "mark spaces": normalizer_spec.get(ESCAPE_SPACES, True),
            "put spaces before words": not trainer_spec.get(TRAINER_SPACE_AS_SUFFIX),
            "keep pieces within words": not any(
                re.search("[^ ] ", text) for text in texts
            ),
            "have no rules for decoding": not denormalizer_spec.get(CHARACTER_MAP),
        }
        if unmet := [name for name, met in requirements.items() if not met]:
            raise ValueError(f"the tokenizer must {' and '.join(unmet)}")
        return cls(
            texts,
            [
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            types,
            Normalizer(
                normalizer_spec.get(CHARACTER_MAP, b""),
                bool(normalizer_spec.get(ADD_PREFIX, True)),
                bool(normalizer_spec.get(SQUEEZE_SPACES, True)),
            ),
            trainer_spec.get(TRAINER_START_PIECE, b"<s>").decode(),
            trainer_spec.get(TRAINER_END_PIECE, b"</s>").decode(),
            trainer_spec.get(
                TRAINER_UNKNOWN_TEXT, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
        )

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each piece decodes to."""

        def decode_piece(text: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return {NORMAL: text, UNKNOWN: self.unknown_text, CONTROL: ""}[
                piece_type
            ].encode()

        return list(map(decode_piece, self.texts, self.kinds))
