"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from the model file's protobuf schema.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types. Any other type is treated as length-delimited.
WIRE_TYPE_VARINT = 0
WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class Vocabulary:
    """A unigram or BPE vocabulary, with the space marker in each piece replaced by a plain space.

    `ids` maps the pieces that can match input text to their ids. `scores` and `surfaces` (each piece's
    decoded bytes) are indexed by id. `byte_ids` is empty unless the model uses byte fallback. `rewriter`
    holds the serialized model if it requires normalization beyond adding a leading space.
    """

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    leading_space: bool
    rewriter: bytes | None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `.model` file from the local filesystem."""
        model = Path(path).read_bytes()
        fields = list(_fields(model))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (TRAINER, NORMALIZER)
        )
        pieces = [dict(_fields(value)) for number, value in fields if number == PIECE]
        texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        types = [piece.get(PIECE_TYPE, NORMAL) for piece in pieces]
        if trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE) or trainer.get(
            SPACE_AS_SUFFIX
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model with spaces before its words"
            )
        if set(types) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
        surfaces = list(map(_surface_bytes, texts, types))
        return cls(
            ids={
                text: piece_id
                for piece_id, text in enumerate(texts)
                if types[piece_id] == NORMAL
            },
            scores=[
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            surfaces=surfaces,
            byte_ids={
                surface[0]: piece_id
                for piece_id, surface in enumerate(surfaces)
                if types[piece_id] == BYTE
            },
            unknown_id=types.index(UNKNOWN),
            merges=trainer.get(MODEL_TYPE) == BPE,
            leading_space=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            rewriter=(
                model
                if normalizer.get(CHARACTER_MAP)
                or normalizer.get(REMOVE_EXTRA_SPACES, True)
                else None
            ),
        )

    def normalizer(self) -> Callable[[str], str]:
        """Return a function that normalizes text for matching against the pieces."""
        if self.rewriter:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.rewriter)
            return lambda text: processor.normalize(text).replace(SPACE_MARK, " ")
        return lambda text: " " + text if text and self.leading_space else text


def _surface_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {NORMAL: text, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[piece_type].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == WIRE_TYPE_VARINT:
            value, position = _read_varint(message, position)
        else:
            size = WIRE_TYPE_WIDTHS.get(tag & 7)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
