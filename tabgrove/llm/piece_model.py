"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"
_BPE_MODEL_TYPE = 2


class PieceKind(IntEnum):
    """Piece types, numbered as in the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. `text` has plain spaces where the file uses `SPACE_MARK`."""

    text: str
    score: float
    kind: int

    @property
    def spells_itself(self) -> bool:
        """Whether the piece represents its literal `text`."""
        return self.kind in (PieceKind.NORMAL, PieceKind.USER_DEFINED)


class NormalisationSpec(NamedTuple):
    """Text normalisation rules applied before tokenization. An empty `character_map` is a no-op.

    The map is not applied to the `protected` strings: the user-defined pieces, as stored in the file.
    """

    character_map: bytes = b""
    adds_leading_space: bool = True
    collapses_spaces: bool = True
    marks_spaces: bool = True
    protected: tuple[bytes, ...] = ()


class PieceModel(NamedTuple):
    """A BPE model. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    normalisation: NormalisationSpec
    unknown_text: str


def read_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece model from a `.model` protobuf file.

    Raises `ValueError` for a model this package cannot reproduce exactly: one that is not BPE, treats
    whitespace as a suffix, has denormalisation rules, or has unused pieces or user-defined pieces
    with an unescaped space.
    """
    fields = list(_fields(Path(path).read_bytes()))
    messages = dict(fields)
    trainer, normaliser, denormaliser = (
        dict(_fields(messages.get(number, b""))) for number in (2, 3, 5)
    )
    entries = [dict(_fields(value)) for number, value in fields if number == 1]
    protected = tuple(
        entry[1] for entry in entries if entry.get(3) == PieceKind.USER_DEFINED
    )
    whitespace_flags = (bool(normaliser.get(number, 1)) for number in (3, 4, 5))
    normalisation = NormalisationSpec(
        normaliser.get(2, b""), *whitespace_flags, protected
    )
    pieces = [_piece(entry, normalisation) for entry in entries]
    unsupported = {
        "is not a BPE model": trainer.get(3) != _BPE_MODEL_TYPE,
        "marks the ends of words": trainer.get(24),
        "rewrites decoded text": denormaliser.get(2),
        "has unused pieces": any(piece.kind == PieceKind.UNUSED for piece in pieces),
        "has a user-defined piece with an unmarked space": normalisation.marks_spaces
        and b" " in b"".join(protected),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} {' and '.join(reasons)}.")
    return PieceModel(
        pieces, normalisation, trainer[44].decode() if 44 in trainer else " ⁇ "
    )


def _piece(fields: dict, normalisation: NormalisationSpec) -> Piece:
    text = fields[1].decode()
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        text.replace(SPACE_MARK, " ") if normalisation.marks_spaces else text,
        score,
        fields.get(3, 1),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    stop = start + 1
    while message[stop - 1] & 0x80:
        stop += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:stop])),
        stop,
    )
