"""Read the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALISER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_ALGORITHM, TRAINER_SPACE_AS_SUFFIX = 3, 24
NORMALISER_RULES = 2
NORMALISER_ADDS_PREFIX = 3
NORMALISER_TRIMS_SPACES = 4
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
SPACE_SIGN, UNKNOWN_SURFACE = "▁", " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """``ids`` and ``scores`` are keyed by piece text, with literal spaces. ``surfaces`` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    prefix: str

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Load a unigram or BPE model. Raise ``ValueError`` if it normalizes its input or has user-defined pieces."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        trainer_spec, normalizer_spec = (
            dict(_parse_protobuf_fields(dict(fields).get(field, b"")))
            for field in (MODEL_TRAINER, MODEL_NORMALISER)
        )
        algorithm = trainer_spec.get(TRAINER_ALGORITHM, UNIGRAM)
        normalizes_input = normalizer_spec.get(NORMALISER_RULES) or normalizer_spec.get(
            NORMALISER_TRIMS_SPACES, True
        )
        if (
            algorithm not in (UNIGRAM, BPE)
            or normalizes_input
            or trainer_spec.get(TRAINER_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model that leaves its input as it is."
            )

        ids = {}
        scores = {}
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        for piece_id, piece in enumerate(
            dict(_parse_protobuf_fields(value))
            for field, value in fields
            if field == MODEL_PIECE
        ):
            text = piece[PIECE_TEXT].decode().replace(SPACE_SIGN, " ")
            piece_type = piece.get(PIECE_TYPE, NORMAL)
            if piece_type == NORMAL:
                ids[text], (scores[text],) = piece_id, struct.unpack(
                    "<f", piece.get(PIECE_SCORE, bytes(4))
                )
                surfaces.append(text.encode())
            elif piece_type == BYTE:
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type == UNKNOWN:
                unknown_id = piece_id
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif piece_type == CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"{path} has the user-defined or unused piece {text!r}."
                )
        prefix = " " if normalizer_spec.get(NORMALISER_ADDS_PREFIX, True) else ""
        return cls(
            ids, scores, surfaces, byte_ids, unknown_id, algorithm == BPE, prefix
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field number, value)`` pairs of a Protocol Buffers message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
