"""SentencePiece encoding and decoding of text columns. The segmentation search is implemented in ``viterbi``."""

from __future__ import annotations

from array import array
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from textpulse.llm.batches import (
    unpack_bytes,
    lengths_to_offsets,
    pack_bytes,
    make_sliced_udf,
    struct_array,
    make_text_udf,
)
from textpulse.llm.piece_model import PieceModel
from textpulse.llm.viterbi import Viterbi

# Each task clears its cache of encoded segments once it reaches roughly this size.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 130
SLICE_BYTES = 3 << 20
SLICE_IDS = 1 << 20


class PieceCodec:
    """Column functions that encode text to piece ids and decode it back.

    Nulls propagate, and an empty string encodes to no pieces. Out-of-vocabulary characters use byte fallback if the
    model has byte pieces. So does a literal U+2581, which SentencePiece itself treats as a space, so every text
    round-trips exactly.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._viterbi = Viterbi(model)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        # Text can be split at a character boundary if no piece contains the byte pair spanning it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, text: Column) -> Column:
        """Encode a text column as arrays of piece ids."""
        return make_text_udf(self.encode_batch, "array<int>", SLICE_BYTES)(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode piece ids to text.

        Control ids are dropped, null and invalid ids become the unknown token, and invalid bytes become U+FFFD.
        """
        decoded = make_sliced_udf(
            self.decode_batch, "binary", pc.list_value_length, SLICE_IDS
        )(ids)
        return make_valid_utf8(decoded.cast("string"))

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of ``piece_ids`` and ``round_trip``, which is true if the ids decode to the input text."""

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            matches = pc.equal(self.decode_batch(ids), texts.cast(pa.binary()))
            return struct_array(piece_ids=ids, round_trip=matches.fill_null(True))

        return make_text_udf(
            encode_and_verify, "piece_ids array<int>, round_trip boolean", SLICE_BYTES
        )(make_valid_utf8(text))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece spans, and encode each distinct segment once."""
        filled = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(filled, ""),
            filled,
            pc.binary_replace_slice(filled, 0, 0, self._model.prefix),
        )
        data, offsets = pack_bytes(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            unpack_bytes(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        encoded = pa.array(
            self._remembered(segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, segment_offsets = pack_bytes(encoded.take(segments.indices))
        text_offsets = pa.array(
            segment_offsets[boundaries.searchsorted(offsets)] // 4, pa.int32()
        )
        return pa.ListArray.from_arrays(
            text_offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unknown_id,
        )
        data, offsets = pack_bytes(self._surfaces.take(flat_ids))
        texts = unpack_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).cast(pa.binary())
        unprefixed = pc.binary_replace_slice(texts, 0, len(self._model.prefix), b"")
        texts = pc.if_else(pc.starts_with(texts, self._model.prefix), unprefixed, texts)
        return pc.if_else(ids.is_null(), None, texts)

    def _remembered(self, segments: np.ndarray) -> list[bytes]:
        """Return each segment's ids as packed 32-bit integers, encoding only cache misses."""
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        uncached = sorted(filterfalse(self._memo.__contains__, segments))
        for segment, path in zip(uncached, self._viterbi.best_paths(uncached)):
            packed = self._memo[segment] = array("i", self._ids(path)).tobytes()
            self._memo_bytes += len(segment) + len(packed) + CACHE_ENTRY_BYTES
        return list(map(self._memo.get, segments))

    def _ids(self, path: list[str]) -> list[int]:
        model, ids = self._model, []
        for piece in path:
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids.extend(
                    [model.byte_ids[byte] for byte in piece.encode()]
                    if model.byte_ids
                    else [model.unknown_id]
                )
        return ids
