"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Text is normalized here in order to record the source offset of every normalized byte. The sentencepiece library then
only tokenizes the normalized text, and the piece boundaries are mapped back through those offsets.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from scorebox.llm.batches import slice_batches
from scorebox.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer
from scorebox.llm.ragged import (
    lengths_to_bounds,
    from_lists,
    parent_indices,
    concat_ranges,
    to_lists,
)
from scorebox.llm.text import utf8_bytes

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_IS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
# A normalizer spec with an empty map that neither adds nor collapses spaces. Appending it overrides a model's own spec.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER_SPEC << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0, _ADDS_SPACE << 3, 0]
)
_NO_NORMALIZATION += bytes([_SQUEEZES_SPACES << 3, 0])

# Each distinct word is tokenized once per slice, so larger slices save work, but use 80 bytes of memory per input byte.
_SLICE_BYTES = 1 << 19


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


class PieceModel:
    """A serialized SentencePiece model, split into a normalizer and a tokenizer for normalized text."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        pieces = []
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        for field_number, message in _iter_protobuf_fields(serialized):
            if field_number == _PIECES:
                pieces.append(dict(_iter_protobuf_fields(message)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))
        trainer_spec = specs[_TRAINER_SPEC]
        normalizer_spec = specs[_NORMALIZER_SPEC]
        self.normalizer = Normalizer(
            rules=CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            protected=[
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(_MARKS_SPACES, True)),
        )
        self._cutter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        piece_texts = [piece[_PIECE_TEXT] for piece in pieces]
        self._widths = np.array(
            [
                1 if self._cutter.is_byte(piece_id) else len(text)
                for piece_id, text in enumerate(piece_texts)
            ]
        )
        has_multiword_pieces = any(
            "▁" in text.decode().lstrip("▁") for text in piece_texts
        )
        self._words_are_independent = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and SPACE_MARK in piece_texts
            and not has_multiword_pieces
        )

    @classmethod
    def load(cls, model_file: str | Path) -> "PieceModel":
        """Load a `.model` file. Only the driver needs the file; the model is serialized with the job."""
        return cls(Path(model_file).read_bytes())

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        """Return each text's piece `ids`, with their source byte offsets as `starts` and `ends`."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized, source_offsets = zip(
            *map(self.normalizer.normalize, raw_texts), strict=True
        )
        data, offsets = utf8_bytes(pa.array(normalized, pa.large_binary()))
        ids, widths = self._cut(data, offsets)
        piece_offsets = lengths_to_bounds(widths)
        bounds = np.searchsorted(piece_offsets, offsets)
        # Each text has one more source offset than bytes, which shifts the indices for all later texts.
        source_offsets = np.concatenate(source_offsets)
        shift = parent_indices(bounds)
        columns = {
            "ids": ids,
            "starts": source_offsets[piece_offsets[:-1] + shift],
            "ends": source_offsets[piece_offsets[1:] + shift],
        }
        return {name: to_lists(values, bounds) for name, values in columns.items()}

    def _independent_parts(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split normalized texts before each run of spaces if no BPE merge can cross it; otherwise keep them whole."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            is_boundary[:-3] = (
                (data[:-2] == SPACE_MARK[0])
                & (data[1:-1] == SPACE_MARK[1])
                & (data[2:] == SPACE_MARK[2])
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized text and return each piece's id and width in normalized bytes."""
        parts = self._independent_parts(data, offsets).dictionary_encode()
        distinct_parts = parts.dictionary.to_pylist()
        ids, bounds = from_lists(
            pa.array(
                self._cutter.encode(distinct_parts, num_threads=1), pa.list_(pa.int32())
            )
        )
        ids = ids.to_numpy()
        widths = self._widths[ids]
        for part_idx in np.unique(parent_indices(bounds)[ids == self._cutter.unk_id()]):
            surfaces = self._cutter.encode(
                distinct_parts[part_idx].decode(), out_type=str
            )
            widths[bounds[part_idx] : bounds[part_idx + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        part_indices = parts.indices.to_numpy()
        piece_indices = concat_ranges(
            bounds[part_indices], np.diff(bounds)[part_indices]
        )
        return ids[piece_indices], widths[piece_indices]


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id, ids, starts, ends` for every row, including duplicates and null ids; other columns are dropped.

    The ids match the library's encoding of the whole text, without BOS and EOS ids. Piece `i` covers the UTF-8 bytes
    from `starts[i]` up to `ends[i]`. When one character produces several pieces, the last gets its bytes and the others
    get an empty span, as does the prefix space added by the model. A null or empty text has no pieces. Invalid
    UTF-8 bytes are first replaced with U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.encode(batch["text"])}
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, starts array<int>, ends array<int>",
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text. A null array is treated as empty, and a null or out-of-range id as unknown."""
    processor = SentencePieceProcessor(model_proto=model.serialized)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        values, bounds = from_lists(id_lists)
        values = values.fill_null(-1).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(processor)), values, processor.unk_id()
        )
        return pa.array(
            (
                processor.decode(values[start:end].tolist())
                for start, end in pairwise(bounds)
            ),
            pa.string(),
        )

    return arrow_udf(decode_lists, "string")(ids)
