"""Vectorized decoding of Avro records in an Arrow batch.

The decoder loops over the schema's fields, and each step processes all rows of the batch at once.
Schemas are Arrow struct types whose nullable fields store their union's null branch index in metadata.
This module is pickled by value for the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NULL_BRANCH = b"null_branch"

# Matches well-formed UTF-8 byte sequences (RFC 3629, section 4).
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def decode(
    payloads: pa.Array, writer_type: pa.StructType, projection: pa.StructType
) -> pa.StructArray:
    """Decode the `projection` fields of each payload. Truncated or malformed records decode to null.

    Other fields are validated but not materialized. `projection` must follow the field order of `writer_type`.
    """
    reader = _BatchReader(payloads)
    columns = reader.fields(writer_type, projection, reader.intact.copy())
    return pa.StructArray.from_arrays(
        columns, projection.names, mask=pa.array(~reader.intact)
    )


class _BatchReader:
    """Track one read offset per payload. `intact` is set to false for truncated or malformed payloads."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.array(payloads.is_valid())

    def fields(
        self,
        writer_type: pa.StructType,
        projection: pa.StructType | None,
        active: np.ndarray,
    ) -> list[pa.Array]:
        projected_types = {field.name: field.type for field in projection or ()}
        columns = [
            self._field(field, projected_types.get(field.name), active)
            for field in writer_type
        ]
        return [column for column in columns if column is not None]

    def _field(
        self, field: pa.Field, dtype: pa.DataType | None, active: np.ndarray
    ) -> pa.Array | None:
        if field.nullable:
            branch = self._longs(active)
            self.intact &= (branch == 0) | (branch == 1)
            active = active & (branch != int(field.metadata[NULL_BRANCH]))
        if pa.types.is_struct(field.type):
            columns = self.fields(field.type, dtype, active)
            return (
                None
                if dtype is None
                else pa.StructArray.from_arrays(
                    columns, dtype.names, mask=pa.array(~active)
                )
            )
        if pa.types.is_string(field.type):
            return self._strings(active, build=dtype is not None)
        values = self._longs(active)
        return None if dtype is None else pa.array(values, mask=~active)

    def _longs(self, active: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(active), np.uint64)
        rows = np.flatnonzero(active & self.intact)
        for shift in range(0, 64, 7):
            offsets = self.at[rows]
            in_bounds = offsets < self.end[rows]
            if not in_bounds.all():
                self.intact[rows[~in_bounds]] = False
                rows = rows[in_bounds]
                offsets = offsets[in_bounds]
            byte = self.data[offsets]
            self.at[rows] = offsets + 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            # The tenth byte can hold only one bit; rows that overflow stay in `rows` and are marked invalid below.
            rows = rows[byte > (0x7F if shift < 63 else 1)]
            if not rows.size:
                break
        self.intact[rows] = False
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _strings(self, active: np.ndarray, build: bool) -> pa.Array | None:
        lengths = self._longs(active)
        self.intact &= (lengths >= 0) & (lengths <= self.end - self.at)
        starts, self.at = self.at, self.at + lengths * self.intact
        # These offsets split the buffer into alternating segments: a string, then the bytes up to the next string.
        offsets = np.append(np.column_stack([starts, self.at]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        if build:
            return self._checked(
                segments.take(pa.array(np.arange(0, len(segments), 2), mask=~active)),
                slice(None),
            )
        # ASCII can be validated in place, so only non-ASCII strings are copied for UTF-8 validation.
        non_ascii_rows = np.flatnonzero(
            ~np.array(pc.string_is_ascii(segments.view(pa.large_string())))[::2]
        )
        self._checked(segments.take(2 * non_ascii_rows), non_ascii_rows)
        return None

    def _checked(self, texts: pa.Array, rows: np.ndarray | slice) -> pa.Array:
        """Cast the given rows' bytes to strings, clearing `intact` for rows with invalid UTF-8."""
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid_utf8 = pc.match_substring_regex(texts, _UTF8).fill_null(True)
            self.intact[rows] &= np.array(is_valid_utf8)
            return pc.if_else(is_valid_utf8, texts, None).cast(pa.string())
