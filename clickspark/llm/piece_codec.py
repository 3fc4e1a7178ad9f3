"""Encoding and decoding with SentencePiece BPE models that have byte fallback."""

from __future__ import annotations

from array import array
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickspark.llm.batches import (
    GenerationalCache,
    WorkerSingleton,
    to_binary_array,
    flatten_binary,
)
from clickspark.llm.documents import DEFAULT_FIELDS, DocumentFields, with_struct_fields
from clickspark.llm.pretokens import read_tokenizer_file

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class EncodingMismatchError(RuntimeError):
    """Raised when the token ids differ from the sentencepiece library's, indicating an unsupported model type."""


def encode_texts(
    docs: DataFrame,
    model_path: str,
    decode: bool = False,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Add each text's `token_ids`, without BOS or EOS ids, and the round-tripped `decoded` text if `decode` is set.

    No shuffle is required. Each Arrow batch is encoded by `PieceEncoder` and then validated against the
    sentencepiece library; any mismatch fails the job with `EncodingMismatchError`.

    Null and empty texts produce no token ids and decode to an empty string. Invalid UTF-8 is treated as U+FFFD. Rows
    are encoded independently, so document ids and duplicates have no effect. See `documents` for other columns.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, PieceEncoder, read_tokenizer_file(model_path)
    )

    @F.arrow_udf(
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    def encode_pieces(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        results = {"token_ids": encoder.get().encode(strings)}
        validated_ids = encoder.get().check(strings, results["token_ids"])
        if decode:
            results["decoded"] = encoder.get().decode(validated_ids)
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    return with_struct_fields(docs, encode_pieces(F.make_valid_utf8(fields.content())))


def decode_ids(
    df: DataFrame, model_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode `ids_column` into a `decoded` column. Null ids are skipped, and a null array gives an empty string."""
    encoder = WorkerSingleton(
        df.sparkSession, PieceEncoder, read_tokenizer_file(model_path)
    )

    @F.arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        return encoder.get().decode([row or [] for row in ids.to_pylist()])

    return with_struct_fields(
        df, F.struct(decode_pieces(F.array_compact(ids_column)).alias("decoded"))
    )


class PieceEncoder:
    """BPE encoder that merges adjacent symbols using a priority queue: highest score first, leftmost on ties.

    A merge cannot span two bytes that are never adjacent in any vocabulary piece. Texts are split at these
    boundaries, which gives short segments in any script, and each worker encodes a distinct segment only once.
    """

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece_id in range(processor.get_piece_size()):
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            ):
                piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
                self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
                utf8 = piece.encode()
                for pair in zip(utf8, utf8[1:]):
                    self._joined[pair] = True
        self._cache = GenerationalCache(
            lambda segments: [
                array("i", self.merge(segment.decode())).tobytes()
                for segment in segments
            ]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        normalized = pa.array(
            [self._library.normalize(text).replace(_SPACE_MARK, " ") for text in texts],
            pa.string(),
        )
        data, offsets = flatten_binary(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        id_bytes, id_offsets = flatten_binary(
            self._cache.apply(to_binary_array(data, bounds), pa.binary())
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(bounds, offsets)] // 4, id_bytes.view(np.int32)
        )

    def merge(self, text: str) -> list[int]:
        """Apply BPE merges to normalized text and return its token ids.

        Symbols are indexed by start offset; `ends` holds each symbol's end offset, or 0 once it is merged away.
        """
        get_cost, size = self._costs.get, len(text)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(text[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
                heappush(heap, (cost, prev_starts[start], end))
            if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
                heappush(heap, (cost, start, ends[end]))

        ids = []
        for symbol in [text[start:end] for start, end in enumerate(ends) if end]:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def check(self, texts: list[str], ids: pa.ListArray) -> list[list[int]]:
        """Validate that the sentencepiece library produces the same ids for every text, and return them as lists."""
        expected = self._library.encode(texts, num_threads=1)
        lengths_match = pc.list_value_length(ids).to_pylist() == list(
            map(len, expected)
        )
        if not lengths_match or not np.array_equal(
            ids.values, np.fromiter(chain.from_iterable(expected), np.int32)
        ):
            raise EncodingMismatchError(
                "the model must be of type BPE, without user-defined or unused pieces"
            )
        return expected

    def decode(self, ids: list[list[int]]) -> pa.Array:
        return pa.array([self._library.decode(row) for row in ids], pa.string())
