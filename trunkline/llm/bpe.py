"""Byte-level BPE tokenisation using a SentencePiece model built directly from a ranks file.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the pair with
the lowest rank. Mapping each byte to one character and scoring each piece by its negative rank makes
the two equivalent, provided that normalisation is disabled. No training is involved.
"""

import base64
import codecs
import os
import struct
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trunkline.functions.batches import map_slices
from trunkline.llm.corpus import text_or_empty, expand_struct

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100 through U+01FF, a range in which SentencePiece treats no character specially.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
# Outside the mapped range, so it never represents a byte.
_SEPARATOR = "|"
# SentencePiece enum values for piece types and the model type.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2
_CACHED_PRE_TOKENS, _LONGEST_CACHED = 300_000, 64
_LEARNED_AT_ONCE = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a local file with a base64 token and its rank per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised SentencePiece BPE model in which each token's id is its rank."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, text.encode())
            + _encode_proto_field(2, score)
            + _encode_proto_field(3, piece_type),
        )

    token_by_rank = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            encode_piece(_token_to_piece(token_by_rank[rank]), -float(rank), _NORMAL)
            if rank in token_by_rank
            else encode_piece(f"<{rank}>", 0.0, _CONTROL)
        )
        for rank in range(max(token_by_rank) + 1)
    ]
    trainer_spec = _encode_proto_field(3, _BPE_MODEL_TYPE)
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normaliser_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, _UNKNOWN),
            _encode_proto_field(2, trainer_spec),
            _encode_proto_field(3, normaliser_spec),
        ]
    )


class _Encoder:
    """Encodes pre-tokens as token ids. Words recur, so recent short pre-tokens are cached as packed integers."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._forget()

    def _forget(self) -> None:
        # Always cache the empty pre-token: the separators on either side of it would be encoded as one.
        self._packed = {"": b""}

    def _learn(self, pre_tokens: list[str]) -> None:
        """Encode and cache a batch of pre-tokens. Joining on a separator that never merges is faster than a list."""
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        batch_ids = array(
            "i", self._processor.encode(_SEPARATOR.join(pieces) + _SEPARATOR)
        )
        start = 0
        for pre_token, piece in zip(pre_tokens, pieces):
            separator_index = batch_ids.index(self._unknown, start)
            # A pre-token that is in the vocabulary is a single token, even if no merge sequence produces it.
            piece_id = self._processor.piece_to_id(piece)
            self._packed[pre_token] = (
                batch_ids[start:separator_index]
                if piece_id == self._unknown
                else array("i", [piece_id])
            ).tobytes()
            start = separator_index + 1

    def ids(self, pre_tokens: list[str]) -> np.ndarray:
        uncached = list(set(pre_tokens).difference(self._packed))
        for start in range(0, len(uncached), _LEARNED_AT_ONCE):
            self._learn(uncached[start : start + _LEARNED_AT_ONCE])
        ids = np.frombuffer(
            b"".join(map(self._packed.__getitem__, pre_tokens)), np.int32
        )
        for pre_token in uncached:
            if len(pre_token) > _LONGEST_CACHED:
                del self._packed[pre_token]
        if len(self._packed) >= _CACHED_PRE_TOKENS:
            self._forget()
        return ids


class Tokenizer:
    """A BPE vocabulary and its split pattern. Pickled as the serialised model, which each task loads once."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = model
        self._pattern = regex.compile(pattern)
        self._encoder = self._tokens = None

    @classmethod
    def from_file(
        cls, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        return cls(build_sentencepiece_model(read_ranks(ranks_path)), pattern)

    def __reduce__(self):
        return type(self), (self.model, self._pattern.pattern)

    def tokens(self) -> pa.BinaryArray:
        """Return the bytes for each token id by mapping the model's pieces back to bytes. Unused ids are null."""
        if self._tokens is None:
            processor = SentencePieceProcessor(model_proto=self.model)
            pieces = processor.id_to_piece(list(range(processor.unk_id())))
            self._tokens = pa.array(
                [
                    (
                        None
                        if piece[0] == "<"
                        else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                    )
                    for piece in pieces
                ]
            )
        return self._tokens

    def encode(self, text: str) -> np.ndarray:
        """Return a text's token ids, encoding each split pattern match separately. There are no special tokens."""
        if self._encoder is None:
            self._encoder = _Encoder(self.model)
        # By default, regex would release and reacquire the GIL around every match.
        return self._encoder.ids(self._pattern.findall(text, concurrent=False))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. The result is null if the list is null or contains an unknown id."""
        tokens, ids = self.tokens(), id_lists.flatten()
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(in_range_ids), mask=id_lists.is_null()
            ),
            b"",
        )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column for each document's full text, without a shuffle.

    Null or empty text yields an empty array. Duplicate rows and other columns are preserved. ``round_trip``
    also adds the ``decoded`` column of ``decode_tokens``, without needing a second Python worker per task.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = [tokenizer.encode(text) for text in texts.to_pylist()]
        id_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids)
        )
        decoded = {"decoded": tokenizer.decode(id_lists)} if round_trip else {}
        return pa.record_batch({"token_ids": id_lists, **decoded}).to_struct_array()

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return expand_struct(docs, map_slices(encode_batch, schema, text_or_empty()))


def decode_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the bytes of ``token_ids``, which are valid UTF-8 if the ids encode a full text.

    An empty array yields empty bytes. A null array, or one containing a null or unknown id, yields null.
    """
    return docs.withColumn(
        "decoded", map_slices(tokenizer.decode, "binary", F.col("token_ids"))
    )
