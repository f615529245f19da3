"""Byte-level BPE tokenizer with linear-time encoding.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning that applying the merges to the pair's bytes reproduces the pair. The encoder therefore
never runs merges over the full text. It takes the longest token at each position, found in a single
Aho-Corasick scan, and backtracks to shorter tokens until one is compatible with its predecessor.
Each prefix has exactly one such encoding, so no position is tried twice.
Bytes are mapped to Latin-1 characters because the automaton operates on strings.
"""

import base64
import re
import struct
import weakref
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from eventlake.llm import batches
from eventlake.llm.batches import Columns

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16, recognised by the regex package but not tiktoken.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NONCHARACTER = "\uffff"

PIECE_CACHE_SIZE = 600_000
PAIR_CACHE_SIZE = 600_000
MAX_CACHED_PIECE_LENGTH = 64
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` indexed by rank (the token id), and the pre-tokenization ``pattern``.

    Unused ranks hold an empty token. All 256 single bytes must be tokens.
    """

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. Executors do not need the file."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(
                tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
            ),
            pattern,
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, adding the ``token_ids`` and ``n_tokens`` columns.

    Ids are stored as an array or, if ``packed``, as one binary value of little-endian uint32s.
    ``decode_again`` also adds the ``decoded`` column in the same pass (see ``decode``). Rows are
    encoded independently, with no special-token handling. Null and empty texts produce no tokens.
    The pattern's letter and number classes follow Unicode 16, matching tiktoken. Empty input
    returns an empty DataFrame.
    """
    codec_broadcast = documents.sparkSession.sparkContext.broadcast(
        _LazyCodec(vocabulary)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        codec = codec_broadcast.value.codec
        packed_ids = [
            codec.encode(text.decode(errors="replace"))
            for text in batches.to_utf8_bytes(texts)
        ]
        lengths = np.array([len(ids) for ids in packed_ids]) // ID_TYPE.itemsize
        id_lists = batches.to_list_array(
            np.frombuffer(b"".join(packed_ids), "<i4"), lengths
        )
        columns = [packed_ids if packed else id_lists, lengths]
        return [*columns, codec.decode(id_lists)] if decode_again else columns

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    added_schema += ", decoded binary" if decode_again else ""
    return batches.with_computed_columns(
        documents, ["text"], added_schema, encode_batch
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or array ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token slice may end mid-character. Null ids decode to empty
    bytes, and an id outside the vocabulary raises an error.
    """
    codec_broadcast = df.sparkSession.sparkContext.broadcast(_LazyCodec(vocabulary))

    def decode_batch(ids: pa.Array) -> Columns:
        if pa.types.is_binary(ids.type):
            packed_ids = batches.to_utf8_bytes(ids)
            lengths = [len(packed) // ID_TYPE.itemsize for packed in packed_ids]
            ids = batches.to_list_array(
                np.frombuffer(b"".join(packed_ids), ID_TYPE), lengths
            )
        return [codec_broadcast.value.codec.decode(ids)]

    return batches.with_computed_columns(
        df, ["token_ids"], "decoded binary", decode_batch
    )


class Codec:
    """BPE encoder and decoder holding a Python worker's lookup tables for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = regex.compile(vocabulary.pattern)
        self._recent = _compile_code_point_pattern(RECENT_CODE_POINTS)
        self._bytes = pa.array(vocabulary.tokens, pa.binary())
        self._tokens = [token.decode("latin-1") for token in vocabulary.tokens]
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_prefix(token) for token in self._tokens]
        self._scanner = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._scanner.add_word(token, (len(token) - 1, rank))
        self._scanner.make_automaton()
        # Avoid a reference cycle so that the caches are freed as soon as the codec is released.
        codec_proxy = weakref.proxy(self)
        self._fits = _BoundedCache(
            partial(Codec._stay_apart, codec_proxy), PAIR_CACHE_SIZE
        )
        self._pieces = _BoundedCache(
            partial(Codec._encode_piece, codec_proxy), PIECE_CACHE_SIZE
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        tokens = batches.to_list_array(
            self._bytes.take(ids.flatten()).fill_null(b""), lengths
        )
        return pc.binary_join(tokens, b"")

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._recent.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(self._recent.sub(NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        # A piece in the vocabulary is emitted as one token, even if no merge sequence produces it.
        ids = [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        is_compatible = self._fits
        longest_match = [None] * (len(piece) + 1)
        for end_index, (offset, token) in self._scanner.iter(piece):
            longest_match[end_index - offset] = token
        token_stack: list[int | None] = [None]
        position, token = 0, longest_match[0]
        while token is not None:
            if is_compatible[token_stack[-1], token]:
                token_stack.append(token)
                position += lengths[token]
                token = longest_match[position]
                continue
            while longest_prefix[token] is None:
                token = token_stack.pop()
                position -= lengths[token]
            token = longest_prefix[token]
        return token_stack[1:]

    def _stay_apart(self, pair: tuple[int | None, int]) -> bool:
        """Check that BPE merges reproduce a token pair, or a single first token, from its bytes."""
        tokens = [self._tokens[token] for token in pair if token is not None]
        parts = list("".join(tokens))
        sentinel_rank = len(self._tokens)
        get_rank = self._ranks.get
        ranks = [
            get_rank(left + right, sentinel_rank)
            for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < sentinel_rank:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    parts[index - 1] + parts[index], sentinel_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], sentinel_rank)
        return parts == tokens

    def _longest_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )


def _compile_code_point_pattern(code_points: str) -> re.Pattern:
    """Compile a one-character regex from ascending hex ranges. Lower code points fail fast."""
    ranges = "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in code_points.split()
    )
    return re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")


class _BoundedCache(dict):
    """Memoization cache for ``compute`` that skips very long keys and is cleared when full."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= self._capacity:
            self.clear()
        if len(key) <= MAX_CACHED_PIECE_LENGTH:
            self[key] = value
        return value


@dataclass
class _LazyCodec:
    """Lazily built codec tied to its broadcast: reused across a worker's tasks within one job."""

    vocabulary: Vocabulary

    @cached_property
    def codec(self) -> Codec:
        return Codec(self.vocabulary)
