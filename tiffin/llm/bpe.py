"""Linear-time byte-level byte-pair encoding (BPE), equivalent to merging by rank.

BPE yields the unique token sequence in which every adjacent pair is compatible: encoding the
pair's bytes alone gives back the same two tokens. Merges therefore do not need to be replayed.
The encoder takes the longest match at each offset and backtracks to shorter tokens when a pair is
incompatible. No offset is entered twice, so the work per byte is bounded by the maximum token
length.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise, starmap
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from tiffin.llm.documents import prepare_workers, text_or_empty

# Pre-tokenization pattern for the public 50k vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16, the version tiktoken splits with.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = "".join(
    re.sub(r"\w+", lambda match: chr(int(match[0], 16)), _NEWER_CODE_POINTS).split()
)

# Matches one of those code points, or the surrogate escape for an invalid UTF-8 byte.
_IS_UNUSUAL = re.compile(rf"[{_NEWER[0]}-{_NEWER[-1]}](?<=[{_NEWER}\udc80-\udcff])")

_PIECES_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.list_(pa.int32())})
_PIECES_PER_ARRAY = 1 << 16
_REMEMBERED_PIECE_BYTES = 48 << 20
_MAX_CACHED_BATCHES = 1000
_MAX_CACHED_PAIRS = 1 << 18
_TEXT_BYTES_PER_BATCH = 2 << 20
_NO_RANK = 1 << 31


@dataclass(frozen=True)
class Vocabulary:
    """A rank file (a base64 token and id per line) and a split pattern without capture groups."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file. Its content is sent to executors, so they need no local copy."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge priority."""
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


class Codec:
    """BPE encoder and decoder for a vocabulary. Bytes are stored internally as Latin-1 strings."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._longest_token = max(map(len, self._ids))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Maps every token prefix to the longest token that the prefix starts with.
        self._token_within = {"": ""}
        for token in self._ids:
            self._automaton.add_word(token)
            for prefix in accumulate(token):
                is_token = prefix in self._ids
                self._token_within[prefix] = (
                    prefix if is_token else self._token_within[prefix[:-1]]
                )

        self._pattern = regex.compile(vocabulary.pattern)
        narrowed = re.sub(
            r"\\p\{[LN]\w?\}", rf"[\g<0>--[{_NEWER}]]", vocabulary.pattern
        )
        self._narrowed_pattern = regex.compile(narrowed, regex.V1)
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._survive_merging)
        self._known = _PIECES_SCHEMA.empty_table()

    def encode(self, texts: Iterable[bytes]) -> pa.ListArray:
        """Encode each text as token ids. Invalid UTF-8 bytes are encoded unchanged."""
        splits = [self._split(text) for text in texts]
        pieces = (
            pa.chunked_array(chain(*splits), pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids_per_piece = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = np.cumsum([0, *(sum(map(len, chunks)) for chunks in splits)])
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(offsets), ids_per_piece.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to bytes, or to null if it is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")

    def _split(self, text: bytes) -> list[pa.Array]:
        """Pre-tokenize a text. Long texts are batched to limit the Python strings in memory."""
        decoded = text.decode(errors="surrogateescape")
        if len(text) <= _TEXT_BYTES_PER_BATCH and not _IS_UNUSUAL.search(decoded):
            return [
                pa.array(self._pattern.findall(decoded, concurrent=False), pa.binary())
            ]
        matches = self._narrowed_pattern.finditer(decoded, concurrent=False)
        pieces = (match[0].encode(errors="surrogateescape") for match in matches)
        return [
            pa.array(chunk, pa.binary()) for chunk in batched(pieces, _PIECES_PER_ARRAY)
        ]

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        misses = pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        encoded = [
            self._backtrack(piece.decode("latin-1")) for piece in misses.to_pylist()
        ]
        new_entries = pa.table([misses, encoded], schema=_PIECES_SCHEMA)
        lookup = pa.concat_tables([hits, new_entries])
        num_batches = self._known["piece"].num_chunks
        is_full = (
            self._known.nbytes > _REMEMBERED_PIECE_BYTES
            or num_batches > _MAX_CACHED_BATCHES
        )
        self._known = (
            lookup if is_full else pa.concat_tables([self._known, new_entries])
        )
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _backtrack(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        prefix_len = self._automaton.longest_prefix
        longest_match = self._token_within
        stack = [""]
        dead_ends = set()
        start = 0
        token = longest_match[piece[: prefix_len(piece)]]
        while True:
            end = start + len(token)
            if not token:
                dead_ends.add(start)
                start -= len(stack[-1])
                token = longest_match[stack.pop()[:-1]]
            elif end in dead_ends or not self._compatible(stack[-1], token):
                token = longest_match[token[:-1]]
            elif lookahead := piece[end : end + self._longest_token]:
                stack.append(token)
                start = end
                token = longest_match[lookahead[: prefix_len(lookahead)]]
            else:
                return [*map(self._ids.get, stack[1:]), self._ids[token]]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on two tokens' bytes yields the same tokens. ``left`` may be empty."""
        parts = list(left + right)
        while ranks := [self._ids.get(a + b, _NO_RANK) for a, b in pairwise(parts)]:
            if (min_rank := min(ranks)) == _NO_RANK:
                break
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
        return parts == ([left, right] if left else [right])


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, also_decode: bool = False
) -> DataFrame:
    """Replace each row's ``text`` with its ``token_ids``, without a shuffle.

    Null and empty texts produce no tokens, and special tokens are treated as ordinary text. With
    ``also_decode``, the same pass adds the ``decoded`` column of :func:`decode_documents`.
    """
    prepare_workers(documents.sparkSession)
    new_fields = {"token_ids": ArrayType(IntegerType())}
    if also_decode:
        new_fields["decoded"] = BinaryType()
    # Alias passthrough columns by position, as not every name can be passed to a Python worker.
    passthrough_cols = documents.drop("text", *new_fields).columns
    df = documents.select("*", text_or_empty().cast("binary")).drop("text", *new_fields)
    df = df.toDF(*(f"other_{i}" for i in range(len(passthrough_cols))), "text")
    schema = StructType([*df.schema[:-1], *starmap(StructField, new_fields.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            codec = _get_codec(vocabulary)
            id_lists = codec.encode(batch["text"].to_pylist())
            encoded = batch.append_column("token_ids", id_lists).drop_columns("text")
            if also_decode:
                encoded = encoded.append_column("decoded", codec.decode(id_lists))
            yield encoded

    return df.mapInArrow(encode, schema).toDF(*passthrough_cols, *new_fields)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for null or unknown ids."""
    prepare_workers(encoded_df.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(vocabulary).decode(id_lists)

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode, BinaryType())("token_ids")
    )


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the worker's cached codec, so its automaton and caches are reused across tasks."""
    return Codec(vocabulary)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // _TEXT_BYTES_PER_BATCH
        starts = np.unique(chunk_ids, return_index=True)[1]
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
