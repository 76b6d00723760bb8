"""Content and metadata feature extraction for the two views of the document quality model."""

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
    xxhash64,
)

from tiffin.llm.documents import iter_text_chunks, apply_text_udf, text_or_empty

CATEGORICAL_COLUMNS = ("source", "lang")
NUMERIC_COLUMNS = ("n_chars",)
METADATA_BUCKETS = 256

_BYTE_CLASSES = [
    np.frombuffer(class_bytes, np.uint8)
    for class_bytes in (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b" \t",
        b".,;:'\"",
        b"!?",
        b"#$%&*+=@^~",
        b"()-/<>[\\]_`{|}",
        bytes(range(128, 256)),
    )
]
_NUM_WORD_STATISTICS = 6
_WORD_BUCKETS = 32
_SHORT_WORD_BYTES = 3

NUM_CONTENT_FEATURES = len(_BYTE_CLASSES) + _NUM_WORD_STATISTICS + _WORD_BUCKETS


def extract_features(
    documents: DataFrame,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    amounts: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Return ``doc_id`` and the ``content`` and ``metadata`` features for each input row.

    ``content`` holds ``NUM_CONTENT_FEATURES`` character- and word-level features.
    ``metadata`` holds hash bucket indices for the categorical columns in ``categories``, the
    numeric columns in ``amounts``, the line count and the mean line length. Null is treated as a
    regular value.
    """
    line_count = regexp_count(text_or_empty(), lit("\n")) + 1
    numeric_features = [
        *map(col, amounts),
        line_count,
        octet_length(text_or_empty()) / line_count,
    ]
    metadata_features = [*map(col, categories), *map(_log2_bucket, numeric_features)]
    buckets = (
        pmod(xxhash64(lit(index), feature), lit(METADATA_BUCKETS)).cast("int")
        for index, feature in enumerate(metadata_features)
    )
    content = apply_text_udf(
        documents.sparkSession, content_features, pa.list_(pa.float32())
    )
    return documents.select(
        "doc_id", content.alias("content"), array(*buckets).alias("metadata")
    )


def content_features(text: bytes) -> np.ndarray:
    """Compute byte class frequencies, length and repetition stats, and hashed word frequencies."""
    byte_counts, word_counts, compressed_size = np.zeros(256), Counter(), 0
    for chunk in iter_text_chunks(text):
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        word_counts.update(chunk.lower().split())
        compressed_size += len(zlib.compress(chunk, level=1))
    if not word_counts:
        return np.zeros(NUM_CONTENT_FEATURES, np.float32)

    num_words = word_counts.total()
    word_freqs = np.fromiter(word_counts.values(), float) / num_words
    word_lengths = np.fromiter(map(len, word_counts), float)
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % _WORD_BUCKETS
    statistics = [
        math.log(num_words),
        math.log(word_freqs @ word_lengths),
        word_freqs @ (word_lengths <= _SHORT_WORD_BYTES),
        word_freqs.max(),
        len(word_counts) / num_words,
        min(compressed_size / len(text), 1),
    ]
    class_freqs = [
        byte_counts[class_bytes].sum() / len(text) for class_bytes in _BYTE_CLASSES
    ]
    hashed_freqs = np.bincount(buckets, word_freqs, _WORD_BUCKETS)
    return np.concatenate(
        [np.sqrt(class_freqs), statistics, np.sqrt(hashed_freqs)], dtype=np.float32
    )


def _log2_bucket(amount: Column) -> Column:
    return floor(log2(amount.try_cast("double") + 1))
