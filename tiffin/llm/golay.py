"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
4,096 codewords. Decoding a word and its 23 one-bit neighbours gives one or six codeword indices.
Two words within distance 2 have a common neighbour and therefore share an index.

Each fingerprint is split into two 23-bit segments and an 18-bit tail. The :func:`error_tables`
cover every distribution of the bit errors between two similar fingerprints across these parts.
"""

from functools import cache
from itertools import combinations

import numpy as np

SEGMENT_BITS = 23
TAIL_BITS = 18
IGNORED = 64

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = 11
_INDEX_BITS = 12
_INDICES_PER_WORD = 6


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, starting with that of its nearest codeword.

    If a word has only one index, it is repeated six times.
    """
    error_patterns, offsets = _decoding_tables()
    syndromes = _syndromes(words)
    decoded_indices = (words ^ error_patterns[syndromes]) >> _CHECK_BITS
    return decoded_indices[:, None] ^ offsets[syndromes]


@cache
def error_tables(max_distance: int) -> list[tuple[int, ...]]:
    """Return the number of bit errors each hash table tolerates in the two segments and the tail.

    An error-free segment is selective enough on its own, as is an error-free tail combined with
    the segment that has fewer errors. Other error distributions need all three parts.
    """
    tables = set()
    for first_errors in range(max_distance + 1):
        for second_errors in range(max_distance + 1 - first_errors):
            segment_errors, tail_errors = [
                first_errors,
                second_errors,
            ], max_distance - first_errors - second_errors
            if 0 in (first_errors, second_errors, tail_errors):
                segment_errors[first_errors <= second_errors] = IGNORED
            tail_errors = IGNORED if 0 in segment_errors else tail_errors
            tables.add(
                (
                    *(errors if errors <= 2 else IGNORED for errors in segment_errors),
                    tail_errors,
                )
            )

    def is_redundant(table: tuple[int, ...]) -> bool:
        return any(
            all(a <= b for a, b in zip(table, other)) for other in tables - {table}
        )

    return sorted(table for table in tables if not is_redundant(table))


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of hash keys and their source fingerprints.

    Fingerprints within Hamming distance ``max_distance`` share at least one key. At distance 4,
    each fingerprint has about 108 keys, and the collision probability for two unrelated
    fingerprints is less than one in a million.
    """
    first_segment = _extract_bits(fingerprints, 0, SEGMENT_BITS)
    second_segment = _extract_bits(fingerprints, SEGMENT_BITS, SEGMENT_BITS)
    tail = _extract_bits(fingerprints, 2 * SEGMENT_BITS, TAIL_BITS)
    tables = error_tables(max_distance)
    all_keys, all_rows = [], []
    for table_index, (first_errors, second_errors, tail_errors) in enumerate(tables):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for values, mask, width in (
            _segment_keys(first_segment, first_errors),
            _segment_keys(second_segment, second_errors),
            _tail_keys(tail, tail_errors),
        ):
            key_indices, value_indices = np.nonzero(mask[rows])
            rows = rows[key_indices]
            keys = keys[key_indices] << width | values[rows, value_indices]
        all_keys.append(keys * len(tables) + table_index)
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]


# One component of a key: (candidate values per fingerprint, selection mask, bit width).
_KeyPart = tuple[np.ndarray, np.ndarray, int]


def _segment_keys(words: np.ndarray, max_errors: int) -> _KeyPart:
    if max_errors == IGNORED:
        return _unmasked_key_part([np.zeros_like(words)], 0)
    if max_errors == 0:
        return _unmasked_key_part([words], SEGMENT_BITS)
    indices = nearby_indices(words)
    decoded_indices = indices[:, :1]
    # Words one bit apart each include the other's decoded index, so the lower of the two suffices.
    mask = indices < decoded_indices if max_errors == 1 else indices != decoded_indices
    mask[:, 0] = True
    return indices, mask, _INDEX_BITS


def _tail_keys(tails: np.ndarray, max_errors: int) -> _KeyPart:
    """Split each tail into ``max_errors`` + 1 blocks, so at least one block is error-free."""
    if max_errors == IGNORED:
        return _unmasked_key_part([np.zeros_like(tails)], 0)
    width = -(-TAIL_BITS // (max_errors + 1))
    blocks = [
        block << width | _extract_bits(tails, block * width, width)
        for block in range(max_errors + 1)
    ]
    return _unmasked_key_part(blocks, width + max_errors.bit_length())


def _unmasked_key_part(columns: list[np.ndarray], width: int) -> _KeyPart:
    values = np.stack(columns, axis=1)
    return values, np.ones(values.shape, bool), width


def _extract_bits(values: np.ndarray, start: int, width: int) -> np.ndarray:
    return values >> start & (1 << width) - 1


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, SEGMENT_BITS)):
        words = words ^ _extract_bits(words, bit, 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build syndrome lookup tables of error patterns and XOR offsets to nearby codeword indices."""
    single_bits = [1 << bit for bit in range(SEGMENT_BITS)]
    patterns = np.array(
        [sum(bits) for n in range(4) for bits in combinations(single_bits, n)]
    )
    error_patterns = patterns[np.argsort(_syndromes(patterns))]
    neighbours = error_patterns[:, None] ^ np.array([0, *single_bits])
    indices = (neighbours ^ error_patterns[_syndromes(neighbours)]) >> _CHECK_BITS
    return error_patterns, np.array(
        [np.resize(np.unique(row), _INDICES_PER_WORD) for row in indices]
    )
