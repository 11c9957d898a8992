"""Tokenize Arrow batches of text without creating a Python object per token.

Each slice of texts is dictionary-encoded as one array of indices into its own vocabulary, so
anything derived from a token's string value is computed once per distinct token.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.runtime import ship_package

SLICE_BYTES = 2**20
_ROW_BYTES = 64

# Character kinds. ACCENT is a combining mark; SIGN is punctuation or a symbol.
KINDS = BLANK, LETTER, CAPITAL, ACCENT, DIGIT, SIGN, NEWLINE = range(7)
_ASCII_BLANKS = b" \t\n\v\f\r"
_WHITESPACE_KIND_TABLE = bytes(
    BLANK if byte in _ASCII_BLANKS else LETTER for byte in range(256)
)
_JOIN_LETTERS = bytes.maketrans(bytes([CAPITAL, ACCENT]), bytes([LETTER, LETTER]))
_DROP_SIGNS = bytes.maketrans(bytes([SIGN, NEWLINE]), bytes([BLANK, BLANK]))

# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each token's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of whole texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic so the optimiser cannot inline it into filters and run it twice.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_bytes`` each, to limit a task's memory usage."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans; an empty segment sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their byte offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def code_points(data: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


@cache
def _kind_table() -> np.ndarray:
    category_kinds = {
        "Lu": CAPITAL,
        "Lt": CAPITAL,
        "L": LETTER,
        "M": ACCENT,
        "N": DIGIT,
    }
    category_kinds |= {"P": SIGN, "S": SIGN}
    get_kind = cache(
        lambda category: category_kinds.get(
            category, category_kinds.get(category[0], BLANK)
        )
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_kind, categories), np.uint8)
    table[ord("\n")] = NEWLINE
    return table


def byte_kinds(data: bytes) -> np.ndarray:
    """Map each byte of UTF-8 text to the kind of the character it belongs to."""
    table = _kind_table()
    raw_bytes = np.frombuffer(data, np.uint8)
    kinds = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    non_ascii_indices = np.flatnonzero(raw_bytes >= 0x80)
    char_codes = code_points(raw_bytes[non_ascii_indices].tobytes())
    kinds[non_ascii_indices] = np.repeat(
        table[char_codes], 2 + (char_codes >= 0x800) + (char_codes >= 0x10000)
    )
    return kinds


def kind_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per kind."""
    data, _ = utf8_bytes(texts)
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    flat_indices = row_indices * len(KINDS) + _kind_table()[code_points(data)]
    return np.bincount(flat_indices, minlength=len(texts) * len(KINDS)).reshape(
        -1, len(KINDS)
    )


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Split texts into tokens on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    return _tokenize(data, offsets, data.translate(_WHITESPACE_KIND_TABLE))


def split_words(texts: pa.Array, with_signs: bool = False) -> Tokens:
    """Split texts into runs of letters and runs of digits.

    If ``with_signs`` is set, each punctuation mark, symbol and newline is also a token.
    """
    data, offsets = utf8_bytes(texts)
    kinds = byte_kinds(data).tobytes().translate(_JOIN_LETTERS)
    return _tokenize(
        data, offsets, kinds if with_signs else kinds.translate(_DROP_SIGNS)
    )


def _tokenize(data: bytes, offsets: np.ndarray, kind_bytes: bytes) -> Tokens:
    """Split at each kind change, ``SIGN``, ``NEWLINE`` and text start, and drop blank segments."""
    kinds = np.frombuffer(kind_bytes, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[:-1] |= (kinds >= SIGN) & (np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    token_indices = np.flatnonzero(kinds[boundaries[:-1]] != BLANK)
    encoded = segments.take(token_indices).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return Tokens(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[token_indices], offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(strings))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` 64-bit values."""
    window_count = max(len(hashes) - width + 1, 0)
    combined = np.full(window_count, width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIERS[0]
        combined += hashes[offset : offset + window_count]
    return mix_hashes(combined)


def valid_window_mask(row_indices: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sliding windows of ``width`` tokens that lie within a single text."""
    window_count = max(len(row_indices) - width + 1, 0)
    return row_indices[:window_count] == row_indices[width - 1 :]
