"""Tokenization and character utilities for Spark columns and flat numpy arrays inside tasks."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Token patterns, with Java regex semantics. Only ASCII characters act as delimiters.
SPACED_WORD = r"\S+"
ALPHANUMERIC_WORD = "[a-zA-Z0-9\x80-\U0010ffff]+"
LETTER_WORD = "[a-zA-Z\x80-\U0010ffff]+"

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "other",
)

# Approximate chunk size, which bounds task memory. A text is never split across chunks.
CHUNK_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, pattern: str = SPACED_WORD) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of sanitized text as an Arrow UDF returning ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk_slice])
                for chunk_slice in _chunk_slices(texts, CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func``, which returns a dict of arrays, over row chunks sized by ``text`` bytes."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in _chunk_slices(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch[chunk_slice]))

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_in_chunks, schema
    )


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    _, bounds = utf8_bytes(texts)
    split_indices = (np.flatnonzero(np.diff(bounds[:-1] // chunk_bytes)) + 1).tolist()
    return [
        slice(start, stop)
        for start, stop in zip([0, *split_indices], [*split_indices, len(texts)])
    ]


class TokenizedTexts:
    """The flattened, dictionary-encoded tokens of a chunk of texts.

    ``vocabulary`` holds the distinct tokens, and ``codes`` holds each token's vocabulary index.
    Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``, and ``text_of`` maps each token back to its
    text. ``starts`` holds each token's byte offset within the chunk.
    """

    def __init__(self, texts: pa.Array, pattern: str = SPACED_WORD, lower: bool = True):
        data, text_starts = utf8_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        token_byte_table = bytes(
            bool(re.match(pattern, chr(byte), re.ASCII)) for byte in range(256)
        )
        in_token = np.frombuffer(raw.translate(token_byte_table), bool)
        prev_in_token = np.insert(in_token, 0, False)
        prev_in_token[text_starts] = False
        is_token_start = in_token & ~prev_in_token[:-1]
        token_bytes = np.frombuffer(raw, np.uint8)[in_token]
        offsets = np.append(np.flatnonzero(is_token_start[in_token]), len(token_bytes))
        encoded = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(token_bytes)
        ).dictionary_encode()

        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.starts = np.flatnonzero(is_token_start)
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = segment_ids_from_bounds(self.bounds)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their boundary offsets."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def character_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and their boundary offsets."""
    data, bounds = utf8_bytes(strings)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    return points, character_offsets(data, bounds)


def character_classes(points: np.ndarray) -> np.ndarray:
    """Map each code point to the index of its class in ``CHARACTER_CLASSES``."""
    counts = np.bincount(points)
    class_lookup = np.zeros(len(counts), np.uint8)
    for point in np.flatnonzero(counts):
        class_lookup[point] = CHARACTER_CLASSES.index(_character_class(chr(point)))
    return class_lookup[points]


def _character_class(character: str) -> str:
    if character.isspace():
        return "space"
    if character in ".,":
        return "stop"
    category = unicodedata.category(character)
    by_major_category = {
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
        "P": "punctuation",
    }
    return {"Ll": "lower", "Lu": "upper"}.get(category) or by_major_category.get(
        category[0], "other"
    )


def segment_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the boundary offsets of contiguous segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix with the count of each (row, bin) pair."""
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def extend_hash(prefix_hashes: np.ndarray, item: np.ndarray | int) -> np.ndarray:
    """Mix one more item into each sequence hash, using the SplitMix64 constants."""
    mixed = prefix_hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.asarray(item).astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
