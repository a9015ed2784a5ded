"""Convert batches of texts to flat NumPy arrays of words or characters."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import sizes_to_offsets, mix64, concat_ranges, run_offsets

SPACE = ord(" ")

# With Spark's default limit, a batch of texts can use several times 64 MB outside the JVM heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

# Text chunk size at which the working arrays still fit in the CPU cache.
CACHE_BYTES = 1 << 18

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
_ROW_BYTES = 16
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_cols` to avoid column name collisions.

    Also sets the session's Arrow batch size limit if none is configured.
    """
    conf = documents.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `column`, plus one whole value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        chunk_offsets = run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            yield batch.slice(start, end - start)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(lanes[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    num_tail_lanes = (sizes[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(num_tail_lanes), num_tail_lanes)
    masks = _BYTE_MASKS[
        np.minimum(np.repeat(sizes[long_spans], num_tail_lanes) - offsets, 8)
    ]
    tail_hashes = mix64(
        (lanes[np.repeat(starts[long_spans], num_tail_lanes) + offsets] & masks)
        ^ mix64(offsets)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_lanes)[:-1]
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, lowercasing A-Z and splitting on ASCII whitespace."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded_texts, b""]).lower(), np.uint8)
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    text_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return hash_spans(data, starts, ends), text_offsets


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened code points and per-text offsets, appending a newline to each text."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points.astype(np.intp), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def map_code_points(
    code_points: np.ndarray, translate: Callable[[str], int], dtype
) -> np.ndarray:
    """Map code points through `translate`, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct = np.flatnonzero(counts)
    lookup[distinct] = [translate(chr(code_point)) for code_point in distinct]
    return lookup.take(code_points)


class NormalizedTexts(NamedTuple):
    """Normalized texts. `places` holds each symbol's index in the original code point array."""

    symbols: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    text_starts: np.ndarray


def normalize_texts(
    texts: list[str], is_word_char: Callable[[str], bool]
) -> NormalizedTexts:
    """Extract lowercased runs of characters matching `is_word_char`, each followed by one space."""

    def normalize_char(char: str) -> int:
        # Uppercase first so letters with two lowercase forms, such as sigma, map to a single one.
        upper = char.upper()
        lower = (upper if len(upper) == 1 else char).lower()[0]
        return ord(lower) if is_word_char(char) else SPACE

    code_points, starts = to_code_points(texts)
    symbols = map_code_points(code_points, normalize_char, np.uint32)
    keep_mask = symbols != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    positions = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        symbols.take(positions), np.searchsorted(positions, starts), positions, starts
    )
