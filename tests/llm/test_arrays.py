"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    encode_varints,
    segment_sums,
    decode_varints,
)
from shoptrail.llm.texts import iter_chunks, normalize_texts, hash_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
segments = st.lists(
    st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=6), max_size=5
)
texts = st.lists(st.text("aAbé \t\n\x00\x1c .😀", max_size=40), max_size=6)


def split(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@hypothesis_settings
@given(segments, st.booleans())
def test_varint_encoding_round_trips(int_lists, delta_encoded):
    int_lists = (
        [sorted(segment) for segment in int_lists] if delta_encoded else int_lists
    )
    values = np.array([value for segment in int_lists for value in segment], np.int64)
    encoded = encode_varints(
        values, sizes_to_offsets([len(segment) for segment in int_lists]), delta_encoded
    )
    assert split(*decode_varints(encoded, delta_encoded)) == int_lists


def test_empty_segments_sum_to_zero():
    sums = segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 4, 0]


@hypothesis_settings
@given(texts)
def test_word_hashes_match_iff_words_are_equal(rows):
    hashes = split(*hash_words(pa.array(rows, pa.string())))
    words = [row.encode().lower().split() for row in rows]
    pairs = {
        pair
        for row_pair in zip(words, hashes, strict=True)
        for pair in zip(*row_pair, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(hash_words(pa.array(variants))[0])) == 41


@hypothesis_settings
@given(texts)
def test_normalization_preserves_letter_runs(rows):
    normalized = normalize_texts(rows, str.isalpha)
    expected = [
        "".join(f"{run} " for run in re.findall("[abé]+", row.lower())) for row in rows
    ]
    assert [
        "".join(map(chr, segment))
        for segment in split(normalized.symbols, normalized.bounds)
    ] == expected


def test_chunking_does_not_split_rows():
    rows = ["", "a" * 500, "b", "c" * 90, "d" * 90]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": rows})], 100)
    ]
    assert sum(chunks, []) == rows and len(chunks) > 2
