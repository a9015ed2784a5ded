"""Personal data (PII) detection using validated regex matches and a conditional random field (CRF).

The regexes find well-formed email addresses, IP addresses, card numbers and phone numbers. The CRF
is trained on a small labelled table to find what regexes cannot, such as names, addresses, secrets
and mistyped or obfuscated values. Its features are the shapes of each token and its neighbours, and
nearby cue words. Every line of every text is decoded, in a single scan and without a shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import run_offsets
from shoptrail.llm.crf import LinearChainCRF, fit_crf
from shoptrail.llm.texts import (
    iter_chunks,
    to_code_points,
    hash_spans,
    select_texts,
    map_code_points,
    sanitize_text,
)

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
DETECTED_SPANS_SCHEMA = (
    "array<struct<kind string, start long, end long, by_pattern boolean>>"
)

# Each pattern scans a run of characters only once, however long. Matches require group 1.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

# Character classes. Word characters use bit flags; each PUNCTUATION character has its own class.
BLANK = 0
SMALL = 1
CAPITAL = 2
DIGIT = 4
SYMBOL = 8
PUNCTUATION = "@.-+()/:_=\",[]'"
# Lower bound of each token length bin. Alphabetic words use only the bins starting at 1, 2 and 24.
TOKEN_LENGTH_BINS = (1, 2, 3, 4, 5, 6, 9, 13, 24)
NUM_SHAPES = 2 * (16 * len(TOKEN_LENGTH_BINS) + len(PUNCTUATION) + 1) + 1

# Words this long rarely recur, so only their prefix is hashed. The prefix identifies secret keys.
LONG_WORD, PREFIX = 20, 4

# Relative positions of the tokens whose shapes and words are used as features.
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-3, -2, -1, 0, 1, 2)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


class Tokens(NamedTuple):
    """Word and single-symbol tokens for a batch of texts.

    `starts` and `ends` are offsets into the concatenated texts. `lines` holds line boundaries as
    token offsets.
    """

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    lines: np.ndarray
    text_starts: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger. Label 2k + 1 begins a span of kind k, 2k + 2 continues it, and 0 is outside."""

    kinds: tuple[str, ...]
    cues: np.ndarray
    chain: LinearChainCRF

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text."""
        tokens = tokenize(texts)
        labels = self.chain.decode(_extract_features(tokens, self.cues), tokens.lines)
        first_tokens = np.flatnonzero(labels & 1)
        has_continuation = np.append((labels[1:] > 0) & (labels[1:] & 1 == 0), False)
        last_tokens = np.flatnonzero((labels > 0) & ~has_continuation[: len(labels)])
        rows = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        spans_by_text = [[] for _ in texts]
        for row, first, last in zip(rows, first_tokens, last_tokens):
            start, end = (tokens.starts[first], tokens.ends[last]) - tokens.text_starts[
                row
            ]
            spans_by_text[row].append(
                Span(self.kinds[labels[first] // 2], int(start), int(end), False)
            )
        return spans_by_text


def fit_tagger(
    labelled: DataFrame, max_chars: int = 1_000_000, outside_bias: float = 1.0
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (`kind`, and `start` and `end` in code points).

    Null texts are treated as empty, and null lists and incomplete spans are ignored. A tagger
    trained on empty input predicts no spans.

    Args:
        max_chars: Approximate limit on training characters. Larger tables are sampled by row.
        outside_bias: Bias added to every token's score for the outside label, since personal data
            is far rarer in a corpus than in the training examples.
    """
    examples = labelled.select(
        sanitize_text().alias("text"), F.col("spans").cast(SPANS_SCHEMA)
    ).distinct()
    examples = examples.where(F.length("text") <= max_chars)
    total_chars = examples.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    sample = examples.where(
        F.pmod(F.xxhash64("text", "spans"), F.lit(total_chars)) < max_chars
    ).collect()
    sample.sort(key=repr)
    annotations = [
        [span for span in row.spans or [] if span and None not in [*span]]
        for row in sample
    ]
    kinds = tuple(sorted({span.kind for spans in annotations for span in spans}))

    tokens = tokenize([row.text for row in sample])
    labels = np.zeros(len(tokens.starts), np.intp)
    for row, spans, offset in zip(sample, annotations, tokens.text_starts):
        for kind, *bounds in spans:
            start, end = np.clip(bounds, 0, len(row.text)) + offset
            first_token = np.searchsorted(tokens.ends, start, side="right")
            span_labels = labels[first_token : np.searchsorted(tokens.starts, end)]
            if not span_labels.any():
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
    # Exclude rare words so that the model also learns to handle out-of-vocabulary words.
    word_hashes, counts = np.unique(tokens.words, return_counts=True)
    vocabulary = word_hashes[counts >= 4]
    label_ids = np.arange(2 * len(kinds) + 1)
    allowed_transitions = (
        (label_ids == 0)
        | (label_ids % 2 == 1)
        | ((label_ids[:, None] + 1) // 2 == label_ids // 2)
    )
    crf = fit_crf(
        _extract_features(tokens, vocabulary),
        tokens.lines,
        labels,
        sum(_feature_cardinalities(vocabulary)),
        allowed_transitions,
    )
    crf.weights[:NUM_SHAPES, 0] += outside_bias
    return Tagger(kinds, vocabulary, crf)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and the detected `spans` for every row, including duplicates and null ids.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `by_pattern` flag
    for regex matches. Spans are sorted by start, then by pattern order. Regex spans may overlap
    each other; tagger spans that overlap a regex span are dropped. Null or empty texts have no
    spans.
    """
    fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
    arrow_type = pa.list_(pa.struct(list(fields)))

    def detect_spans(batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 << 20):
            texts = chunk["text"].to_pylist()
            spans = map(_merge_spans, map(pattern_spans, texts), tagger.spans(texts))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "spans": pa.array(spans, arrow_type)}
            )

    return select_texts(documents).mapInArrow(
        detect_spans, f"doc_id long, spans {DETECTED_SPANS_SCHEMA}"
    )


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span(), True)
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]


def tokenize(texts: list[str]) -> Tokens:
    code_points, text_starts = to_code_points(texts)
    classes, lowercased = (
        map_code_points(code_points, _classify_char, "<u2")
        .view(np.uint8)
        .reshape(-1, 2)
        .T.copy()
    )
    in_word = (classes != BLANK) & (classes < SYMBOL)
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero((classes != BLANK) & ~continues_word)
    ends = np.flatnonzero((classes != BLANK) & ~np.roll(continues_word, -1)) + 1

    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
    length_bin = (
        np.searchsorted(
            TOKEN_LENGTH_BINS, np.arange(TOKEN_LENGTH_BINS[-1] + 1), side="right"
        )
        - 1
    )
    length_bin = length_bin.take(ends - starts, mode="clip")
    length_bin[
        (class_mask < DIGIT)
        & (length_bin > 1)
        & (length_bin < len(TOKEN_LENGTH_BINS) - 1)
    ] = 1
    word_shapes = 16 * length_bin + 2 * class_mask + (classes[starts] == CAPITAL)
    shapes = np.where(
        class_mask < SYMBOL,
        word_shapes,
        16 * len(TOKEN_LENGTH_BINS) + class_mask - SYMBOL,
    )
    shapes = 2 * shapes + (classes[starts - 1] != BLANK) + 1
    line_breaks = np.searchsorted(
        starts, np.append(0, np.flatnonzero(code_points == ord("\n")))
    )
    line_offsets = line_breaks[run_offsets(line_breaks)[:-1]]
    is_long = ends - starts >= LONG_WORD
    word_hashes = (
        hash_spans(lowercased, starts, np.where(is_long, starts + PREFIX, ends))
        + is_long
    )
    return Tokens(
        starts, ends, shapes.astype(np.int32), word_hashes, line_offsets, text_starts
    )


def _classify_char(character: str) -> int:
    """Pack the character's class (low byte) and a hash of its lowercase form (high byte)."""
    if character.isspace():
        char_class = BLANK
    elif character.isalnum():
        char_class = (
            DIGIT if character.isdigit() else CAPITAL if character.isupper() else SMALL
        )
    else:
        char_class = SYMBOL + 1 + PUNCTUATION.find(character)
    return char_class | (ord(character.lower()[0]) % 255) << 8


def _feature_cardinalities(vocabulary: np.ndarray) -> list[int]:
    """Return the number of possible values for each token feature."""
    return (
        [NUM_SHAPES] * len(SHAPE_OFFSETS)
        + [NUM_SHAPES**2] * 2
        + [len(vocabulary) + 2] * len(WORD_OFFSETS)
    )


def _extract_features(tokens: Tokens, vocabulary: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per feature. Neighbours outside the line are padded with 0."""
    line_starts = tokens.lines[:-1]
    line_ends = tokens.lines[1:]

    def shift_within_line(values: np.ndarray, shift: int) -> np.ndarray:
        values = np.roll(values, -shift)
        for step in range(abs(shift)):
            pad_indices = line_starts + step if shift < 0 else line_ends - 1 - step
            values[pad_indices[line_ends - line_starts > step]] = 0
        return values

    shapes = {shift: shift_within_line(tokens.shapes, shift) for shift in SHAPE_OFFSETS}
    shape_bigrams = [shapes[0] * NUM_SHAPES + shapes[shift] for shift in (-1, 1)]
    word_ids = pd.Index(vocabulary).get_indexer(tokens.words).astype(np.int32) + 2
    features = np.array(
        [
            *shapes.values(),
            *shape_bigrams,
            *(shift_within_line(word_ids, shift) for shift in WORD_OFFSETS),
        ]
    )
    features += np.cumsum(
        [0, *_feature_cardinalities(vocabulary)[:-1]], dtype=np.int32
    )[:, None]
    return features


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in matched_text.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(digit) for digit in reversed(matched_text) if digit.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def _merge_spans(certain: list[Span], tagged: list[Span]) -> list[Span]:
    certain = sorted(certain, key=lambda span: span.start)
    starts = [span.start for span in certain]
    running_max_end = [0, *accumulate((span.end for span in certain), max)]
    non_overlapping = [
        span
        for span in tagged
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(certain + non_overlapping, key=lambda span: span.start)
