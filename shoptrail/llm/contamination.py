"""Detect benchmark contamination by approximate string matching with a q-gram filter.

Benchmark items are split into overlapping windows. By the q-gram lemma, a window of n characters
that matches with at most k edits shares at least n + 1 - q (k + 1) q-grams with the matched text,
on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping bands of diagonals,
and only bands that reach this threshold are aligned (Rasmussen, Stoye and Myers 2006). The filter
has no false negatives within the edit budget.

Documents are scanned but never shuffled. Case, punctuation and whitespace are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from shoptrail.llm.texts import (
    iter_chunks,
    normalize_texts,
    select_texts,
    sanitize_text,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.sources.scratch import staged

MATCH_SCHEMA = "doc_id long, window string, edits int, start long, end long"

# Number of q-gram hash bits used to select a slot in the index.
SLOT_BITS = 22
# Maximum number of q-gram hits grouped into bands per batch.
MOST_HITS = 1 << 21
# Maximum number of bands aligned per batch.
MAX_BANDS = 1 << 12


@dataclass(frozen=True)
class MatchConfig:
    """The window size and edit budget that define a match.

    Attributes:
        window: Number of consecutive characters of an item that must match; 80 is about 13 words.
            The stride is a quarter of the window. Shorter items must match in full, and items
            under half a window are skipped as too generic.
        edits: Maximum insertions, deletions and substitutions per window, scaled down
            proportionally for shorter items.
    """

    window: int = 80
    edits: int = 6

    def __post_init__(self) -> None:
        if self.edits < 0 or self.q < 3:
            raise ValueError(
                f"cannot filter {self.window} characters with {self.edits} edits"
            )

    def allowed(self, length):
        return length * self.edits // self.window

    @property
    def shortest(self) -> int:
        return (self.window + 1) // 2

    @property
    def q(self) -> int:
        """The largest q for which every match shares at least one q-gram with its window."""
        return min(
            n // (self.allowed(n) + 1) for n in range(self.shortest, self.window + 1)
        )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    budget: MatchConfig = MatchConfig(),
    windows_per_scan: int = 50_000,
) -> DataFrame:
    """Return one row per `doc_id` and `item_id` where an item window matches the document's `text`.

    `edits` is the minimum edit distance over the matched windows. `start` and `end` give their
    approximate span in code points. Null and empty texts never match, duplicate rows do not affect
    the result, and null is treated as a regular id. Each task indexes about `windows_per_scan`
    windows, so a larger benchmark requires multiple scans.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    item_windows = items.mapInArrow(
        lambda batches: _extract_windows(batches, budget), items.schema
    )
    windows = staged(item_windows.withColumnRenamed("text", "window"))
    n_scans = max(1, math.ceil(windows.count() / windows_per_scan))
    texts = select_texts(documents)

    def scan_documents(bucket: int) -> DataFrame:
        bucket_windows = windows.where(
            F.pmod(F.xxhash64("window"), F.lit(n_scans)) == bucket
        )
        patterns = (
            bucket_windows.select("window").distinct().toArrow()["window"].to_pylist()
        )
        return staged(
            texts.mapInArrow(
                lambda batches: _match_windows(batches, patterns, budget), MATCH_SCHEMA
            )
        )

    matches = reduce(DataFrame.union, map(scan_documents, range(n_scans))).join(
        windows, "window"
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matched item count `n_items` for every row."""
    item_counts = matches.groupBy("doc_id").agg(F.count("*").alias("n_items"))
    return skew_safe_join(
        select_texts(documents), item_counts, ["doc_id"], nulls_match=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
    )


def _extract_windows(batches, budget: MatchConfig) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        normalized = normalize_texts(chunk["text"].to_pylist(), str.isalnum)
        chunk_text = normalized.symbols.tobytes().decode("utf-32-le")
        rows, windows = [], []
        for row, (start, end) in enumerate(
            zip(normalized.bounds, normalized.bounds[1:])
        ):
            item = chunk_text[start:end].rstrip()
            last_offset = max(len(item) - budget.window, 0)
            if len(item) >= budget.shortest:
                for offset in [*range(0, last_offset, budget.window // 4), last_offset]:
                    rows.append(row)
                    windows.append(item[offset : offset + budget.window])
        item_ids = chunk["item_id"].take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            {"item_id": item_ids, "text": pa.array(windows, pa.string())}
        )


class WindowIndex:
    """Hash index over the q-grams of a set of windows. Collisions can only add candidates."""

    def __init__(self, windows: list[str], budget: MatchConfig):
        self.budget = budget
        self.q = budget.q
        self.stride = budget.edits + 1
        self.symbols = (
            np.array(windows, f"<U{budget.window}")
            .view("<u4")
            .reshape(len(windows), -1)
        )
        self.lengths = np.array([len(window) for window in windows])
        self.allowed = budget.allowed(self.lengths)
        self.needed = self.lengths + 1 - self.q * (self.allowed + 1)
        positions = concat_ranges(
            np.arange(len(windows)) * budget.window, self.lengths - self.q + 1
        )
        hashes = self._hashes(self.symbols.ravel())[positions]
        slots = hashes >> (32 - SLOT_BITS)
        self.window, self.offset = np.divmod(
            positions[np.argsort(slots)], budget.window
        )
        self.bounds = sizes_to_offsets(
            np.bincount(slots, minlength=1 << SLOT_BITS)
        ).astype(np.int32)
        # This bitmap prefilter stays sparse however full the table is, so it rejects most q-grams.
        self.sieve_bits = min(max(SLOT_BITS, (8 * len(hashes)).bit_length()), 32)
        self.is_used = np.zeros(1 << self.sieve_bits, bool)
        self.is_used[hashes >> (32 - self.sieve_bits)] = True

    def occurrences(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of matched window ids, edit distances and end offsets.

        `text` must be padded at each end with two window lengths of symbols found in no window.
        """
        hashes = self._hashes(text)
        positions = np.flatnonzero(self.is_used.take(hashes >> (32 - self.sieve_bits)))
        slots = hashes[positions] >> (32 - SLOT_BITS)
        slot_starts = self.bounds[slots]
        slot_sizes = self.bounds[slots + 1] - slot_starts
        block_offsets = run_offsets(np.cumsum(slot_sizes) // MOST_HITS)
        for start, end in zip(block_offsets, block_offsets[1:]):
            overlap_end = positions[end - 1] + self.budget.window + self.budget.edits
            block = slice(start, np.searchsorted(positions, overlap_end))
            entries = concat_ranges(slot_starts[block], slot_sizes[block])
            diagonals = (
                np.repeat(positions[block], slot_sizes[block]) - self.offset[entries]
            )
            window_ids, min_diagonals = self._full_bands(
                self.window[entries], diagonals
            )
            for batch_start in range(0, len(window_ids), MAX_BANDS):
                batch = slice(batch_start, batch_start + MAX_BANDS)
                yield self._aligned(text, window_ids[batch], min_diagonals[batch])

    def _hashes(self, symbols: np.ndarray) -> np.ndarray:
        n_qgrams = len(symbols) - self.q + 1
        hashes = np.zeros(n_qgrams, np.uint32)
        for shift in range(self.q):
            hashes += symbols[shift : shift + n_qgrams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _full_bands(self, window_ids: np.ndarray, diagonals: np.ndarray):
        """Return the window id and lowest diagonal of each band that reaches the hit threshold.

        A band spans two adjacent bins of `stride` diagonals, so each bin belongs to two bands.
        """
        bins, hits = np.unique(
            (window_ids << 40) + (diagonals + self.budget.window) // self.stride + 1,
            return_counts=True,
        )
        next_is_adjacent = np.append(np.diff(bins) == 1, False)
        min_hits = self.needed[bins >> 40]
        passes_with_next = hits + np.roll(hits, -1) * next_is_adjacent >= min_hits
        passes_with_empty_prev = (hits >= min_hits) & ~np.roll(next_is_adjacent, 1)
        bands = np.concatenate(
            [bins[passes_with_next], bins[passes_with_empty_prev] - 1]
        )
        return (
            bands >> 40,
            ((bands & ((1 << 40) - 1)) - 1) * self.stride - self.budget.window,
        )

    def _aligned(
        self, text: np.ndarray, window_ids: np.ndarray, min_diagonals: np.ndarray
    ):
        """Verify all candidates with a vectorized banded edit distance, one symbol per step."""
        width = 2 * self.stride
        regions = text.take(
            np.arange(self.budget.window + width)[:, None] + min_diagonals, mode="clip"
        )
        symbols = self.symbols[window_ids].T.copy()
        lengths = self.lengths[window_ids]
        costs = np.zeros((width, len(window_ids)), np.int16)
        final_costs = np.empty_like(costs)
        # Any run of insertions within the budget decomposes into these powers of two.
        gap_sizes = [1 << bit for bit in range(self.budget.edits.bit_length())]
        for row in range(lengths.max()):
            prev_costs = costs
            costs = costs + (regions[row : row + width] != symbols[row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for gap in gap_sizes:
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            finished = np.flatnonzero(lengths == row + 1)
            final_costs[:, finished] = costs[:, finished]
        edits = final_costs.min(axis=0)
        ends = min_diagonals + final_costs.argmin(axis=0) + lengths
        is_match = edits <= self.allowed[window_ids]
        return window_ids[is_match], edits[is_match], ends[is_match]


def _match_windows(
    batches, windows: list[str], budget: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the best match of each window in each row."""
    index = windows and WindowIndex(windows, budget)
    window_texts = pa.array(windows, pa.string())
    padding = 2 * budget.window
    for chunk in iter_chunks(batches):
        normalized = normalize_texts(chunk["text"].to_pylist(), str.isalnum)
        text = np.insert(normalized.symbols, np.repeat(normalized.bounds, padding), 0)
        occurrences = list(index.occurrences(text)) if windows else []
        if not occurrences:
            continue
        window_ids, edits, ends = map(np.concatenate, zip(*occurrences))
        row_starts = normalized.bounds + padding * np.arange(1, len(chunk) + 2)
        rows = np.searchsorted(row_starts, ends) - 1
        ends = np.minimum(ends - padding * (rows + 1), normalized.bounds[rows + 1] - 1)
        starts = np.maximum(ends - index.lengths[window_ids], normalized.bounds[rows])
        matches = pd.DataFrame(
            {
                "row": rows,
                "window": window_ids,
                "edits": edits.astype(np.int32),
                "start": normalized.places[starts] - normalized.text_starts[rows],
                "end": normalized.places[ends - 1] + 1 - normalized.text_starts[rows],
            }
        )
        best_matches = matches.sort_values(["edits", "end"]).drop_duplicates(
            ["row", "window"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(best_matches["row"].to_numpy()),
                "window": window_texts.take(best_matches["window"].to_numpy()),
                **{
                    name: best_matches[name].to_numpy()
                    for name in ("edits", "start", "end")
                },
            }
        )
