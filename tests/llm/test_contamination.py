"""Test contamination detection against a full edit distance computation. All benchmark items are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest

from shoptrail.llm import contamination
from shoptrail.llm.contamination import (
    MatchConfig,
    WindowIndex,
    find_benchmark_matches,
    flag_contaminated,
)
from shoptrail.llm.inputs import read_table
from shoptrail.llm.queries import benchmark_contamination
from shoptrail.sources.frames import create_small_dataframe
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.results import assert_rows_equal, collect_sorted_rows


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def min_substring_edit_distance(window: str, text: str) -> int:
    """Return the minimum edit distance between `window` and any substring of `text`."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = 0 * positions
    for row, char in enumerate(window, 1):
        row_costs = np.append(
            row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(row_costs - positions) + positions
    return costs.min()


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("most_hits", [50, 1 << 21])
@pytest.mark.parametrize(
    "budget", [MatchConfig(), MatchConfig(24, 3), MatchConfig(30, 0)]
)
def test_qgram_filter_has_no_false_negatives(monkeypatch, budget, most_hits):
    monkeypatch.setattr(contamination, "MOST_HITS", most_hits)
    rng = random.Random(budget.window)
    lengths = [rng.randint(budget.shortest, budget.window) for _ in range(7)]
    windows = [generate_text(n, 60)[:length] for n, length in enumerate(lengths)] + [
        "a" * budget.window
    ]
    index = WindowIndex(windows, budget)
    padding = [0] * 2 * budget.window
    num_boundary_cases = 0
    for seed in range(120):
        edited_window = apply_random_edits(
            rng.choice(windows), rng.randint(0, budget.edits + 2), rng
        )
        text = (
            generate_text(100 + seed, seed % 5)
            + edited_window
            + generate_text(300 + seed, seed % 3)
        )
        min_edits = {}
        for batch in index.occurrences(
            np.array([*padding, *map(ord, text), *padding], np.uint32)
        ):
            for window_id, edits, _ in zip(*batch):
                min_edits[window_id] = min(edits, min_edits.get(window_id, edits))
        distances = {
            n: min_substring_edit_distance(window, text)
            for n, window in enumerate(windows)
        }
        assert min_edits == {
            n: edits for n, edits in distances.items() if edits <= index.allowed[n]
        }
        num_boundary_cases += any(
            edits == index.allowed[n] for n, edits in min_edits.items()
        )
    assert num_boundary_cases >= 5


@pytest.mark.parametrize("windows_per_scan", [10, 50_000])
def test_matches_full_partial_and_obfuscated_passages(spark, windows_per_scan):
    long_item = generate_text(1, 50)
    short_item = generate_text(2, 9)
    filler = generate_text(3, 40_000, syllables="ber ung ach")
    items = [
        (1, long_item),
        (1, long_item),
        (None, long_item),
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    rows = [
        (10, f"Quiz: {short_item}."),
        (11, f"{filler} {long_item.upper().replace(' ', ' ## ')}"),
        (12, apply_random_edits(long_item[60:170], 3, random.Random(0))),
        (13, f"{long_item[:60]} {filler[:200]} too short {long_item[-60:]}"),
        (14, long_item[:50]),
        (15, long_item[50:100]),
    ]
    matches_df = find_benchmark_matches(
        make_corpus(spark, rows),
        make_benchmark(spark, items),
        MatchConfig(),
        windows_per_scan,
    )
    expected = [(10, 2), (11, 1), (11, None), (12, 1), (12, None)]
    assert_rows_equal(matches_df.select("doc_id", "item_id"), expected)
    assert_rows_equal(
        matches_df.filter("doc_id = 10"), [(10, 2, 0, 6, 6 + len(short_item))]
    )


def test_every_edge_case_row_gets_a_contamination_flag(spark):
    item = generate_text(1, 30, syllables="ber ung ach lich")
    docs_df = make_corpus(spark, [*make_edge_case_rows(), (None, item), (904, item)])
    flags_df = flag_contaminated(
        docs_df, find_benchmark_matches(docs_df, make_benchmark(spark, [(1, item)]))
    )
    doc_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
    assert_rows_equal(
        flags_df, [(n, n in (None, 904), int(n in (None, 904))) for n in doc_ids]
    )


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, generate_text(1, 30))]), ([(1, "text")], [])]
)
def test_empty_input_returns_no_matches(spark, documents, items):
    assert (
        find_benchmark_matches(
            make_corpus(spark, documents), make_benchmark(spark, items)
        ).count()
        == 0
    )


def test_rejects_edit_limit_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="cannot filter"):
        MatchConfig(window=20, edits=9)


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [
        text.lower()
        for _, text in collect_sorted_rows(read_table(spark, data_dir, "benchmark"))
    ]
    documents = collect_sorted_rows(
        read_table(spark, data_dir, "documents").selectExpr("doc_id", "lower(text)")
    )
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in documents
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_rows_equal(
        benchmark_contamination(spark, data_dir).drop("n_items"), expected
    )


def test_alignment_memory_is_bounded_when_every_band_is_a_candidate():
    # The windows are short enough that a single shared q-gram produces a candidate.
    windows = ["a" * 10 + generate_text(seed, 20)[:30] for seed in range(8)]
    index = WindowIndex(windows, MatchConfig())
    padding = "\0" * 160
    code_points = np.array(
        [*map(ord, padding + "a" * 200_000 + windows[3] + padding)], np.uint32
    )
    tracemalloc.start()
    matched_ids = [
        window_id
        for window_ids, _, _ in index.occurrences(code_points)
        for window_id in window_ids
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert set(matched_ids) == {3} and peak_bytes < 100 << 20
