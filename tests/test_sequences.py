"""Test sequence pattern counts against a brute-force search of the unpruned timelines."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict

from shoptrail.functions.times import DAY, MINUTE, SECOND
from shoptrail.operators.sequences import count_patterns, build_timelines
from shoptrail.reports.queries import frequent_action_sequences
from shoptrail.sources.frames import create_small_dataframe
from tests.results import assert_rows_equal, run_reference_query, collect_sorted_rows

SEQUENCE_SCHEMA = "key int, time long, symbol string"


def brute_force_pattern_counts(rows, max_length: int) -> Counter:
    """Count the keys whose timeline contains each pattern as a subsequence."""
    times_by_key = defaultdict(lambda: defaultdict(list))
    for key, time, symbol in sorted(rows):
        times_by_key[key][symbol].append(time)

    def iter_patterns(times_by_symbol, prefix, prefix_end_time):
        for symbol, occurrences in times_by_symbol.items():
            if occurrences[-1] > prefix_end_time and len(prefix) < max_length:
                yield (*prefix, symbol)
                next_time = occurrences[bisect_right(occurrences, prefix_end_time)]
                yield from iter_patterns(times_by_symbol, (*prefix, symbol), next_time)

    return Counter(
        pattern
        for times_by_symbol in times_by_key.values()
        for pattern in iter_patterns(times_by_symbol, (), -1)
    )


def test_pruning_long_timelines_preserves_all_patterns(spark):
    rng = random.Random(4)
    rows = [
        (
            key,
            rng.randrange(length) * step,
            rng.choices("abcde", [200, 40, 3, 1, 0.5])[0],
        )
        for key, (length, step) in enumerate(
            (length, step)
            for length in (1, 5, 40, 600)
            for step in (1, SECOND, MINUTE, DAY // 9)
        )
        for _ in range(length)
    ]
    timelines = build_timelines(
        create_small_dataframe(spark, rows, SEQUENCE_SCHEMA), ["key"], "abcde", 4
    )
    counts = count_patterns(timelines, "abcde", 4).collect()
    assert {
        tuple(pattern): count for pattern, count in counts
    } == brute_force_pattern_counts(rows, 4)


def test_long_timeline_is_pruned_to_bounded_length(spark):
    df = spark.range(30_000).selectExpr(
        "1 AS key", f"id * {10 * SECOND} AS time", "if(id % 2 = 0, 'a', 'b') AS symbol"
    )
    # Pruning leaves only "ababab", which contains every pattern of length 3.
    assert build_timelines(df, ["key"], "ab", 3).first().entries == [1, 2, 1, 2, 1, 2]


def test_frequent_action_sequences(spark, mixed_dir):
    actions = run_reference_query(
        mixed_dir,
        "action_log",
        "concat(session_id, ' ', user_pseudo_id), hit_time, disco_action || funnel_action",
        "WHERE session_id IS NOT NULL AND user_pseudo_id IS NOT NULL",
    )
    rows = collect_sorted_rows(actions)
    visit_count = len({visit for visit, _, _ in rows})
    assert_rows_equal(
        frequent_action_sequences(spark, mixed_dir),
        [
            (" > ".join(pattern), len(pattern), count, count / visit_count)
            for pattern, count in brute_force_pattern_counts(rows, 5).items()
            if len(pattern) > 1 and 50 * count >= visit_count
        ],
    )
