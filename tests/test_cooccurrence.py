"""Test top-k co-occurring items against a brute-force count of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from shoptrail.operators.cooccurrence import by_cosine, by_count, top_cooccurring_items
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged
from tests.results import assert_rows_equal

OUTPUT_COLUMNS = ("item", "position", "partner", "shared")


def brute_force_cooccurrence(baskets: list[list[int]], k: int, ranking) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def sort_key(candidate):
        partner, count = candidate
        return (
            -(
                count
                if ranking is by_count
                else Fraction(count**2, item_counts[partner])
            ),
            partner,
        )

    rows = []
    for item in item_counts:
        candidates = [
            (partner, count)
            for (source, partner), count in pair_counts.items()
            if source == item
        ]
        top_k = sorted(candidates, key=sort_key)[:k]
        rows += [
            (item, position, *candidate) for position, candidate in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("ranking", [by_count, by_cosine])
@pytest.mark.parametrize("wide_sizes", [[], [50], [60, 45, 30, 12, 9, 8, 7]])
def test_matches_brute_force_with_and_without_large_baskets(spark, ranking, wide_sizes):
    rng = random.Random(len(wide_sizes))
    baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(40)]
    baskets += [rng.sample(range(60), size) for size in wide_sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = staged(create_small_dataframe(spark, rows, "basket int, item int"))
    result = top_cooccurring_items(basket_items, 3, ranking, limit=6)
    assert_rows_equal(
        result.select(*OUTPUT_COLUMNS), brute_force_cooccurrence(baskets, 3, ranking)
    )


def test_huge_basket_avoids_quadratic_pair_explosion(spark):
    basket_items = staged(spark.range(100_000).selectExpr("0 AS basket", "id AS item"))
    result = top_cooccurring_items(basket_items, 2, by_count).filter(
        "item IN (0, 99999)"
    )
    expected = [(0, 1, 1, 1), (0, 2, 2, 1), (99999, 1, 0, 1), (99999, 2, 1, 1)]
    assert_rows_equal(result.select(*OUTPUT_COLUMNS), expected)


def test_identical_baskets_are_counted_separately(spark):
    basket_items = staged(
        spark.range(30_000).selectExpr("id div 3 AS basket", "id % 3 AS item")
    )
    expected = [(0, 1, 1, 10_000), (1, 1, 0, 10_000), (2, 1, 0, 10_000)]
    assert_rows_equal(
        top_cooccurring_items(basket_items, 1, by_count).select(*OUTPUT_COLUMNS),
        expected,
    )
