"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import pytest

from shoptrail.definitions import build_definition_sql
from shoptrail.llm import near_duplicates
from shoptrail.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from shoptrail.llm.queries import near_duplicate_groups
from tests.llm.corpus import make_corpus, make_edge_case_rows, words
from tests.results import assert_rows_equal, collect_sorted_rows


def brute_force_deduplicate(texts: list[str], threshold_percent: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= threshold_percent * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize(("percent", "tile_shingles"), [(80, 500_000), (85, 8000)])
def test_matches_brute_force_on_clusters_chains_and_shared_passages(
    spark, percent, tile_shingles
):
    rng = random.Random(percent)

    def replace_words(original: list[str], num_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(original)), num_edits))
        return [
            f"new{rng.randrange(3)}" if n in positions else word
            for n, word in enumerate(original)
        ]

    base = words(rng, 120)
    passage = words(rng, 70)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 1))
    texts = chain + [replace_words(base, rng.randint(1, 4)) for _ in range(150)]
    texts += [passage + words(rng, rng.randint(3, 60)) for _ in range(80)]
    texts += [words(rng, rng.randint(1, 8)) for _ in range(60)]
    texts = [" ".join(text) for text in texts]
    texts += [text.upper().replace(" ", "\n ") for text in rng.choices(texts, k=40)]
    rng.shuffle(texts)
    docs_df = make_corpus(spark, list(enumerate(texts)))
    groups_df = group_near_duplicates(docs_df, SimilarityConfig(percent), tile_shingles)
    assert_rows_equal(groups_df, brute_force_deduplicate(texts, percent))


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    at_threshold = [(1, make_numbered_text(0, 104)), (2, make_numbered_text(0, 89))]
    below_threshold = [
        (3, make_numbered_text(200, 304)),
        (4, make_numbered_text(200, 288)),
    ]
    extra_rows = [
        (5, None),
        (6, ""),
        (7, "WITH two\ttexts"),
        (1000, "one id"),
        (8, "a row without an id"),
    ]
    docs_df = make_corpus(
        spark, [*at_threshold, *below_threshold, *extra_rows, *make_edge_case_rows()]
    )
    groups = group_near_duplicates(docs_df, SimilarityConfig(85)).toArrow()
    duplicate_of = {2: 1, 904: 7, 1000: 7}
    assert_rows_equal(
        groups.drop_columns("n_shingles"),
        [
            (n, duplicate_of.get(n, n), n not in duplicate_of)
            for (n,) in collect_sorted_rows(docs_df.select("doc_id"))
        ],
    )
    shingle_counts = dict(collect_sorted_rows(groups.select(["doc_id", "n_shingles"])))
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 5, 6, 902, 7, 2**62)] == [
        100,
        85,
        0,
        0,
        0,
        1,
        1,
    ]


def test_large_near_duplicate_group_scales_linearly(spark):
    duplicates_df = spark.range(10_000).selectExpr(
        "id AS doc_id", f"concat('{make_numbered_text(0, 60)} ', id div 2) AS text"
    )
    assert_rows_equal(
        group_near_duplicates(duplicates_df).groupBy("component_id").count(),
        [(0, 10_000)],
    )


def test_shared_boilerplate_does_not_trigger_tile_verification(spark, monkeypatch):
    def fail_if_called(rows, config):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr(near_duplicates, "_spanning_links", fail_if_called)
    unique_words_sql = (
        "array_join(transform(sequence(1, 25), n -> concat(id, '-', n)), ' ')"
    )
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        f"concat('{make_numbered_text(0, 70)} ', {unique_words_sql}) AS text",
    )
    assert_rows_equal(
        group_near_duplicates(docs_df).groupBy("kept").count(), [(True, 3000)]
    )


def test_tensoring_needs_far_fewer_minhashes_than_plain_banding():
    config = SimilarityConfig(85, miss=1e-5)
    assert 2 * (1 - 0.85**config.half_key) ** config.halves <= 1e-5
    assert (1 - 0.85 ** (2 * config.half_key)) ** config.halves > 1e-3


def test_matches_reference_sql_on_sample_data(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            build_definition_sql("near_duplicate_groups")
        ).fetchall()
    assert_rows_equal(near_duplicate_groups(spark, f"{data_root}/sf0.01"), expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).count() == 0
