"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm.multi_index import MultiIndex, build_index, cells_by_distance, search
from shoptrail.llm.queries import nearest_neighbours
from shoptrail.sources.frames import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.results import assert_rows_equal, collect_sorted_rows


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def compute_recall(result_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that every query has `k` rows in rank order with exact scores."""
    similarities = compute_cosine_similarities(vectors)
    rows = sorted(collect_sorted_rows(result_df))
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [similarities[row[0], row[2]] for row in rows], 1e-12
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(
        [
            neighbour_id in np.argsort(-similarities[query_id])[:k]
            for query_id, _, neighbour_id, _ in rows
        ]
    )


def test_yields_every_cell_in_ascending_distance_order():
    left = np.array([3.0, 0.5, 0.5, 9.0])
    right = np.array([2.0, 0.0, 2.5])
    cells = list(cells_by_distance(left, right))
    distances = (left[:, None] + right).ravel()
    assert sorted(cells) == list(range(12)) and distances[cells].tolist() == sorted(
        distances
    )


def test_recall_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50), 5) >= 0.9


def test_clustered_vectors_need_few_candidates_in_multi_page_index(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 9)).repeat(75, axis=0) + 0.15 * rng.normal(
        size=(3000, 9)
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, k=3, page_rows=100)
    assert index.candidates < 300
    result_df = search(index, embeddings_df.filter("vec_id % 20 = 0"))
    assert compute_recall(result_df, vectors, range(0, 3000, 20), 3) >= 0.9


def test_skewed_cell_is_split_across_pages(spark):
    vectors = 1 + 1e-4 * np.random.default_rng(2).normal(size=(900, 4))
    index = build_index(
        make_embeddings(spark, enumerate(vectors.tolist())),
        2,
        sample_rows=1,
        page_rows=100,
    )
    assert index.cells.sizes.max() == 900
    assert (
        max(size for _, size in index.entries.groupBy("page").count().collect()) < 150
    )


def test_ties_are_broken_by_smallest_id(spark):
    embeddings_df = make_embeddings(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    result_df = search(
        build_index(embeddings_df, k=2), embeddings_df.filter("vec_id IN (1, 499)")
    )
    assert_rows_equal(
        result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (499, 1, 0, 1.0), (499, 2, 1, 1.0)]
    )


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = search(
        build_index(embeddings_df, k=5),
        embeddings_df.filter("vec_id NOT IN (2, 3) OR vec_id IS NULL"),
    )
    assert_rows_equal(result_df, [(1, 1, 2, 0.5**0.5), (1, 2, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search(
            build_index(make_embeddings(spark, rows), k=5), make_embeddings(spark, rows)
        ).count()
        == 0
    )


def test_reloaded_index_returns_same_results(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(300, 7))
    embeddings_df = make_embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, k=3, page_rows=64)
    index.save(str(tmp_path))
    assert_rows_equal(
        search(MultiIndex.load(spark, str(tmp_path)), embeddings_df),
        collect_sorted_rows(search(index, embeddings_df)),
    )
