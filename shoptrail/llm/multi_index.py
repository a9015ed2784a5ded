"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids identifies
the vector's cell. A query probes cells in order of summed distance until it has enough candidates,
which are then ranked by exact cosine similarity. The candidate count is calibrated against a
brute-force search when the index is built.

Entries are partitioned into pages of bounded size in cell order, and a large cell spans several
pages. A query is routed only to the pages containing its probed cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from shoptrail.llm.exchange import RequestHandler, cogroup_lookup
from shoptrail.llm.stored import load_artifact, store
from shoptrail.operators.ranking import top_k
from shoptrail.sources.scratch import staged

# Every task holds the cell table in memory; it has at most MAX_CENTROIDS**2 rows.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 12
KMEANS_ITERATIONS = 12

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class IndexCells:
    """The two codebooks and the entry count of each cell (pair of centroids)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    page_rows: int
    sizes: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each half's squared distances to its centroids, up to a per-vector constant."""
        return [
            _distances(*pair)
            for pair in zip(_normalize_and_split(vectors), self.codebooks)
        ]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        left_dists, right_dists = self.distances(vectors)
        return (
            left_dists.argmin(axis=1) * right_dists.shape[1]
            + right_dists.argmin(axis=1)
        ).astype(np.int32)


@dataclass(frozen=True)
class MultiIndex:
    """An index for finding the `k` nearest entries. A query ranks at least `candidates` entries."""

    entries: DataFrame
    cells: IndexCells
    dimensions: int
    k: int
    candidates: int

    def save(self, path: str) -> None:
        """Persist the index for later applications. Until saved, it exists only in scratch space."""
        metadata = {
            "dimensions": self.dimensions,
            "k": self.k,
            "candidates": self.candidates,
        }
        store(path, "entries", self.entries, metadata | {"cells": vars(self.cells)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MultiIndex":
        entries, metadata = load_artifact(spark, path, "entries")
        cells = metadata.pop("cells")
        codebooks = tuple(map(np.array, cells["codebooks"]))
        sizes = np.array(cells["sizes"])
        return cls(
            entries, IndexCells(codebooks, cells["page_rows"], sizes), **metadata
        )


def build_index(
    embeddings: DataFrame,
    k: int,
    target_recall: float = 0.98,
    sample_rows: int = 20_000,
    max_calibration_queries: int = 300,
    page_rows: int = 4096,
) -> MultiIndex:
    """Build an index over the `embedding` column, keyed by `vec_id`.

    Rows are dropped if their id is null, or if their vector is null, zero, non-finite, has a null
    component or differs from the most common length. Duplicate rows count once, and an id with
    several vectors is scored by its nearest one.

    Args:
        target_recall: Fraction of the true neighbours that searches should find.
        sample_rows: Maximum number of vectors used to fit the codebooks.
        max_calibration_queries: Maximum number of brute-force queries used to measure recall.
        page_rows: Approximate maximum number of entries a task holds at once.
    """
    length_counts = (
        _filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = _limit_duplicate_vectors(
        _filter_valid_vectors(embeddings, dimensions), k + 1
    )
    row_hash = F.xxhash64("vec_id", "vector")
    oversampled = vectors.filter(
        F.pmod(row_hash, F.lit(max(num_vectors, 1))) < 2 * sample_rows
    )
    sample = oversampled.orderBy(row_hash).limit(sample_rows).toArrow()
    num_centroids = min(math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    halves = _normalize_and_split(_to_scaled_matrix(sample["vector"], dimensions))
    cells = IndexCells(
        tuple(_fit_kmeans(half, num_centroids) for half in halves), page_rows
    )
    index = MultiIndex(
        *_assign_pages(vectors, cells, dimensions),
        dimensions,
        k,
        candidates=num_vectors,
    )
    return replace(
        index,
        candidates=_calibrate_candidate_count(
            index, sample[:max_calibration_queries], target_recall
        ),
    )


def search(index: MultiIndex, queries: DataFrame) -> DataFrame:
    """Find each query's approximate nearest neighbours, excluding entries with its own id.

    Queries have a `vec_id` and an `embedding`, and are validated like index entries. Returns
    `query_id`, `rank` from 1, `vec_id` and the exact cosine as `score`; ties go to the smaller id.
    """
    cells = index.cells
    min_candidates = index.candidates
    dimensions = index.dimensions
    k = index.k

    def route_to_pages(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
        cell_sizes = cells.sizes.tolist()
        cell_offsets = sizes_to_offsets(cells.sizes)
        for left_dists, right_dists in zip(*cells.distances(vectors)):
            probed_cells, num_candidates = [], 0
            for cell in cells_by_distance(left_dists, right_dists):
                if cell_sizes[cell]:
                    probed_cells.append(cell)
                    num_candidates += cell_sizes[cell]
                if num_candidates >= min_candidates:
                    break
            probed_cells = np.sort(np.array(probed_cells, np.int32))
            first_pages = cell_offsets[probed_cells] // cells.page_rows
            page_counts = (
                (cell_offsets[probed_cells + 1] - 1) // cells.page_rows
                - first_pages
                + 1
            )
            pages = concat_ranges(first_pages, page_counts)
            page_offsets = run_offsets(pages)
            yield pages[page_offsets[:-1]], pa.ListArray.from_arrays(
                page_offsets, np.repeat(probed_cells, page_counts)
            )

    def build_requests(batches):
        for batch in _split_batches(batches, cells.page_rows):
            for row, (pages, probed_cells) in enumerate(
                route_to_pages(_to_scaled_matrix(batch["vector"], dimensions))
            ):
                request_batch = batch.take(np.full(len(pages), row)).append_column(
                    "cells", probed_cells
                )
                yield request_batch.append_column("page", pa.array(pages, pa.int64()))

    queries = _filter_valid_vectors(queries, dimensions).distinct()
    requests = queries.mapInArrow(
        build_requests, f"{queries.schema.toDDL()}, cells array<int>, page long"
    )
    candidates = cogroup_lookup(
        index.entries,
        requests,
        ["page"],
        lambda page: _make_page_ranker(page, dimensions, k),
        NEIGHBOUR_SCHEMA,
    )
    return _top_k_neighbours(candidates, k).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def cells_by_distance(left_dists: np.ndarray, right_dists: np.ndarray) -> Iterator[int]:
    """Yield all cells in ascending order of summed distance (the multi-sequence algorithm)."""
    rows = np.argsort(left_dists, kind="stable")
    columns = np.argsort(right_dists, kind="stable")
    row_dists = left_dists[rows].tolist()
    column_dists = right_dists[columns].tolist()
    rows = (rows * len(right_dists)).tolist()
    columns = columns.tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heappop(frontier)
        yield rows[row] + columns[column]
        if column == 0 and row + 1 < len(rows):
            heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        if column + 1 < len(columns):
            heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )


def _filter_valid_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return (
        valid_vectors
        if dimensions is None
        else valid_vectors.filter(F.size("vector") == dimensions)
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Keep the `max_ids` smallest ids per distinct vector, since larger ids always lose the tie."""
    vectors = vectors.withColumn("digest", F.xxhash64("vector"))
    smallest_ids = top_k(
        vectors.select("digest", "vec_id").distinct(), ["digest"], ["vec_id"], max_ids
    )
    cutoffs = staged(
        smallest_ids.filter(F.col("position") == max_ids).selectExpr(
            "digest", "vec_id AS last"
        )
    )
    limited = vectors.join(cutoffs, "digest", "left").filter(
        "last IS NULL OR vec_id <= last"
    )
    return limited.select("vec_id", "vector")


def _split_batches(batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_scaled_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector.

    Each row is scaled exactly, by a power of two, to avoid overflow and underflow when squaring.
    """
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = values.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / _norms(vectors)[:, None], 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, seeded with the first of the pre-shuffled points."""
    centroids = (
        points[:num_centroids].copy() if len(points) else np.zeros((1, points.shape[1]))
    )
    for _ in range(KMEANS_ITERATIONS):
        assignments = _distances(points, centroids).argmin(axis=1)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


def _assign_pages(
    vectors: DataFrame, cells: IndexCells, dimensions: int
) -> tuple[DataFrame, IndexCells]:
    """Return the vectors with `cell` and `page` columns, and `cells` with its sizes populated."""

    def quantise(batches):
        for batch in _split_batches(batches, cells.page_rows):
            cell_ids = cells.nearest(_to_scaled_matrix(batch["vector"], dimensions))
            yield batch.append_column("cell", pa.array(cell_ids))

    entries = staged(
        vectors.mapInArrow(quantise, f"{vectors.schema.toDDL()}, cell int")
    )
    counts = entries.groupBy("cell").count().toArrow().sort_by("cell")
    cell_sizes = np.zeros(math.prod(map(len, cells.codebooks)), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    cell_offsets = pa.array(sizes_to_offsets(counts["count"].to_numpy())[:-1])
    cell_lookup = vectors.sparkSession.createDataFrame(
        counts.append_column("start", cell_offsets)
    )
    page = F.expr(
        f"(start + pmod(xxhash64(vec_id, vector), count)) div {cells.page_rows}"
    )
    joined = entries.join(F.broadcast(cell_lookup), "cell")
    return joined.select(*entries.columns, page.alias("page")), replace(
        cells, sizes=cell_sizes
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
    )
    return top_k(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)


def _make_page_ranker(page: pa.Table, dimensions: int, k: int) -> RequestHandler:
    """Build a handler that finds each request's top entries in this page.

    Only the request's `cells` are searched, or the whole page if `cells` is null.
    """
    page = page.sort_by("cell")
    vec_ids = page["vec_id"].to_numpy()
    cell_ids = page["cell"].to_numpy()
    vectors = _to_scaled_matrix(page["vector"], dimensions)
    norms = _norms(vectors)
    max_results = k + len(vec_ids) - len(np.unique(vec_ids))

    def handle_requests(requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = _to_scaled_matrix(requests["vector"], dimensions)
        query_ids = requests["vec_id"].to_numpy()
        results = []
        for query_id, query, query_norm, probed_cells in zip(
            query_ids, queries, _norms(queries), requests["cells"]
        ):
            is_candidate = vec_ids != query_id
            if probed_cells.is_valid:
                is_candidate &= np.isin(
                    cell_ids, probed_cells.values.to_numpy(), kind="table"
                )
            rows = np.flatnonzero(is_candidate)
            # Avoid matmul: it can round identical vectors differently, which changes tie-breaking.
            scores = np.einsum("ij,j->i", vectors[rows], query) / (
                norms[rows] * query_norm
            )
            if len(rows) > max_results:
                is_top_score = (
                    scores >= np.partition(scores, -max_results)[-max_results]
                )
                rows = rows[is_top_score]
                scores = scores[is_top_score]
            top_indices = np.lexsort((vec_ids[rows], -scores))[:max_results]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    rows[top_indices],
                    scores[top_indices],
                )
            )
        query_ids, rows, scores = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": vec_ids[rows],
                "cell": cell_ids[rows],
                "score": scores,
            }
        )

    return handle_requests


def _calibrate_candidate_count(
    index: MultiIndex, queries: pa.Table, target_recall: float
) -> int:
    """Return the number of candidates needed to reach `target_recall` on the sample queries."""
    cells = index.cells
    dimensions = index.dimensions
    k = index.k
    requests = (
        queries.append_column("cells", pa.nulls(len(queries)))
        .combine_chunks()
        .to_batches()
    )

    def search_brute_force(batches):
        for batch in _split_batches(batches, cells.page_rows):
            for request in requests:
                yield from _make_page_ranker(pa.table(batch), dimensions, k)(request)

    ground_truth = _top_k_neighbours(
        index.entries.mapInArrow(search_brute_force, NEIGHBOUR_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    distances = cells.distances(_to_scaled_matrix(queries["vector"], dimensions))
    scanned_counts = [0]
    for query_id, left_dists, right_dists in zip(
        queries["vec_id"].to_numpy(), *distances
    ):
        cell_dists = (left_dists[:, None] + right_dists).ravel()
        scanned_counts += [
            cells.sizes[cell_dists < cell_dists[cell]].sum()
            for cell in true_cells[query_ids == query_id]
        ]
    return max(int(np.quantile(scanned_counts, target_recall, method="higher")), k) + 1
