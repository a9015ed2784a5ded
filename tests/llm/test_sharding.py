"""Test resharding: compare min-cost flow with brute force and round-trip the shard files."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from shoptrail.llm.queries import balanced_shards
from shoptrail.llm.sharding import Layout, solve_min_cost_flow, reshard
from tests.llm.corpus import make_corpus, make_edge_case_rows
from tests.results import assert_rows_equal, collect_dicts, collect_sorted_rows


def stored(spark, base_dir, *shards: list[int]) -> Layout:
    """Write shards from per-file row counts and return their layout. Each document has size 10 and unique text."""
    shard_by_file, start_id = {}, 0
    for shard, row_counts in enumerate(shards):
        for num_rows in row_counts:
            path = f"{base_dir}/old files/{start_id}"
            ids_df = spark.range(start_id, start_id + num_rows, numPartitions=1)
            ids_df.selectExpr("id AS doc_id", "lpad(id, 9, '0') AS text").write.parquet(
                path
            )
            shard_by_file |= dict.fromkeys(spark.read.parquet(path).inputFiles(), shard)
            start_id += num_rows
    return Layout.of(spark, spark.read.parquet(path).schema, shard_by_file)


def collect_layout(layout: Layout) -> pd.DataFrame:
    """Collect a layout's rows, asserting that each shard's slots are contiguous from zero."""
    rows = pd.DataFrame(
        collect_dicts(layout.read().select("document.text", "shard", "slot"))
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    return rows


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    source_shards = rng.integers(4, size=6)
    target_shards = rng.integers(3, size=6)
    costs = rng.random((4, 3))
    supply = np.bincount(source_shards, minlength=4)
    demand = np.bincount(target_shards, minlength=3)
    flow = solve_min_cost_flow(supply, demand, costs)
    assert (
        flow.min() >= 0
        and all(flow.sum(axis=1) == supply)
        and all(flow.sum(axis=0) == demand)
    )
    min_cost = min(
        costs[source_shards, list(assignment)].sum()
        for assignment in permutations(target_shards)
    )
    assert (flow * costs).sum() == pytest.approx(min_cost)


def test_moves_only_surplus_and_reuses_other_files(spark, tmp_path):
    old_layout = stored(spark, tmp_path, [100, 100, 100], [100], [20], [80])
    new_layout = reshard(old_layout, [2, 1, 2], tmp_path)
    assert collect_layout(new_layout).groupby("shard").size().tolist() == [
        200,
        100,
        200,
    ]
    assert new_layout.moved_bytes == 10 * (100 + 80)
    assert set(new_layout.files) & set(old_layout.files) == {
        old_layout.files[i] for i in (0, 1, 3, 4)
    }
    assert_rows_equal(
        new_layout.read().select("document.*"),
        collect_sorted_rows(old_layout.read().select("document.*")),
    )

    (manifest_path,) = tmp_path.glob("shards-*/manifest")
    assert_rows_equal(
        spark.read.parquet(str(manifest_path)),
        collect_sorted_rows(new_layout.manifest()),
    )
    rerun_layout = reshard(new_layout, [2, 1, 2], tmp_path)
    assert (rerun_layout.files, rerun_layout.moved_bytes) == (new_layout.files, 0)


def test_avoids_expensive_link_by_chaining_block_moves(spark, tmp_path):
    old_layout = stored(spark, tmp_path, [200], [100])
    rows = collect_layout(
        reshard(old_layout, [1, 1, 1], tmp_path, costs=np.array([[0, 1, 9], [1, 0, 1]]))
    )
    assert sorted(rows[rows.shard == 2].text.astype(int)) == list(range(200, 300))


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark, tmp_path):
    texts = (
        ["flooding!"] * 800
        + ["some copy"] * 150
        + [f"{n % 725:09}" for n in range(1450)]
    )
    old_layout = Layout.dealt(
        make_corpus(spark, list(enumerate(texts))).repartition(5), 8
    )
    rows = collect_layout(reshard(old_layout, [1] * 8, tmp_path))
    assert (
        rows.groupby("shard").size().between(296, 304).all()
        and rows.shard.nunique() == 8
    )
    shards_per_text = rows.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["flooding!"]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_preserves_edge_case_rows_and_all_columns(spark, tmp_path, rows):
    docs_df = make_corpus(spark, rows)
    resharded_df = (
        reshard(Layout.dealt(docs_df, 3), [1] * 4, tmp_path).read().select("document.*")
    )
    assert resharded_df.columns == docs_df.columns
    assert_rows_equal(resharded_df, collect_sorted_rows(docs_df))


def test_reuses_input_files_only_for_unfiltered_reads(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert [
        file.path for file in Layout.dealt(docs_df, 2).files
    ] == docs_df.inputFiles()
    assert Layout.dealt(docs_df.where("doc_id < 7"), 2).read().count() == 7


def test_sample_data_is_split_into_eight_balanced_shards(spark, data_root):
    rows = pd.DataFrame(collect_dicts(balanced_shards(spark, f"{data_root}/sf0.01")))
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert sorted(rows.doc_id) == list(
        range(1000)
    ) and shard_sizes.index.tolist() == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1


def test_rejects_zero_total_capacity(spark, tmp_path):
    with pytest.raises(ValueError, match="some room"):
        reshard(stored(spark, tmp_path, [1]), [0, 0], tmp_path)


def test_saved_layout_can_be_loaded_and_resharded(spark, tmp_path):
    two_shard_layout = reshard(stored(spark, tmp_path, [60, 60]), [1, 1], tmp_path)
    loaded_layout = Layout.load(spark, two_shard_layout.folder)
    assert loaded_layout == two_shard_layout
    three_shard_layout = reshard(loaded_layout, [1, 1, 1], tmp_path)
    assert (
        collect_layout(three_shard_layout).groupby("shard").size().tolist() == [40] * 3
        and three_shard_layout.moved_bytes == 400
    )
