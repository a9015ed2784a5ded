"""Test the corpus pipeline on synthetic documents with injected data quality issues."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged
from tests.llm.corpus import make_corpus, make_edge_case_rows, generate_text
from tests.results import collect_dicts

BENCHMARK_ITEM = generate_text(5000, 40)
CLEAN_ROWS = [
    (n, generate_text(n, 100), "aa", "web" if n % 4 else "books") for n in range(200)
]
BAD_ROWS_BY_STAGE = {
    "language_id": [(300, "12345 !!!"), (301, None), (302, "это другой язык " * 20)],
    "near_dedup": [
        (310, CLEAN_ROWS[7][1], "aa"),
        (311, CLEAN_ROWS[8][1] + " kalo mine", "aa"),
    ],
    "decontamination": [(320, f"{generate_text(320, 80)} {BENCHMARK_ITEM}", "aa")],
}


def write_corpus_dir(spark, data_dir, rows) -> str:
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_expected_bad_rows(spark, tmp_path):
    data_dir = write_corpus_dir(
        spark, tmp_path, CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_name, stage in corpus_pipeline.PIPELINE_STAGES[:3]:
        input_df, docs_df = docs_df, staged(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids = Counter(
            row["doc_id"] for row in collect_dicts(input_df.exceptAll(docs_df))
        )
        assert removed_ids == Counter(row[0] for row in BAD_ROWS_BY_STAGE[stage_name])

    mixed_df = staged(corpus_pipeline.even_out_sources(spark, docs_df, data_dir))
    source_counts = Counter(row["source"] for row in collect_dicts(mixed_df))
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and source_counts["books"] > 55
        and source_counts["web"] < 145
    )

    sharded = pd.DataFrame(
        collect_dicts(corpus_pipeline.balance_shards(spark, mixed_df, data_dir))
    )
    assert Counter(sharded.doc_id) == Counter(
        row["doc_id"] for row in collect_dicts(mixed_df)
    )
    assert sharded.groupby("shard").size().between(22, 28).sum() == 8


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS[:30] + make_edge_case_rows()])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    result = collect_dicts(
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, rows))
    )
    assert bool(result) == bool(rows)
    assert {(row["doc_id"], row["text"]) for row in result} <= {row[:2] for row in rows}
    assert len({(row["shard"], row["slot"]) for row in result}) == len(result)
