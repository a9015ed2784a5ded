"""Test the documented invariants of temperature-based source mixing."""

import re

import numpy as np
import pandas as pd
import pytest

from shoptrail.llm.mixing import mix_sources
from tests.llm.corpus import make_corpus, make_edge_case_rows, generate_text
from tests.results import (
    assert_rows_equal,
    get_executed_plan,
    collect_dicts,
    collect_sorted_rows,
)

SOURCE_SIZES = {"web": 1500, "books": 300, None: 100, "code": 40}
ROWS = [
    (1000 * 10 * source_index + i, generate_text(i, i % 19), "aa", source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for i in range(size)
]
AVAILABLE_TOKENS = pd.Series(
    {
        str(source): sum(n % 19 + 1 for n in range(size))
        for source, size in SOURCE_SIZES.items()
    }
)


def collect_document_usage(mixed_df) -> pd.DataFrame:
    usage = pd.DataFrame(
        collect_dicts(mixed_df.select("document.doc_id", *mixed_df.columns[1:]))
    )
    return usage.astype({"source": str})


def entropy(weights: pd.Series) -> float:
    probabilities = weights / weights.sum()
    return -(probabilities * np.log2(probabilities)).sum()


def test_weights_reach_target_entropy_and_quotas_are_met_within_one_document(spark):
    usage = collect_document_usage(
        mix_sources(
            make_corpus(spark, ROWS), target_bits=1.8, max_epochs=50, budget=30_000
        )
    )
    weights = usage.groupby("source").weight.first()
    raw_weights = AVAILABLE_TOKENS ** usage.exponent[0]
    assert entropy(weights) == pytest.approx(1.8, abs=1e-5)
    assert (weights - raw_weights / raw_weights.sum()).abs().max() < 1e-12
    shortfall = (30_000 * weights).round() - usage.groupby("source").n_tokens.sum()
    assert shortfall.between(0, 18).all()

    assert not usage.duplicated(["doc_id", "epoch"]).any()
    for source, size in SOURCE_SIZES.items():
        *full_epoch_counts, _ = (
            usage[usage.source == str(source)].groupby("epoch").size()
        )
        assert all(count == size for count in full_epoch_counts)
    first_half_tokens = usage[usage.place < 0.5].groupby("source").n_tokens.sum()
    assert (first_half_tokens / (30_000 * weights)).between(0.3, 0.7).all()


def test_max_epochs_overrides_target_entropy(spark):
    usage = collect_document_usage(
        mix_sources(make_corpus(spark, ROWS), target_bits=2.0, max_epochs=2.5)
    )
    epochs = (
        usage.groupby("source").weight.first()
        * AVAILABLE_TOKENS.sum()
        / AVAILABLE_TOKENS
    )
    assert 2.4999 < epochs.max() <= 2.5 and usage.groupby("doc_id").size().max() == 3


def test_partial_epoch_splits_at_most_one_block_per_source(spark):
    full_usage = collect_document_usage(
        mix_sources(make_corpus(spark, ROWS), target_bits=0)
    )
    half_usage = collect_document_usage(
        mix_sources(
            make_corpus(spark, ROWS),
            target_bits=0,
            budget=int(AVAILABLE_TOKENS.sum()) // 2,
        )
    )
    assert sorted(full_usage.doc_id) == [row[0] for row in ROWS]
    block_keys = ["source", "block"]
    sampled_fraction = (
        half_usage.groupby(block_keys).size() / full_usage.groupby(block_keys).size()
    )
    assert ((sampled_fraction < 1).groupby("source").sum() <= 1).all()


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    mixed_df = mix_sources(make_corpus(spark, ROWS)).select(
        "document.doc_id", "epoch", "place"
    )
    repartitioned_df = mix_sources(make_corpus(spark, ROWS[::-1]).repartition(3))
    reseeded_df = mix_sources(make_corpus(spark, ROWS), seed=1)
    assert_rows_equal(
        repartitioned_df.select("document.doc_id", "epoch", "place"),
        collect_sorted_rows(mixed_df),
    )
    assert collect_sorted_rows(
        reseeded_df.select("document.doc_id")
    ) != collect_sorted_rows(mixed_df.select("doc_id"))


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_executed_plan(mix_sources(make_corpus(spark, ROWS)))
    assert not re.search("Python|Arrow|Pandas|hashpartitioning|Window", plan)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_single_source_preserves_all_rows_and_columns(spark, rows):
    docs_df = make_corpus(spark, rows)
    mixed_df = mix_sources(docs_df).select("document.*")
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df, collect_sorted_rows(docs_df))


def test_rejects_token_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(make_corpus(spark, [(1, "a b")]), budget=7, max_epochs=2)
