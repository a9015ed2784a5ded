"""Test the Pitman-Yor language model against token counts, exact posteriors and held-out text."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm.pitman_yor import LanguageModel, fit_language_model, score_texts
from shoptrail.llm.queries import language_model_scores
from shoptrail.llm.seating import sample_table_counts, log_stirling
from tests.llm.corpus import make_corpus, make_edge_case_rows, generate_text
from tests.results import assert_rows_equal, collect_dicts, collect_sorted_rows

END = b" "


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def pairs(text: str) -> list[tuple[bytes, bytes]]:
    return list(zip([END, *tokens(text)], tokens(text)))


def rising_factorial(start: float, step: float, count: int) -> float:
    return math.prod(start + step * i for i in range(count))


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    stirling_numbers = np.exp(log_stirling(9, 0.6)[9])
    total = sum(
        stirling * rising_factorial(2, 0.6, tables)
        for tables, stirling in enumerate(stirling_numbers)
    )
    assert total == pytest.approx(rising_factorial(2, 1, 9))


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("appeal", [0.02, 3.0, 60.0, 5000.0])
@pytest.mark.parametrize("customers", [1, 2, 30, 600])
def test_sampled_table_counts_match_posterior(customers, appeal, discount):
    support = np.arange(customers + 1)
    log_weights = log_stirling(customers, discount)[customers] + support * math.log(
        appeal
    )
    posterior = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = posterior @ support
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, appeal),
        discount,
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        (posterior @ (support - mean) ** 2) ** 0.5, rel=0.1, abs=0.02
    )


def test_sampled_predictions_match_exact_posterior_mean(spark):
    train_texts = ["a a a b a b", "b a a"]
    eval_texts = ["", "a", "b b", "a b a", "new"]
    model = fit_language_model(
        make_corpus(spark, list(enumerate(train_texts))), burn_in=2, samples=20
    )
    bigram_counts = Counter(bigram for text in train_texts for bigram in pairs(text))
    vocabulary = [b"a", b"b", END]
    bigram_discount = model.prior.discount
    parent_discount = model.prior.parent_discount

    def likelihood(customers: dict, tables: dict, discount: float) -> float:
        numerator = math.exp(
            sum(log_stirling(9, discount)[customers[w], tables[w]] for w in tables)
        )
        numerator *= rising_factorial(1, discount, sum(tables.values()))
        return numerator / rising_factorial(1, 1, sum(customers.values()))

    def predict_prob(
        word, customers: dict, tables: dict, discount: float, base_prob: float
    ) -> float:
        discounted_count = customers.get(word, 0) - discount * tables.get(word, 0)
        return (
            discounted_count + (1 + discount * sum(tables.values())) * base_prob
        ) / (1 + sum(customers.values()))

    def filter_by_context(context: bytes, counts: dict) -> dict:
        return {
            word: count
            for (prev_word, word), count in counts.items()
            if prev_word == context
        }

    weighted_sums, total_weight = Counter(), 0.0
    for table_counts in product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        tables = dict(zip(bigram_counts, table_counts))
        parent_customers = {
            word: sum(n for bigram, n in tables.items() if bigram[1] == word)
            for word in vocabulary
        }
        bigram_likelihood = math.prod(
            likelihood(
                filter_by_context(u, bigram_counts),
                filter_by_context(u, tables),
                bigram_discount,
            )
            for u in vocabulary
        )
        for parent_table_counts in product(
            *(range(1, count + 1) for count in parent_customers.values())
        ):
            parent_tables = dict(zip(parent_customers, parent_table_counts))
            weight = (
                bigram_likelihood
                * likelihood(parent_customers, parent_tables, parent_discount)
                / 4 ** sum(parent_table_counts)
            )
            total_weight += weight
            for u, word in {bigram for text in eval_texts for bigram in pairs(text)}:
                parent_prob = predict_prob(
                    word, parent_customers, parent_tables, parent_discount, 1 / 4
                )
                weighted_sums[u, word] += weight * predict_prob(
                    word,
                    filter_by_context(u, bigram_counts),
                    filter_by_context(u, tables),
                    bigram_discount,
                    parent_prob,
                )

    scores_df = score_texts(
        model, make_corpus(spark, list(enumerate(eval_texts)))
    ).select("doc_id", "score")
    expected = [
        sum(math.log10(weighted_sums[bigram] / total_weight) for bigram in pairs(text))
        for text in eval_texts
    ]
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, abs=0.06
    )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    return [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(100)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark, training):
    """Fit a model that spans multiple partitions."""
    return fit_language_model(
        make_corpus(spark, training), burn_in=1, samples=2, task_tokens=20_000
    )


def test_counts_are_exact_for_edge_case_rows(spark, training, model):
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [*training, (1000, "kalo unseen KALO")]
    scores = score_texts(model, make_corpus(spark, rows)).toArrow()
    assert model.tokens == counts.total() and model.prior.shelving.side == 4
    assert_rows_equal(
        scores.select(["doc_id", "n_tokens", "n_known", "unigram_score"]),
        [
            (
                doc_id,
                len(tokens(text)),
                sum(token in counts for token in tokens(text)),
                sum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in tokens(text)
                ),
            )
            for doc_id, text in rows
        ],
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_scores_are_independent_of_partitioning_and_other_documents(
    spark, training, model
):
    repartitioned_df = make_corpus(spark, training[::-1]).repartition(3)
    refit_model = fit_language_model(
        repartitioned_df, burn_in=1, samples=2, task_tokens=20_000
    )
    expected_df = score_texts(refit_model, make_corpus(spark, 3 * training)).where(
        "doc_id BETWEEN 0 AND 9"
    )
    assert_rows_equal(
        score_texts(model, make_corpus(spark, 3 * training[:10])),
        collect_sorted_rows(expected_df),
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "a", "b", "a b", "a", "b", "b a"] * 30
    model = fit_language_model(
        make_corpus(spark, list(enumerate(train_texts))), burn_in=1, samples=2
    )
    texts = [
        " ".join(words)
        for length in range(9)
        for words in product(["a", "b", "?"], repeat=length)
    ]
    scores_df = score_texts(model, make_corpus(spark, list(enumerate(texts))))
    assert 0.999 < scores_df.selectExpr("sum(pow(10, score))").first()[0] <= 1


def test_outperforms_unigram_baseline_on_held_out_text(spark, data_root):
    scores = pd.DataFrame(
        collect_dicts(language_model_scores(spark, str(data_root / "sf0.01")))
    )
    held_out = scores[scores.held_out]
    assert (
        len(scores) == 1000
        and scores.train_tokens[0] == scores.n_tokens[~scores.held_out].sum()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_duplicate_rows_are_scored_once_and_all_returned(spark, model):
    duplicates_df = spark.range(60_000).selectExpr("7 AS doc_id", "'kalo mine' AS text")
    assert_rows_equal(
        score_texts(model, duplicates_df).groupBy("n_tokens").count(), [(3, 60_000)]
    )


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_texts(model, make_corpus(spark, [])).count() == 0
    untrained_model = fit_language_model(make_corpus(spark, []), burn_in=1, samples=1)
    assert_rows_equal(
        score_texts(untrained_model, make_corpus(spark, [(1, "a b")])),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_saved_model_preserves_scores_and_is_not_overwritten(
    spark, training, model, tmp_path
):
    docs_df = make_corpus(spark, [*training[:20], (-1, "words that were never seen")])
    model.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    assert_rows_equal(
        score_texts(loaded_model, docs_df),
        collect_sorted_rows(score_texts(model, docs_df)),
    )
