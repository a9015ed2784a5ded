"""Test language identification on held-out text and its character n-gram models against the reference formula."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.inputs import read_table
from shoptrail.llm.language import (
    ALPHABET_SIZE,
    identify_languages,
    fit_kneser_ney,
    compute_ngram_probabilities,
)
from shoptrail.llm.queries import document_languages
from tests.llm.corpus import make_corpus, make_edge_case_rows, generate_text
from tests.results import assert_rows_equal, collect_dicts, collect_sorted_rows

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ta ri po", "bb": "ber ung sch ein lich ach keit"}


def make_labelled_rows(docs_per_language: int = 60) -> list[tuple]:
    return [
        (100 * lang_index + seed, generate_text(seed, 80, syllables=syllables), lang)
        for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
        for seed in range(docs_per_language)
    ]


def to_ngram_array(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_interpolated_kneser_ney_formula():
    text = generate_text(1, 60)
    counts = {3: Counter(text[start : start + 3] for start in range(len(text) - 2))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def expected_prob(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return expected_prob(ngram[1:])
        mass = max(ngram_counts[ngram] - discount, 0) + discount * len(
            successor_counts
        ) * expected_prob(ngram[1:])
        return mass / sum(successor_counts)

    model = fit_kneser_ney(
        to_ngram_array(counts[3]), np.array(list(counts[3].values()))
    )
    eval_ngrams = [*list(counts[3])[:20], "kak", "zka", "zza", "kaz", "zzz"]
    assert compute_ngram_probabilities([model], to_ngram_array(eval_ngrams))[
        0
    ] == pytest.approx(list(map(expected_prob, eval_ngrams)))
    all_continuations = to_ngram_array(
        "ka" + chr(code_point) for code_point in range(ALPHABET_SIZE)
    )
    assert compute_ngram_probabilities(
        [model], all_continuations
    ).sum() == pytest.approx(1)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    metrics = "count(*)", "avg(int(lang_pred = lang))", "avg(int(rejected))"
    num_docs, accuracy, rejection_rate = (
        predictions_df.filter("held_out").selectExpr(*metrics).first()
    )
    assert num_docs > 150 and accuracy >= 0.98 and rejection_rate <= 0.01


def test_rejects_unknown_languages_but_accepts_uppercase_punctuated_text(spark):
    uppercase_text = generate_text(77, 50).upper().replace(" ", "!!! ")
    unknown_lang_rows = [
        (2000, generate_text(0, 50, syllables="xy wz qu oj dv")),
        (2001, "это другой язык " * 9),
    ]
    docs_df = make_corpus(
        spark, [*make_labelled_rows(), *unknown_lang_rows, (2002, uppercase_text)]
    )
    predictions_df = identify_languages(docs_df, F.col("lang"))
    assert_rows_equal(
        predictions_df.filter("rejected").select("doc_id"), [(2000,), (2001,)]
    )
    assert_rows_equal(
        predictions_df.filter("doc_id = 2002").select("lang_pred", "score"),
        [("aa", 1.0)],
    )


def test_prediction_uses_full_text(spark):
    text = (
        generate_text(1, 500) + " " + generate_text(2, 4000, syllables=SYLLABLES["bb"])
    )
    predictions_df = identify_languages(
        make_corpus(spark, [*make_labelled_rows(5), (2000, text)]), F.col("lang")
    )
    assert predictions_df.filter("doc_id = 2000").first().lang_pred == "bb"


def test_every_edge_case_row_gets_a_prediction_regardless_of_partitioning(spark):
    rows = [
        *make_labelled_rows(10),
        *make_edge_case_rows(),
        (910, "12 + 3 = 15 😀", "aa"),
        (911, "́", "cc"),
    ]
    predictions_df = identify_languages(make_corpus(spark, rows), F.col("lang"))
    results = collect_dicts(predictions_df)
    assert Counter(row["doc_id"] for row in results) == Counter(row[0] for row in rows)
    assert all(0 <= row["score"] <= 1 for row in results)
    assert_rows_equal(
        predictions_df.filter("lang_pred NOT IN ('aa', 'bb')"),
        [(doc_id, "und", 0.0, None, True) for doc_id in (900, 901, 902, 910, 911)],
    )
    assert_rows_equal(
        identify_languages(make_corpus(spark, rows[::-1]).coalesce(1), F.col("lang")),
        collect_sorted_rows(predictions_df),
    )


def test_ties_are_broken_alphabetically(spark):
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "same", "zz"), (2, "same", "aa")]), F.col("lang")
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "score", "rejected"),
        [("aa", 0.5, False)] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label here")], [(1, None, "aa")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    predictions_df = identify_languages(make_corpus(spark, rows), F.col("lang"))
    assert_rows_equal(predictions_df, [(1, "und", 0.0, None, True)] * len(rows))


def test_handles_more_languages_than_fit_in_one_scoring_batch(spark):
    alphabets = [
        " ".join(chr(0x4E00 + 5 * lang + n) for n in range(5)) for lang in range(19)
    ]
    rows = [
        (n, generate_text(n, 30, syllables=alphabets[n % 19]), f"lang{n % 19}")
        for n in range(190)
    ]
    predictions_df = identify_languages(
        make_corpus(spark, rows), F.when(F.col("doc_id") < 95, F.col("lang"))
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(n, lang) for n, _, lang in rows]
    )
