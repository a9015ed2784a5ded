"""Language identification with one interpolated Kneser-Ney character model per language.

The models are fitted on a bounded sample of the labelled rows. Every text is then scored in full in
a single scan and assigned the language with the fewest bits per character. The held-out labelled
rows calibrate the expected bits per character, and texts that far exceed it are rejected.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import GOLDEN_GAMMA, find, concat_ranges, segment_sums
from shoptrail.llm.texts import SPACE, iter_chunks, normalize_texts, select_texts
from shoptrail.operators.ranking import top_k
from shoptrail.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Number of languages for which a task holds a chunk's n-gram probabilities in memory at once.
LANGUAGE_BATCH_SIZE = 8

# Approximate alphabet size, which sets the base probability of an unseen character.
ALPHABET_SIZE = 1 << 16
# Hold out every fifth sampled text so that small inputs also have calibration data.
RESERVED = 5
# Texts within this many standard deviations are accepted, however small the calibration set is.
MIN_STD_DEVIATIONS = 6.0


@dataclass(frozen=True)
class NgramLevel:
    """Parameters for one n-gram order. Each value array ends with the default for a missing key."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def identify_languages(
    documents: DataFrame,
    label: Column,
    order: int = 4,
    sample_texts: int = 1000,
    sample_bytes: int = 2 << 20,
    false_rejection_rate: float = 0.001,
) -> DataFrame:
    """Predict the language of every row from its `text` alone.

    Args:
        label: The row's language, or null to exclude the row from training and calibration.
        order: Length of the character n-grams.
        sample_texts: Maximum number of distinct training texts per language.
        sample_bytes: Maximum training bytes per language, which bounds the model size.
        false_rejection_rate: Maximum fraction of the distinct, correctly classified held-out texts
            that may be rejected.

    Returns:
        One row per input row, including duplicates and null ids: `doc_id`, `lang_pred`, `score`
        (its probability among the trained languages), `bits` per character and `rejected`. Ties are
        broken by language name. A text that is null or has no letters is labelled `und` with score
        0 and rejected, as is every text if there is no training data.
    """
    texts = select_texts(documents, label.cast("string").alias("label"))
    texts = texts.withColumn("lot", F.xxhash64("text"))
    sample = _sample_training_texts(texts, sample_texts, sample_bytes)
    models = _fit_ngram_models(
        texts.join(sample, ["label", "lot"]).dropDuplicates(["label", "lot"]), order
    )
    broadcast_models = documents.sparkSession.sparkContext.broadcast(
        {lang: [vars(level) for level in levels] for lang, levels in models.items()}
    )

    def predict(batches):
        local_models = {
            lang: [NgramLevel(**fields) for fields in levels]
            for lang, levels in broadcast_models.value.items()
        }
        return (
            _predict_batch(chunk, local_models, order) for chunk in iter_chunks(batches)
        )

    scored = staged(
        texts.mapInArrow(
            predict,
            "doc_id long, label string, lot long, lang_pred string, score double, bits double, "
            "length long",
        )
    )
    holdout = scored.where("label = lang_pred AND bits IS NOT NULL").join(
        sample, "lot", "left_anti"
    )
    holdout = staged(
        holdout.select("lot", "lang_pred", "bits", "length").dropDuplicates(["lot"])
    )
    rejected = F.col("bits").isNull() | _is_outlier(holdout, false_rejection_rate)
    return scored.select(
        "doc_id", "lang_pred", "score", "bits", rejected.alias("rejected")
    )


def _sample_training_texts(
    texts: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return the `label` and `lot` (text hash) of the texts sampled for training."""
    size = F.octet_length("text")
    is_eligible = (
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}") & (size <= max_bytes)
    )
    candidates = staged(
        texts.where(is_eligible).select("label", "lot", size.alias("size")).distinct()
    )
    counts = candidates.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Downsample each language to about twice the sample size before shuffling it to a single task.
    downsampled = candidates.where(
        F.pmod("lot", _lookup_by_language("label", counts)) < 2 * max_texts
    )
    selected = top_k(downsampled, ["label"], ["lot"], max_texts).where(
        F.col("position") % RESERVED != 0
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    sample = staged(
        selected.withColumn("spent", cumulative_bytes).where(
            F.col("spent") <= max_bytes
        )
    )
    return F.broadcast(sample.select("label", "lot"))


def _lookup_by_language(column: str, values: list[tuple]) -> Column:
    """Look up the value for each row's language, returning null if there is none."""
    if not values:
        return F.lit(None).cast("long")
    lookup_map = F.create_map(*(F.lit(item) for pair in values for item in pair))
    return F.try_element_at(lookup_map, F.col(column))


def _fit_ngram_models(sample: DataFrame, order: int) -> dict[str, list[NgramLevel]]:
    def count_ngrams(batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for lang in pc.unique(chunk["label"]):
                lang_texts = chunk["text"].filter(pc.equal(chunk["label"], lang))
                ngrams, ngram_ids, _ = _extract_ngrams(lang_texts.to_pylist(), order)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(lang, len(ngrams)),
                        "gram": pa.array(
                            ngrams.view(f"<U{order}").ravel(), pa.string()
                        ),
                        "count": np.bincount(ngram_ids),
                    }
                )

    partial_counts = sample.mapInArrow(
        count_ngrams, "label string, gram string, count long"
    )
    totals = partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    return {
        lang: fit_kneser_ney(
            rows["gram"].to_numpy(f"<U{order}").view("<u4").reshape(-1, order),
            rows["count"].to_numpy(),
        )
        for lang, rows in totals.toArrow().to_pandas().groupby("label", sort=True)
    }


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Return one level per order, unigrams first, fitted from the highest-order n-gram counts.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        contexts, context_ids = np.unique(
            _ngram_keys(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        keys = _ngram_keys(ngrams)
        sort_idx = np.argsort(keys)
        probs = ((counts - discount) / totals[context_ids])[sort_idx]
        backoffs = discount * np.bincount(context_ids) / totals
        levels.append(
            NgramLevel(
                keys[sort_idx], np.append(probs, 0), contexts, np.append(backoffs, 1)
            )
        )
        _, first_idx, counts = np.unique(
            _ngram_keys(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    return levels[::-1]


def compute_ngram_probabilities(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return, per model, the probability of each n-gram's last character given its context."""
    if not ngrams.shape[1]:
        return np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    keys, first_idx, ngram_ids = np.unique(
        _ngram_keys(ngrams), return_index=True, return_inverse=True
    )
    contexts, context_ids = np.unique(
        _ngram_keys(ngrams[first_idx, :-1]), return_inverse=True
    )
    probs = compute_ngram_probabilities(models, ngrams[first_idx, 1:])
    for model_probs, levels in zip(probs, models):
        level = levels[ngrams.shape[1] - 1]
        model_probs *= level.escapes[find(level.contexts, contexts)][context_ids]
        model_probs += level.shares[find(level.grams, keys)]
    return probs[:, ngram_ids]


def _compute_surprisals(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the surprisal in bits of each n-gram's last character."""
    for start in range(0, len(models), LANGUAGE_BATCH_SIZE):
        yield from -np.log2(
            compute_ngram_probabilities(
                models[start : start + LANGUAGE_BATCH_SIZE], ngrams
            )
        )


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        keys += symbols
        keys *= GOLDEN_GAMMA
    return keys


def _extract_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the id of the one ending at each character, and text offsets."""
    normalized = normalize_texts(
        texts, lambda character: unicodedata.category(character)[0] in "LM"
    )
    padded = np.insert(
        normalized.symbols, np.repeat(normalized.bounds[:-1], order), SPACE
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    starts = concat_ranges(
        normalized.bounds[:-1] + order * np.arange(len(texts)) + 1,
        np.diff(normalized.bounds),
    )
    ngram_ids, unique_keys = pd.factorize(
        _ngram_keys(windows).take(starts), size_hint=1 << 15
    )
    ngram_starts = np.empty(len(unique_keys), np.intp)
    ngram_starts[ngram_ids] = starts
    return np.ascontiguousarray(windows[ngram_starts]), ngram_ids, normalized.bounds


def _predict_batch(chunk: pa.RecordBatch, models: dict, order: int) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    ngrams, ngram_ids, offsets = _extract_ngrams(texts, order)
    surprisals = _compute_surprisals(list(models.values()), ngrams)
    total_bits = np.array(
        [segment_sums(bits.take(ngram_ids), offsets) for bits in surprisals]
    )
    total_bits = total_bits if models else np.zeros((1, len(texts)))
    is_undetermined = np.array(
        [not (models and any(map(str.isalpha, text))) for text in texts]
    )
    best_idx = total_bits.argmin(axis=0)
    min_bits = total_bits.min(axis=0)
    lengths = np.diff(offsets)
    return pa.record_batch(
        {
            **{name: chunk[name] for name in ("doc_id", "label", "lot")},
            "lang_pred": pa.array([UNDETERMINED, *models]).take(
                np.where(is_undetermined, 0, best_idx + 1)
            ),
            "score": np.where(
                is_undetermined, 0, 1 / np.exp2(min_bits - total_bits).sum(axis=0)
            ),
            "bits": pa.array(min_bits / np.maximum(lengths, 1), mask=is_undetermined),
            "length": lengths,
        }
    )


def _is_outlier(holdout: DataFrame, false_rejection_rate: float) -> Column:
    """Flag texts with more bits per character than nearly all `holdout` texts of their language.

    The variance around a language's mean includes a term inversely proportional to text length, so
    short texts get a wider tolerance. The threshold is a quantile of the z-scores, in tenths.
    """
    means = holdout.groupBy("lang_pred").agg(F.round(F.avg("bits"), 6)).collect()
    if not means:
        return F.lit(False)
    residual = F.col("bits") - _lookup_by_language("lang_pred", means)
    inv_length = F.try_divide(F.lit(1), "length")
    coef_exprs = (
        F.round(regr_fn(residual * residual, inv_length), 6)
        for regr_fn in (F.regr_intercept, F.regr_slope)
    )
    intercept, slope = holdout.agg(*coef_exprs).first()
    stddev = F.sqrt(max(intercept or 0, 0.01) + max(slope or 0, 1.0) * inv_length)
    z_tenths = F.ceil(10 * residual / stddev)
    histogram = sorted(holdout.groupBy(z_tenths).count().collect(), reverse=True)
    tail_counts = np.cumsum([count for _, count in histogram])
    cutoff_idx = np.searchsorted(
        tail_counts[:-1], false_rejection_rate * tail_counts[-1], side="right"
    )
    return F.coalesce(
        z_tenths > max(histogram[cutoff_idx][0], 10 * MIN_STD_DEVIATIONS), F.lit(False)
    )
