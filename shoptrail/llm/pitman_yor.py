"""Hierarchical Pitman-Yor bigram model (Teh 2006), fitted on a full corpus by Gibbs sampling.

In the Chinese restaurant process, each context word has a restaurant whose customers are the words
that follow it. Each table adds a customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word.

Given an auxiliary gamma variable per restaurant and a sample of the parent distribution, bigram
table counts are independent. Each sweep therefore runs in two steps, both parallel over partitions
(the `shelf` column): sample the bigram table counts, then aggregate them by word and resample the
parent table counts and auxiliary variables. Singleton bigrams always have one table and are skipped.
A token's probability is the mean of its predictive probabilities over the post-burn-in samples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.values import sum_columns, total
from shoptrail.llm.arrays import (
    from_binary,
    mix64,
    encode_varints,
    segment_sums,
    to_binary,
    decode_varints,
)
from shoptrail.llm.bigrams import (
    BigramCounts,
    BigramPartitioner,
    count_bigrams,
    encode_pairs,
    decode_pairs,
    sum_by_index,
    estimate_text_bytes,
)
from shoptrail.llm.exchange import RequestHandler, cleanup_shuffle_files, cogroup_lookup
from shoptrail.llm.seating import sample_table_counts
from shoptrail.llm.stored import load_artifact, store
from shoptrail.llm.texts import CACHE_BYTES, iter_chunks, select_texts
from shoptrail.operators.joins import explode_range
from shoptrail.sources.frames import create_small_dataframe
from shoptrail.sources.scratch import staged, materialize_result

TABLE_COUNTS_SCHEMA = "shelf int, origin int, codes binary, tables binary"
SWEEP_SCHEMA = "shelf int, origin int, offers binary, seating binary, customers long, tables long, mass long"
MODEL_SCHEMA = "shelf int, contexts binary, words binary, facts binary"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, unigram_score double, score double, repeats long"


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters, plus the partitioner and seed for reproducible sampling."""

    shelving: BigramPartitioner
    discount: float
    parent_discount: float
    strength: float
    base: float
    seed: int

    def random(self, step: int, sweep: int, partition_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, step, sweep, partition_id])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted Pitman-Yor bigram language model.

    Attributes:
        stock: Encoded model statistics, partitioned by `shelf`. For a bigram, `facts` holds its count
            and its table count summed over the samples. Words use negative partition ids, from -1
            down. For a word, `facts` holds its count and three values per sample, each stored as
            the count minus the value: context tables, parent customers and parent tables.
        parents: The parent restaurant's total customer and table counts for each sample.
        tokens: The number of training tokens.
    """

    prior: PitmanYorPrior
    stock: DataFrame
    parents: np.ndarray
    tokens: int
    task_tokens: int

    def save(self, path: str) -> None:
        """Save the model for other Spark applications; until then it exists only in scratch space."""
        grid_size = self.prior.shelving.side
        frequent_words = self.prior.shelving.frequent.value
        metadata = {
            "parents": self.parents,
            "tokens": self.tokens,
            "task_tokens": self.task_tokens,
        }
        prior = vars(self.prior) | {
            "shelving": {"side": grid_size, "frequent": frequent_words}
        }
        store(path, "stock", self.stock, metadata | {"prior": prior})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        model_df, metadata = load_artifact(spark, path, "stock")
        partitioner_config = metadata["prior"].pop("shelving")
        frequent_words = spark.sparkContext.broadcast(
            np.array(partitioner_config["frequent"], np.uint64)
        )
        prior = PitmanYorPrior(
            BigramPartitioner(partitioner_config["side"], frequent_words),
            **metadata["prior"],
        )
        return cls(
            prior,
            model_df,
            np.array(metadata["parents"]),
            metadata["tokens"],
            metadata["task_tokens"],
        )


def fit_language_model(
    documents: DataFrame,
    burn_in: int = 4,
    samples: int = 3,
    strength: float = 1.0,
    seed: int = 0,
    task_tokens: int = 1_200_000,
) -> LanguageModel:
    """Fit the model on all words in the `text` column, plus one end token per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty, and rows
    are not deduplicated. Discounts are estimated from the words and bigrams seen once and twice.

    Args:
        burn_in: Number of sweeps to discard before the first sample. Must be at least 1.
        samples: Number of Gibbs samples to average over.
        strength: Concentration parameter shared by all restaurants.
        task_tokens: Approximate maximum number of tokens a task holds in memory.
    """
    if min(burn_in, samples) < 1 or strength <= 0:
        raise ValueError("need a sweep of burn-in, a sample and a positive strength")
    counts = count_bigrams(select_texts(documents).select("text"), task_tokens)
    discounts = map(_estimate_discount, (counts.rare_pairs, counts.rare_words))
    prior = PitmanYorPrior(
        counts.shelving, *discounts, strength, 1 / (counts.vocabulary + 1), seed
    )
    spark, parent_totals = documents.sparkSession, []

    def run_sampler() -> DataFrame:
        aux_vars, word_states, totals = zip(
            *islice(_run_gibbs_sweeps(counts, prior), burn_in, burn_in + samples)
        )
        parent_totals.extend(totals)
        aux_vars = reduce(DataFrame.union, aux_vars)
        word_states = reduce(DataFrame.union, word_states)
        return _partition_samples(counts, aux_vars, word_states, prior)

    singletons = counts.pairs.selectExpr(
        "shelf", "lone_contexts AS contexts", "lone_words AS words"
    )
    model_df = materialize_result(spark, run_sampler).unionByName(
        singletons, allowMissingColumns=True
    )
    cleanup_shuffle_files(spark)
    return LanguageModel(
        prior, model_df, np.array(parent_totals), counts.tokens, task_tokens
    )


def score_texts(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """Score every row, including duplicates and null ids. Null or blank text is one end token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `unigram_score` (log10
    probability under an add-one smoothed unigram baseline), `score` (log10 probability under the
    model) and `perplexity`. Both scores are 0 if the model was fitted on empty input.

    Each block of texts looks up only its distinct words and bigrams in the model partitions, which
    avoids broadcasting the model and prevents hot keys.
    """
    prior = model.prior
    parent_totals = model.parents
    train_tokens = model.tokens
    partitioner = prior.shelving
    texts = select_texts(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 6)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / estimate_text_bytes(model.task_tokens))

    def encode_batches(batches):
        encoder = partitioner.encoder()
        for chunk in iter_chunks(batches, CACHE_BYTES):
            rows = chunk.drop_columns("text").append_column(
                "codes", encode_varints(*encoder(chunk["text"]))
            )
            row_counts = (
                pa.table(rows)
                .group_by(rows.schema.names)
                .aggregate([([], "count_all")])
            )
            yield from row_counts.rename_columns({"count_all": "repeats"}).to_batches()

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    encoded_df = texts.withColumn("block", block_id).mapInArrow(
        encode_batches, "doc_id long, block long, codes binary, repeats long"
    )
    deduplicated_df = (
        encoded_df.repartition("block")
        .groupBy("block", "doc_id", "codes")
        .agg(*sum_columns("repeats"))
    )
    by_block = deduplicated_df.groupBy("block")
    requests = by_block.applyInArrow(
        lambda rows: _build_lookup_requests(rows, partitioner),
        "shelf int, contexts binary, words binary, block long",
    )
    # Replicate each model partition when the input is much larger than the training corpus.
    num_replicas = max(1, round(num_blocks / partitioner.side**2))
    responses = cogroup_lookup(
        model.stock.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        ),
        requests.withColumn("copy", F.col("block") % num_replicas),
        ["shelf", "copy"],
        lambda model_partition: _make_lookup_handler(
            model_partition, len(parent_totals)
        ),
        "block long, shelf int, facts binary",
    )
    scores = by_block.cogroup(responses.groupBy("block")).applyInArrow(
        lambda rows, stats: _compute_scores(
            rows, stats, prior, parent_totals, train_tokens
        ),
        SCORE_SCHEMA,
    )
    scores = explode_range(scores, F.lit(1), F.col("repeats"), "repeat").drop(
        "repeat", "repeats"
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def _estimate_discount(rare: tuple[int, int]) -> float:
    num_singletons, num_doubletons = rare
    return min(
        max((num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2), 0.1), 0.95
    )


def _group_repeated_pairs(counts: BigramCounts):
    return counts.pairs.select("shelf", "contexts", "words", "counts").groupBy("shelf")


def _run_gibbs_sweeps(
    counts: BigramCounts, prior: PitmanYorPrior
) -> Iterator[tuple[DataFrame, DataFrame, tuple]]:
    """Yield each sweep's input auxiliary variables, per-word sampler states and parent totals."""
    spark = counts.pairs.sparkSession
    rng = np.random.default_rng(prior.seed)
    aux_vars = create_small_dataframe(spark, [], "shelf int")
    parent_tables = counts.vocabulary
    for sweep in count():
        cleanup_shuffle_files(spark)
        parent_aux = prior.parent_discount * rng.gamma(
            prior.strength / prior.parent_discount + parent_tables
        )
        pair_groups = _group_repeated_pairs(counts).cogroup(aux_vars.groupBy("shelf"))
        table_counts = pair_groups.applyInArrow(
            lambda pairs, aux: _emit_table_counts(pairs, aux, prior),
            TABLE_COUNTS_SCHEMA,
        )
        word_groups = counts.words.groupBy("shelf").cogroup(
            table_counts.groupBy("shelf")
        )
        sweep_df = word_groups.applyInArrow(
            lambda words, partial_counts: _sample_word_tables(
                words, partial_counts, prior, sweep, parent_aux
            ),
            SWEEP_SCHEMA,
        )
        sweep_df = staged(sweep_df).withColumn("sweep", F.lit(sweep))
        parent_customers, parent_tables, mass = sweep_df.agg(
            *map(total, ("customers", "tables", "mass"))
        ).first()
        word_states = sweep_df.where("seating IS NOT NULL").select(
            "shelf", "sweep", "seating"
        )
        yield aux_vars, word_states, (parent_customers, parent_tables)

        # Allocate the parent's new-table mass to words by its expectation, the base distribution.
        new_table_mass = rng.gamma(
            prior.strength + prior.parent_discount * parent_tables
        )
        mass_columns = {
            "floor": F.lit(new_table_mass * prior.base),
            "mass": F.lit(mass / 1000 + new_table_mass),
        }
        aux_vars = sweep_df.where("offers IS NOT NULL").select(
            "shelf", "origin", "offers", "sweep"
        )
        aux_vars = aux_vars.withColumns(mass_columns)


def _sample_pair_tables(pairs: pa.Table, aux_vars: pa.Table, prior: PitmanYorPrior):
    """Return words and table counts for a partition's repeated bigrams, given one sweep's `aux_vars`."""
    words = prior.shelving.deal_words(np.concatenate(decode_pairs(pairs)))
    customer_counts = decode_varints(pairs["counts"])[0]
    if not len(aux_vars):
        return words, np.round(customer_counts**prior.discount).astype(np.int64)
    (params,) = aux_vars.select(["shelf", "sweep", "floor", "mass"])[:1].to_pylist()
    aux_values = from_binary(aux_vars.sort_by("origin")["offers"], np.float32)[
        0
    ].astype(np.float64)
    context_idx, word_idx = np.split(words.index, 2)
    new_table_weights = (
        aux_values[::2][context_idx]
        * (aux_values[1::2][word_idx] + params["floor"])
        / params["mass"]
    )
    rng = prior.random(0, params["sweep"], params["shelf"])
    return words, sample_table_counts(
        customer_counts, new_table_weights, prior.discount, rng
    )


def _emit_table_counts(
    pairs: pa.Table, aux_vars: pa.Table, prior: PitmanYorPrior
) -> pa.Table:
    """Emit each word's partial table counts, as context and as next word, keyed by word partition."""
    words, table_counts = _sample_pair_tables(pairs, aux_vars, prior)
    tables_by_word = [
        sum_by_index(index, table_counts, len(words.keys))
        for index in np.split(words.index, 2)
    ]
    return pa.table(
        {
            "shelf": words.shelves,
            "origin": pa.repeat(pairs["shelf"][0], len(words.shelves)),
            "codes": encode_varints(words.keys, words.bounds, rising=True),
            "tables": encode_varints(
                np.column_stack(tables_by_word).ravel(), 2 * words.bounds
            ),
        }
    )


def _sample_word_tables(
    words: pa.Table,
    partial_counts: pa.Table,
    prior: PitmanYorPrior,
    sweep: int,
    parent_aux: float,
) -> pa.Table:
    """Resample a word partition's parent tables and emit new auxiliary variables per source partition."""
    codes = decode_varints(words["codes"], rising=True)[0]
    counts, context_tables, parent_customers = (
        decode_varints(words["tallies"])[0].reshape(-1, 3).T
    )
    partial_codes, offsets = decode_varints(partial_counts["codes"], rising=True)
    word_idx = np.searchsorted(codes, partial_codes)
    partial_tables = decode_varints(partial_counts["tables"])[0]
    context_tables = context_tables + sum_by_index(
        word_idx, partial_tables[::2], len(codes)
    )
    parent_customers = parent_customers + sum_by_index(
        word_idx, partial_tables[1::2], len(codes)
    )

    rng = prior.random(1, sweep, words["shelf"][0].as_py())
    new_table_weights = np.full(len(codes), parent_aux * prior.base)
    parent_tables = sample_table_counts(
        parent_customers, new_table_weights, prior.parent_discount, rng
    )
    context_aux = prior.discount * rng.gamma(
        prior.strength / prior.discount + context_tables
    )
    parent_weights = rng.gamma(parent_customers - prior.parent_discount * parent_tables)
    aux_vars = np.column_stack([context_aux, parent_weights]).astype(np.float32)[
        word_idx
    ]
    count_deltas = counts[:, None] - np.column_stack(
        [context_tables, parent_customers, parent_tables]
    )
    responses = {
        "shelf": partial_counts["origin"],
        "origin": partial_counts["shelf"],
        "offers": to_binary(aux_vars.ravel(), 2 * offsets),
    }
    # Store the mass as integer thousandths so that its sum does not depend on partition order.
    summary = {
        "shelf": words["shelf"],
        "seating": encode_varints(count_deltas.ravel()),
        "customers": [parent_customers.sum()],
        "tables": [parent_tables.sum()],
        "mass": [round(1000 * parent_weights.sum())],
    }
    return pa.concat_tables(
        [pa.table(responses), pa.table(summary)], promote_options="default"
    )


def _partition_samples(
    counts: BigramCounts,
    aux_vars: DataFrame,
    word_states: DataFrame,
    prior: PitmanYorPrior,
) -> DataFrame:
    """Pack samples into model partitions, recomputing bigram tables from the same `aux_vars` and seeds."""

    def build_pair_stats(pairs: pa.Table, partition_aux: pa.Table) -> pa.Table:
        customer_counts = decode_varints(pairs["counts"])[0]
        aux_by_sweep = (
            partition_aux.filter(pc.equal(partition_aux["sweep"], sweep))
            for sweep in pc.unique(partition_aux["sweep"])
        )
        table_counts = sum(
            (_sample_pair_tables(pairs, aux, prior)[1] for aux in aux_by_sweep),
            0 * customer_counts,
        )
        stats = encode_varints(np.column_stack([customer_counts, table_counts]).ravel())
        return pairs.drop_columns("counts").append_column("facts", stats)

    def build_word_stats(words: pa.Table, partition_states: pa.Table) -> pa.Table:
        word_counts = decode_varints(words["tallies"])[0][::3]
        count_deltas = decode_varints(partition_states.sort_by("sweep")["seating"])[
            0
        ].reshape(len(partition_states), -1, 3)
        return pa.table(
            {
                "shelf": pc.bit_wise_not(words["shelf"]),
                "contexts": words["codes"],
                "words": encode_varints(0 * word_counts),
                "facts": encode_varints(
                    np.column_stack([word_counts, *count_deltas]).ravel()
                ),
            }
        )

    pair_stats = (
        _group_repeated_pairs(counts)
        .cogroup(aux_vars.groupBy("shelf"))
        .applyInArrow(build_pair_stats, MODEL_SCHEMA)
    )
    word_groups = counts.words.groupBy("shelf").cogroup(word_states.groupBy("shelf"))
    return pair_stats.union(word_groups.applyInArrow(build_word_stats, MODEL_SCHEMA))


def _build_lookup_requests(rows: pa.Table, partitioner: BigramPartitioner) -> pa.Table:
    words = partitioner.deal_words(decode_varints(rows["codes"])[0])
    word_requests = {
        "shelf": ~words.shelves,
        "contexts": encode_varints(words.keys, words.bounds, rising=True),
        "words": encode_varints(0 * words.keys, words.bounds),
    }
    pair_requests = encode_pairs(words, partitioner.deal_pairs(words))
    requests = pa.concat_tables([pa.table(word_requests), pa.table(pair_requests)])
    return requests.append_column("block", pa.repeat(rows["block"][0], len(requests)))


def _make_lookup_handler(model_partition: pa.Table, samples: int) -> RequestHandler:
    """Build a statistics lookup handler. Unknown keys get zeros; singleton bigrams get one table."""

    def compute_lookup_keys(rows) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = decode_varints(rows["words"])
        return (
            mix64(decode_varints(rows["contexts"], rising=True)[0])
            + words.view(np.uint64),
            offsets,
        )

    sampled, singletons = (
        model_partition.filter(predicate(model_partition["facts"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    key_index = pd.Index(
        np.concatenate(
            [compute_lookup_keys(sampled)[0], compute_lookup_keys(singletons)[0]]
        )
    )
    sampled_stats = decode_varints(sampled["facts"])[0]

    def handle_requests(requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_word_lookup = requests["shelf"][0].as_py() < 0
        defaults = (
            [[0] * (1 + 3 * samples)] if is_word_lookup else [[1, samples], [0, 0]]
        )
        width = len(defaults[0])
        stats = np.vstack([sampled_stats.reshape(-1, width), defaults])
        encoded_stats = encode_varints(stats.ravel(), width * np.arange(len(stats) + 1))
        for chunk in iter_chunks([requests], CACHE_BYTES, "words"):
            keys, offsets = compute_lookup_keys(chunk)
            row_idx = key_index.get_indexer(keys)
            row_idx = np.where(
                row_idx < 0,
                len(stats) - 1,
                np.minimum(row_idx, len(sampled_stats) // width),
            )
            responses = pc.binary_join(
                pa.ListArray.from_arrays(offsets, encoded_stats.take(row_idx)), b""
            )
            yield chunk.select(["block", "shelf"]).append_column("facts", responses)

    return handle_requests


def _compute_scores(
    rows: pa.Table,
    responses: pa.Table,
    prior: PitmanYorPrior,
    parent_totals: np.ndarray,
    train_tokens: int,
) -> pa.Table:
    codes, offsets = decode_varints(rows["codes"])
    word_responses = responses.filter(pc.field("shelf") < 0).sort_by(
        [("shelf", "descending")]
    )
    pair_responses = responses.filter(pc.field("shelf") >= 0).sort_by("shelf")
    words = prior.shelving.deal_words(codes)
    customer_counts, table_counts = (
        decode_varints(pair_responses["facts"])[0].reshape(-1, 2).T
    )
    discounted_counts = (
        customer_counts - prior.discount / len(parent_totals) * table_counts
    )

    # The per-word arrays derived below have one column per Gibbs sample.
    word_stats = decode_varints(word_responses["facts"])[0].reshape(
        -1, 1 + 3 * len(parent_totals)
    )
    counts = word_stats[:, :1]
    context_tables, customer_counts, table_counts = (
        counts - word_stats[:, start::3] for start in (1, 2, 3)
    )
    total_customers, total_tables = parent_totals.T
    base_mass = (prior.strength + prior.parent_discount * total_tables) * prior.base
    parent_probs = (
        customer_counts - prior.parent_discount * table_counts + base_mass
    ) / (prior.strength + total_customers)
    backoff_weights = (prior.strength + prior.discount * context_tables) / len(
        parent_totals
    )

    word_idx, counts = words.index.astype(np.intp), counts.ravel()
    context_idx = np.roll(word_idx, 1)
    token_probs = np.einsum(
        "ij,ij->i",
        backoff_weights.take(context_idx, axis=0),
        parent_probs.take(word_idx, axis=0),
    )
    token_probs += discounted_counts.take(prior.shelving.deal_pairs(words).index)
    token_probs /= (prior.strength + counts).take(context_idx)
    unigram_log_probs = np.log10((counts + 1) / (train_tokens + round(1 / prior.base)))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums((counts > 0).take(word_idx), offsets),
            "unigram_score": segment_sums(unigram_log_probs.take(word_idx), offsets),
            "score": segment_sums(np.log10(token_probs), offsets),
            "repeats": rows["repeats"],
        }
    )
