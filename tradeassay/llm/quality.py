"""Document quality scoring with a factorisation machine.

Each document is a sparse vector of text statistics, hashed metadata and hashed words. The model has
a linear weight per feature and an interaction weight per feature pair, given by the inner product
of two latent factor vectors (Rendle, 2010). The pairwise interactions are summed in time linear in
the document's feature count:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2

Features are always extracted on the executors, from the full text. Scoring requires no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tradeassay.functions.columns import named
from tradeassay.llm.batches import (
    to_list_array,
    apply_arrow_udf,
    from_list_array,
    from_string_array,
    sanitised_text,
)
from tradeassay.llm.sampling import stratified_sample
from tradeassay.llm.shingles import distinct_ngrams
from tradeassay.llm.words import BY_WHITE_SPACE, TokenizedBatch, split_words

# Character classes whose relative frequencies are included in the text statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
# The other five statistics are word count, mean word length and three repetition ratios.
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 5
_METADATA_BUCKETS = 256
_WORD_FEATURE_OFFSET = _NUM_STATISTICS + _METADATA_BUCKETS
_MINI_BATCH_SIZE = 128
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class FactorisationMachineConfig:
    """Model size and training hyperparameters.

    Training uses at most ``max_training_rows`` documents, half from each class, reweighted to the
    original class distribution. A document of any length has at most one feature per bucket, so
    ``max_training_rows`` and ``word_buckets`` bound memory usage during training.
    """

    word_buckets: int = 4096
    rank: int = 8
    max_training_rows: int = 8000
    steps: int = 300
    learning_rate: float = 0.05
    penalty: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine whose parameters apply to centred and scaled features."""

    metadata: tuple[str, ...]
    centres: np.ndarray
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


class SparseFeatures(NamedTuple):
    """A CSR feature matrix with no empty rows. Row ``i`` starts at offset ``bounds[i]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    settings: FactorisationMachineConfig = FactorisationMachineConfig(),
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` (0 or 1) from ``text`` and the ``metadata`` columns.

    Metadata is categorical, with null as its own category. Labels are joined on ``doc_id``; invalid
    and unmatched labels are ignored. Duplicate labels count once, and conflicting labels both
    count. With no labels, the model scores every document 0.5.
    """
    int_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    inputs = docs.select("doc_id", struct(*_input_columns(metadata)).alias("inputs"))
    sample = stratified_sample(
        inputs, int_labels.filter("label IN (0, 1)"), settings.max_training_rows
    )

    def extract_features(batch: pa.StructArray) -> tuple[pa.Array, pa.Array]:
        offsets, columns, values = features(settings.word_buckets, *batch.flatten())
        return to_list_array(offsets, columns), to_list_array(offsets, values)

    sparse_features = apply_arrow_udf(
        extract_features, "columns array<int>, values array<float>", col("inputs")
    )
    table = sparse_features.added_to(sample).drop("inputs").toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    return _train_model(table, tuple(metadata), settings)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, from ``text`` and the model's metadata columns.

    Null text is scored using the statistics of an empty string. All rows are preserved, including
    duplicates. An existing ``score`` column is replaced.
    """
    scores = apply_arrow_udf(
        partial(_score_batch, model), "score double", *_input_columns(model.metadata)
    )
    return scores.added_to(docs)


def features(word_buckets: int, texts: pa.Array, *metadata: pa.Array) -> SparseFeatures:
    """Extract text statistics, one-hot hashed metadata and unit-norm hashed word frequencies."""
    words = split_words(texts, BY_WHITE_SPACE)
    num_features = _WORD_FEATURE_OFFSET + word_buckets
    row_offsets = np.arange(len(texts)) * num_features
    buckets = ((words.hashes >> 32) % word_buckets).astype(np.int64)
    flat_indices = [
        np.add.outer(row_offsets, np.arange(_NUM_STATISTICS)).ravel(),
        *(
            row_offsets + _NUM_STATISTICS + hashes.to_numpy() % _METADATA_BUCKETS
            for hashes in metadata
        ),
        np.repeat(row_offsets + _WORD_FEATURE_OFFSET, words.counts) + buckets,
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, num_features)
    frequencies = np.where(
        columns >= _WORD_FEATURE_OFFSET, counts / np.maximum(words.counts, 1)[rows], 1
    )
    values = np.sqrt(frequencies).astype(np.float32)
    values[columns < _NUM_STATISTICS] = _compute_text_statistics(texts, words).ravel()
    return SparseFeatures(
        np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values
    )


def margins(model: QualityModel, rows: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of standardised rows and their ``v_i x_i`` sums, shaped (rank, rows)."""
    starts = rows.bounds[:-1]
    columns = rows.columns
    values = rows.values
    factor_sums = np.add.reduceat(
        model.factors.take(columns, axis=1) * values, starts, axis=1
    )
    squared_terms = np.square(model.factors).sum(axis=0)[columns] * values
    unary_terms = np.add.reduceat(
        (model.weights[columns] - squared_terms / 2) * values, starts
    )
    return model.bias + unary_terms + sum(np.square(factor_sums)) / 2, factor_sums


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    metadata_hashes = (
        xxhash64(lit(name), named(name).cast("string")) for name in metadata
    )
    return [sanitised_text(), *metadata_hashes]


def _compute_text_statistics(texts: pa.Array, words: TokenizedBatch) -> np.ndarray:
    offsets, data = from_string_array(texts)
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts, 1)
    ratios = []
    for char_class in _CHARACTER_CLASSES:
        class_mask = data.translate(
            bytes(chr(byte) in char_class for byte in range(256))
        )
        match_positions = np.flatnonzero(np.frombuffer(class_mask, bool))
        ratios.append(np.diff(np.searchsorted(match_positions, offsets)) / byte_counts)
    bigram_starts = words.run_starts(2)
    repeated_word_rows = words.owners(
        bigram_starts[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]]
    )
    ratios.append(np.bincount(repeated_word_rows, minlength=len(texts)) / word_counts)
    duplicate_ngram_ratios = [
        1 - np.diff(distinct_ngrams(words, n)[0]) / np.maximum(word_counts - n + 1, 1)
        for n in (1, 3)
    ]
    log_lengths = np.log1p(words.counts), np.log(byte_counts / word_counts)
    return np.column_stack([*np.sqrt(ratios), *duplicate_ngram_ratios, *log_lengths])


def _standardise_features(model: QualityModel, rows: SparseFeatures) -> SparseFeatures:
    """Standardise features, applying arcsinh to statistics so outliers cannot dominate interactions."""
    scaled = (rows.values - model.centres[rows.columns]) / model.scales[rows.columns]
    is_statistic = rows.columns < _NUM_STATISTICS
    scaled[is_statistic] = np.arcsinh(scaled[is_statistic])
    return rows._replace(values=scaled)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2


def _score_batch(
    model: QualityModel, texts: pa.Array, *metadata: pa.Array
) -> list[np.ndarray]:
    rows = features(len(model.weights) - _WORD_FEATURE_OFFSET, texts, *metadata)
    return [_sigmoid(margins(model, _standardise_features(model, rows))[0])]


def _features_from_table(table: pa.Table) -> SparseFeatures:
    return SparseFeatures(
        *from_list_array(table["columns"]), from_list_array(table["values"])[1]
    )


def _train_model(
    table: pa.Table, metadata: tuple[str, ...], settings: FactorisationMachineConfig
) -> QualityModel:
    """Minimise the weighted logistic loss using Adam with linear learning rate decay."""
    num_features = _WORD_FEATURE_OFFSET + settings.word_buckets
    rng = np.random.default_rng(settings.seed)
    parameters = [
        np.zeros(shape, np.float32)
        for shape in (1, num_features, (settings.rank, num_features))
    ]
    model = QualityModel(
        metadata, np.zeros(num_features, "f4"), np.ones(num_features, "f4"), *parameters
    )
    if not len(table):
        return model
    train_features = _features_from_table(table)
    statistics = train_features.values[
        train_features.columns < _NUM_STATISTICS
    ].reshape(-1, _NUM_STATISTICS)
    model.centres[:_NUM_STATISTICS] = statistics.mean(axis=0)
    model.scales[:_NUM_STATISTICS] = statistics.std(axis=0) + 0.01
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    batches = np.array_split(
        rng.permutation(len(table)), -(-len(table) // _MINI_BATCH_SIZE)
    )
    means, variances = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step, batch_indices in zip(range(1, settings.steps + 1), cycle(batches)):
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        learning_rate *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        gradients = _compute_gradients(
            model, table.take(batch_indices), settings.penalty
        )
        for parameter, gradient, mean, variance in zip(
            parameters, gradients, means, variances
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _SMOOTHING) * (np.square(gradient) - variance)
            parameter -= learning_rate * mean / (np.sqrt(variance) + 1e-4)
    return model


def _compute_gradients(
    model: QualityModel, batch: pa.Table, l2_penalty: float
) -> tuple:
    """Return the gradients of the L2-regularised loss for the bias, weights and factors."""
    rows = _standardise_features(model, _features_from_table(batch))
    log_odds, factor_sums = margins(model, rows)
    sample_weights = batch["weight"].to_numpy()
    errors = (
        (_sigmoid(log_odds) - batch["label"].to_numpy())
        * sample_weights
        / sample_weights.sum()
    )
    row_lengths = np.diff(rows.bounds)
    entry_gradients = np.repeat(errors, row_lengths) * rows.values
    sum_by_feature = partial(np.bincount, rows.columns, minlength=len(model.weights))
    interaction_terms = np.array(
        [
            sum_by_feature(entry_gradients * np.repeat(sums, row_lengths))
            for sums in factor_sums
        ]
    )
    self_interaction_terms = (
        sum_by_feature(entry_gradients * rows.values) * model.factors
    )
    return (
        errors.sum(),
        sum_by_feature(entry_gradients) + l2_penalty * model.weights,
        interaction_terms - self_interaction_terms + l2_penalty * model.factors,
    )
