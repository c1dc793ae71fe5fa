"""Language identification with a string kernel.

Similarity is measured with the normalised blended-spectrum presence kernel: the overlap between two
texts' sets of short byte n-grams, pooled across lengths and ignoring frequency. A one-vs-rest
kernel ridge regression is fitted per language on a few landmark texts (the Nystroem method), so the
linear system has one unknown per landmark.

The kernel is an inner product of presence vectors. A batch's scores ``(P @ L.T) @ A`` are therefore
computed as the single product ``P @ (L.T @ A)``, and scoring requires no shuffle.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tradeassay.llm.batches import (
    StructColumn,
    apply_arrow_udf,
    from_list_array,
    from_string_array,
    sanitised_text,
)
from tradeassay.llm.sampling import stratified_sample

UNDETERMINED = "und"

# Map ASCII digits, punctuation and symbols to spaces, since they carry little language signal.
_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))
# Multiplicative hashing constant: an odd number close to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
# Regression targets are 0 and 1. This scale turns a margin of 0.5 into odds of about 50 to 1.
_SOFTMAX_SCALE = 8.0
# Presence vectors are dense, so keep batches small to limit memory use.
_BATCH_ROWS = 64


@dataclass(frozen=True)
class StringKernelConfig:
    """Kernel and training hyperparameters.

    N-grams of 1 to ``longest_gram`` bytes are hashed into ``2**hash_bits`` buckets. The model is
    fitted on at most ``max_training_rows`` whole documents, sampled evenly across languages, of
    which ``landmarks`` form the basis. Increase the bucket, row and landmark counts to support
    dozens of languages.
    """

    longest_gram: int = 4
    hash_bits: int = 15
    landmarks: int = 256
    ridge: float = 0.01
    max_training_rows: int = 8000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of n-gram weights per language."""

    kernel: StringKernelConfig
    languages: tuple[str, ...]
    weights: np.ndarray


def fit(
    docs: DataFrame, kernel: StringKernelConfig = StringKernelConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; ``doc_id`` is used only for sampling.

    Rows with no id, no language or no letters are ignored. If no rows remain, the returned model
    has no languages.
    """
    labelled = docs.select("doc_id", "text", col("lang").cast("string").alias("label"))
    labelled = labelled.filter(col("label") != UNDETERMINED)
    sample = stratified_sample(labelled, labelled, kernel.max_training_rows).filter(
        _has_letter()
    )
    landmarks = _select_landmarks(sample, kernel)
    if not len(landmarks):
        return LanguageModel(kernel, (), landmarks.T)

    broadcast_landmarks = docs.sparkSession.sparkContext.broadcast(landmarks)
    compute_similarity = partial(_compute_kernel_rows, kernel, broadcast_landmarks)
    kernel_rows = apply_arrow_udf(
        compute_similarity,
        "similarity array<float>",
        sanitised_text(),
        max_rows=_BATCH_ROWS,
    )
    table = kernel_rows.added_to(sample).select("draw", "label", "similarity").toArrow()
    broadcast_landmarks.unpersist()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    similarity = (
        from_list_array(table["similarity"])[1]
        .reshape(len(table), -1)
        .astype(np.float64)
    )
    languages, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)

    normal_matrix = similarity.T @ similarity + kernel.ridge * (landmarks @ landmarks.T)
    targets = similarity.T @ np.eye(len(languages))[label_indices]
    coefficients = np.linalg.lstsq(normal_matrix, targets, rcond=1e-10)[0].astype(
        np.float32
    )
    return LanguageModel(
        kernel, tuple(languages), _quantise_weights(landmarks.T @ coefficients)
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using only the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    existing columns with the output names are replaced.
    """
    return _prediction_struct(model).added_to(docs)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a language score of at least ``min_score``, leaving all columns unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    return docs.filter(
        _has_letter() & (_prediction_struct(model)["score"] >= min_score)
    )


def ngram_presence_matrix(texts: pa.Array, kernel: StringKernelConfig) -> np.ndarray:
    """Build a binary matrix of hashed, lowercased n-grams with one row per text."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    offsets, data = from_string_array(padded)
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8).astype(np.uint32)
    presence = np.zeros((len(texts), 2**kernel.hash_bits), np.float32)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for shift in range(kernel.longest_gram):
        hashes = (hashes[:-1] + letters[shift:]) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - kernel.hash_bits)).astype(np.intp)
        for row, start, end in zip(
            presence, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            row[buckets[start : max(end - shift, start)]] = 1
    return presence


def _has_letter() -> Column:
    return sanitised_text().rlike(r"\p{L}")


def _l2_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(presence.sum(axis=1, keepdims=True))


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    """Quantise weights so that float32 sums are exact and scores do not depend on batching."""
    step = 2.0 ** (np.frexp(np.abs(weights).sum(axis=0).max())[1] - 23)
    return (np.round(weights / step) * step).astype(np.float32)


def _select_landmarks(sample: DataFrame, kernel: StringKernelConfig) -> np.ndarray:
    """Return unit presence vectors for the first sampled texts, collecting only packed bits."""

    def pack_presence_bits(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                bits.tobytes()
                for bits in np.packbits(
                    ngram_presence_matrix(texts, kernel) > 0, axis=1
                )
            ]
        ]

    landmark_docs = sample.orderBy("draw", "label").limit(kernel.landmarks)
    packed = apply_arrow_udf(
        pack_presence_bits, "bits binary", sanitised_text(), max_rows=_BATCH_ROWS
    ).added_to(landmark_docs)
    unique_bitmaps = sorted(
        {bytes(row.bits) for row in packed.select("bits").collect()}
    )
    bits = np.unpackbits(np.frombuffer(b"".join(unique_bitmaps), np.uint8))
    vectors = bits.reshape(-1, 2**kernel.hash_bits).astype(np.float32)
    vectors /= _l2_norms(vectors)
    return vectors


def _compute_kernel_rows(
    kernel: StringKernelConfig, landmarks: Broadcast, texts: pa.Array
) -> list:
    presence = ngram_presence_matrix(texts, kernel)
    return [list(presence @ landmarks.value.T / _l2_norms(presence))]


def _prediction_struct(model: LanguageModel) -> StructColumn:
    schema = "lang_pred string, score double"
    return apply_arrow_udf(
        partial(_predict, model), schema, sanitised_text(), max_rows=_BATCH_ROWS
    )


def _predict(model: LanguageModel, texts: pa.Array) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    presence = ngram_presence_matrix(texts, model.kernel)
    raw_scores = (presence @ model.weights / _l2_norms(presence)).astype(np.float64)
    exp_scores = np.exp(
        _SOFTMAX_SCALE * (raw_scores - raw_scores.max(axis=1, keepdims=True))
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predictions = np.array(model.languages, object)[raw_scores.argmax(axis=1)]
    return np.where(has_letter, predictions, UNDETERMINED), has_letter / exp_scores.sum(
        axis=1
    )
