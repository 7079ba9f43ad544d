"""Language identification using error-correcting output codes.

Each language is assigned a codeword of +1 and -1 bits. For each bit, a binary classifier over hashed
byte n-grams separates the +1 languages from the -1 languages. The prediction is the language whose
codeword is nearest to the classifier outputs under loss-weighted decoding (Escalera, Pujol and Radeva,
2008), which tolerates a few bit errors. A prediction is ambiguous if another codeword is nearly as close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import column
from exitcast.llm.batches import make_batched_udf, sanitize_text
from exitcast.llm.sampling import balanced_sample, collect_examples

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 18
MAX_CODE_BITS = 31
# Smoothing term added to every n-gram's observed probability in every language.
FLOOR_PROBABILITY = 2e-6
NGRAMS_PER_BATCH = 1 << 16
MIN_SCORE = 0.5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_RESULT_SCHEMA = "struct<lang_pred:string,score:double,ambiguous:boolean>"


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language: exhaustive for few languages, otherwise a well-separated random code."""
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= MAX_CODE_BITS:
        return (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        ) * 2 - 1
    balanced_code = np.tile(np.resize([1, -1], n_languages)[:, None], MAX_CODE_BITS)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the normalized text's byte n-grams in bounded batches."""
    text_bytes = np.frombuffer(
        b" %s " % b" ".join(text.translate(_LETTERS_ONLY).split()), np.uint8
    )
    ngrams = text_bytes.astype(np.uint32)
    for order in range(1, MAX_NGRAM_ORDER + 1):
        for start in range(0, len(ngrams), NGRAMS_PER_BATCH):
            yield ngrams[
                start : start + NGRAMS_PER_BATCH
            ] * _HASH_MULTIPLIER >> np.uint32(32 - BUCKET_BITS)
        ngrams = ngrams[:-1] << np.uint32(8) | text_bytes[order:]


def _bit_margins(weights: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Return the log-odds of +1 for each text and code bit."""
    margins = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(NGRAMS_PER_BATCH, np.float32)
    for row, text in enumerate(texts):
        for buckets in _ngram_buckets(text):
            margins[row] += ones[: len(buckets)] @ weights.take(buckets, axis=0)
    return margins


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the codewords, per-bit n-gram weights and per-language bit reliability weights."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and softmax score for each row of bit margins."""
        distances = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        distances += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        similarities = np.exp(
            (distances.min(axis=1, keepdims=True) - distances) * self.code.shape[1]
        )
        return distances.argmin(axis=1), 1 / similarities.sum(axis=1)

    def predict(self, texts: pa.Array, min_score: float = MIN_SCORE) -> pa.StructArray:
        """Return the predicted language, score and ambiguity flag for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            margins = _bit_margins(
                self.weights, _to_lowercase_bytes(texts.filter(has_letter))
            )
            language_ids, scores[has_letter] = self.decode(margins)
            labels[has_letter] = np.array(self.languages, object)[language_ids]
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(scores <= min_score),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = 4_000,
    max_chars: int = 50_000,
) -> LanguageModel:
    """Fit one naive Bayes classifier per bit on a sample of labelled documents that contain a letter.

    The sample has at most ``max_examples`` distinct texts, balanced across languages. Texts longer
    than ``max_chars`` are truncated to that length, starting at the first letter. If no documents
    qualify, the model has no languages.
    """
    examples = docs.select(
        sanitize_text(text).alias("text"), column(lang).cast("string").alias("label")
    )
    offset = F.when(
        F.length("text") > max_chars,
        F.length(F.regexp_extract("text", r"\A\P{L}*+", 0)),
    ).otherwise(0)
    valid_df = examples.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "text", F.substring("text", offset + 1, max_chars)
    )
    texts, labels = collect_examples(balanced_sample(valid_df, "text", max_examples)[0])
    languages, language_ids = np.unique(np.array(labels, object), return_inverse=True)
    texts = _to_lowercase_bytes(texts)
    code = generate_codewords(len(languages))

    ngram_freqs = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    for language_id, example in zip(language_ids, texts, strict=True):
        for buckets in _ngram_buckets(example):
            np.add.at(ngram_freqs[language_id], buckets, np.float32(1))
    ngram_freqs /= ngram_freqs.sum(axis=1, keepdims=True)
    pos_probs, neg_probs = (
        ngram_freqs.T @ (mask / mask.sum(axis=0)).astype(np.float32)
        for mask in (code > 0, code < 0)
    )
    # Scale down the weights because overlapping n-grams share letters and are not independent evidence.
    weights = np.log(
        (pos_probs + FLOOR_PROBABILITY) / (neg_probs + FLOOR_PROBABILITY)
    ) / np.float32(MAX_NGRAM_ORDER**2)

    reliability = np.ones(code.shape)
    np.add.at(
        reliability, language_ids, _bit_margins(weights, texts) * code[language_ids] > 0
    )
    return LanguageModel(
        list(languages),
        code,
        weights,
        reliability / reliability.sum(axis=1, keepdims=True),
    )


def _make_prediction_udf(model: LanguageModel, min_score: float) -> Callable:
    return make_batched_udf(
        lambda texts: model.predict(texts, min_score), _RESULT_SCHEMA
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    key: str = "doc_id",
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``key``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each input row, without a shuffle.

    A prediction is ambiguous unless its score exceeds ``min_score``. Ties are broken alphabetically
    by language. Null texts and texts without letters get 'und' with score 0, as do all texts if the
    model has no languages. Long texts are not truncated. Null keys and duplicate rows are preserved,
    and empty input produces empty output.
    """
    predictions = docs.select(
        column(key).alias("key"),
        _make_prediction_udf(model, min_score)(sanitize_text(text)).alias("found"),
    )
    return predictions.select(F.col("key").alias(key), "found.*")


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving all columns of ``docs``."""
    return docs.where(
        ~_make_prediction_udf(model, min_score)(sanitize_text(text))["ambiguous"]
    )
