"""Score toxicity with a subsequence-kernel SVM that also detects "stuupid", "idxiot", "stu pid" and "i.d.i.o.t".

The SVM scores a short sliding window at every character offset, regardless of word boundaries. A text's
score is driven mainly by its highest-scoring window, so clean text around an insult does not dilute it.
Training examples are labelled sentences, or longer texts labelled by their most toxic sentence;
:mod:`exitcast.llm.witnesses` finds the windows responsible for the label.

Matching is case-insensitive. Each run of non-letters is normalized to one space, as is a transition to or
from a script without spaces. Consecutive single letters are merged into one word, and runs of the same
letter are truncated to two.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import column
from exitcast.llm.batches import (
    make_batched_udf,
    sizes_to_offsets,
    split_by_size,
    sanitize_text,
)
from exitcast.llm.letters import (
    GAP,
    SPACE,
    as_text,
    normalize_text,
    build_normalization_table,
    is_unspaced_script,
)
from exitcast.llm.sampling import balanced_sample, collect_examples
from exitcast.llm.string_kernel import (
    WINDOW,
    KernelSvm,
    Landmarks,
    to_code_point_matrix,
)
from exitcast.llm.witnesses import (
    PackedTexts,
    fit_window_svm,
    find_peaks,
    drop_near_duplicates,
)
from exitcast.runtime import create_local_df
from exitcast.sources.storage import literal, write_table

THRESHOLD = 0.5
SLICE_BYTES = 1 << 20
# Minimum number of consecutive single letters to merge into one word.
SPELLED_LETTERS = 4
# Margins are clipped to this range before calibration. A text without letters gets the lower bound.
MARGIN_RANGE = (-1.0, 1.0)
# L2 penalties for calibration: intercept, maximum margin, weight of the other toxic windows, and their density.
# The first keeps the threshold near `LIKELY_THRESHOLD`, between low- and high-confidence witness windows.
# The last two features matter only when the maximum margin alone cannot separate the classes.
PENALTIES = (1.0, 1e-2, 0.3, 0.3)
LIKELY_THRESHOLD = 0.4
DENSITY_CHARS = 1_000
# Total calibration weight of obfuscated insults, as a fraction of the toxic examples' weight.
OBFUSCATED_FRACTION = 0.25
# One in this many clean examples is held out for calibration.
CALIBRATION_SPLIT_DIVISOR = 4

_RESULT_SCHEMA = "struct<score:double,predicted:int,word:string>"
_MODEL_SCHEMA = (
    "landmarks array<string>, coefficients array<double>, calibration array<double>"
)


def _build_letter_table() -> np.ndarray:
    return build_normalization_table(
        lambda character: unicodedata.category(character)[0] in "LM"
    )


def _read(texts: pa.Array, normalization_table: np.ndarray) -> PackedTexts:
    """Normalize texts and pack them into one padded code point array for sliding-window scoring."""
    code_points, positions = normalize_text(
        " ".join(texts.to_pylist()) + " ", normalization_table
    )
    text_starts = np.searchsorted(
        positions, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )[:-1]
    padding = np.array([GAP] * WINDOW + [SPACE], np.uint32)
    code_points = np.append(code_points, padding[: WINDOW // 2])
    code_points = np.insert(
        code_points,
        np.repeat(text_starts, len(padding)),
        np.tile(padding, len(text_starts)),
    )[WINDOW // 2 :]

    is_excess_repeat = (
        (code_points[2:] == code_points[1:-1])
        & (code_points[2:] == code_points[:-2])
        & (code_points[2:] != GAP)
    )
    code_points = np.delete(code_points, np.flatnonzero(is_excess_repeat))
    spaces = np.flatnonzero(code_points == SPACE)
    spelled_starts = np.flatnonzero(
        spaces[SPELLED_LETTERS:] - spaces[:-SPELLED_LETTERS] == 2 * SPELLED_LETTERS
    )
    if len(spelled_starts):
        code_points = np.delete(
            code_points,
            spaces[spelled_starts[:, None] + np.arange(1, SPELLED_LETTERS)].ravel(),
        )
    unspaced = np.flatnonzero(code_points > 0x7FF)
    if len(unspaced := unspaced[is_unspaced_script(code_points[unspaced])]):
        boundaries = np.setxor1d(unspaced, unspaced + 1)
        code_points = np.insert(
            code_points,
            boundaries[
                (code_points[boundaries] != SPACE)
                & (code_points[boundaries - 1] != SPACE)
            ],
            SPACE,
        )
    return PackedTexts(
        code_points,
        np.append(np.flatnonzero(code_points == GAP)[::WINDOW], len(code_points)),
    )


def _compute_calibration_features(
    packed: PackedTexts, svm: KernelSvm | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the calibration features in ``PENALTIES`` order, and each text's top-scoring window offset (-1 if none)."""
    n_texts, (lower_bound, upper_bound) = len(packed.offsets) - 1, MARGIN_RANGE
    margins = svm.margins(packed.letters) if svm else np.empty(0)
    peaks = find_peaks(margins, lower_bound)
    # Deduplicate identical windows within each text.
    peaks = peaks[
        np.unique(
            np.vstack([packed.rows(peaks), packed.windows(peaks)]),
            axis=1,
            return_index=True,
        )[1]
    ]
    peaks = peaks[np.lexsort((peaks, -margins[peaks], packed.rows(peaks)))]
    rows = packed.rows(peaks)
    is_max = np.diff(rows, prepend=-1) > 0

    window_starts = np.full(n_texts, -1)
    max_margins = np.full(n_texts, lower_bound)
    window_starts[rows[is_max]], max_margins[rows[is_max]] = peaks[is_max], np.minimum(
        margins[peaks[is_max]], upper_bound
    )
    secondary_weights = np.bincount(
        rows, np.clip(2 * margins[peaks] + 1, 0, 1) * ~is_max, n_texts
    )
    density = secondary_weights * DENSITY_CHARS / np.diff(packed.offsets)
    return (
        np.column_stack(
            [
                np.ones(n_texts),
                max_margins - LIKELY_THRESHOLD,
                *np.log1p([secondary_weights, density]),
            ]
        ),
        window_starts,
    )


def _find_most_toxic_words(
    packed: PackedTexts, svm: KernelSvm, window_starts: np.ndarray
) -> list[str]:
    """Return the word in each window that scores highest on its own. Adjacent words are merged if a landmark spans them."""
    landmark_text = " ".join(
        ngram
        for ngram, weight in zip(svm.landmarks.pieces, svm.coefficients, strict=True)
        if weight >= 0
    )
    candidates = []
    for text in map(as_text, packed.windows(window_starts, 2 * WINDOW).T):
        text = re.sub(
            r"(?<=(\w\w)) (?=(\w\w))",
            lambda match: "-" if match[1] + match[2] in landmark_text else " ",
            text,
        )
        words = (
            word
            for word in re.finditer(r"\S+", text)
            if word.end() > 2 * WINDOW and word.start() < 3 * WINDOW
        )
        candidates.append([word[0].replace("-", "") for word in words])
    words = list({word for window_words in candidates for word in window_words})
    margins = dict(
        zip(
            words,
            svm.margins(to_code_point_matrix([f" {word} " for word in words])).max(
                axis=0
            ),
            strict=True,
        )
    )
    return [max(window_words, key=margins.get) for window_words in candidates]


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with logistic calibration of its margins. Without an SVM, every text scores the base rate."""

    svm: KernelSvm | None
    calibration: np.ndarray
    folding: np.ndarray = field(default_factory=_build_letter_table, repr=False)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and predicted label, plus the most toxic word for texts predicted toxic."""
        packed = _read(texts, self.folding)
        features, window_starts = _compute_calibration_features(packed, self.svm)
        scores = np.exp(-np.logaddexp(0, -(features * self.calibration).sum(axis=1)))
        is_toxic = scores >= THRESHOLD
        words = np.full(len(texts), None, object)
        if len(flagged_rows := np.flatnonzero(is_toxic & (window_starts >= 0))):
            words[flagged_rows] = _find_most_toxic_words(
                packed, self.svm, window_starts[flagged_rows]
            )
        columns = [
            pa.array(scores),
            pa.array(is_toxic.astype(np.int32)),
            pa.array(words, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "word"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing model."""
        svm_params = (
            (self.svm.landmarks.pieces, self.svm.coefficients.tolist())
            if self.svm
            else ([], [])
        )
        write_table(
            create_local_df(
                spark, [(*svm_params, self.calibration.tolist())], _MODEL_SCHEMA
            ).coalesce(1),
            path,
        )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by :meth:`ToxicityModel.save`."""
    ngrams, coefficients, calibration = (
        spark.read.schema(_MODEL_SCHEMA).parquet(literal(path)).first()
    )
    svm = KernelSvm(Landmarks(ngrams), np.array(coefficients)) if ngrams else None
    return ToxicityModel(svm, np.array(calibration))


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling coefficients: an L2-regularized logistic regression solved by Newton's method."""
    coefficients = np.zeros(len(PENALTIES))
    penalties = np.array(PENALTIES)
    for _ in range(50):
        scores = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            features.T @ (sample_weights * (scores - is_toxic))
            + penalties * coefficients
        )
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, sampling_rates: dict[str, float]
) -> ToxicityModel:
    """Fit the model to a stratified sample drawn at the given per-class ``sampling_rates``."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            None,
            np.array(
                [np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)), 0, 0, 0]
            ),
        )
    normalization_table = _build_letter_table()
    slices = split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    texts = [
        code_points
        for start, stop in slices
        for code_points in _read(texts[start:stop], normalization_table).texts()
    ]
    deduped_rows = np.random.default_rng(0).permutation(
        drop_near_duplicates(texts, is_toxic)
    )
    clean_rows = deduped_rows[~is_toxic[deduped_rows]]
    # Margins on training data are optimistic, so hold out some clean examples and score them before training on them.
    n_holdout = len(clean_rows) // CALIBRATION_SPLIT_DIVISOR
    splits = (
        deduped_rows[is_toxic[deduped_rows]],
        clean_rows[n_holdout:],
        clean_rows[: n_holdout or None],
    )
    toxic, clean, holdout = (
        PackedTexts.of([texts[row] for row in rows]) for rows in splits
    )
    texts.clear()
    initial_svm, svm, obfuscated_margins = fit_window_svm(toxic, clean, holdout)

    (toxic_features, _), (clean_features, _) = _compute_calibration_features(
        toxic, svm
    ), _compute_calibration_features(holdout, initial_svm)
    obfuscated_features = np.zeros((len(obfuscated_margins), len(PENALTIES)))
    obfuscated_features[:, 0], obfuscated_features[:, 1] = (
        1,
        np.clip(obfuscated_margins, *MARGIN_RANGE) - LIKELY_THRESHOLD,
    )
    sizes = np.array(
        [len(clean_features), len(toxic_features), len(obfuscated_features)]
    )
    totals = np.array(
        [
            len(clean_rows) / sampling_rates["0"],
            sizes[1] / sampling_rates["1"],
            OBFUSCATED_FRACTION * sizes[1] / sampling_rates["1"],
        ]
    )
    sample_weights = np.repeat(
        totals / totals.sum() * len(deduped_rows) / np.maximum(sizes, 1), sizes
    )
    features = np.vstack([clean_features, toxic_features, obfuscated_features])
    labels = np.repeat([0, 1, 1], sizes)
    return ToxicityModel(
        svm, _calibrate(features, labels, sample_weights), normalization_table
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 4_000,
    max_chars: int = 50_000,
) -> ToxicityModel:
    """Fit a model to the sentences or longer texts in ``docs`` that ``labels`` marks as toxic (1) or clean (0).

    Training uses a class-balanced sample of at most ``max_examples`` texts of up to ``max_chars``
    characters. Other label values, null keys and texts without letters are excluded. A text with both
    labels is used in both classes. With fewer than two classes, every text scores the smoothed base rate.
    """
    labels_df = labels.select(
        column(key).alias("key"), column(label).cast("int").alias("label")
    )
    sample_df, sampling_rates = balanced_sample(
        labels_df.where(F.col("label").isin(0, 1)), "key", max_examples
    )
    examples_df = docs.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sample_df), "key")
    is_valid = (F.length("text") <= max_chars) & F.col("text").rlike(r"\p{L}")
    examples_df = examples_df.where(is_valid).select("text", "label").distinct()
    texts, classes = collect_examples(
        examples_df.orderBy(F.xxhash64("text"), "label").limit(max_examples)
    )
    return _fit(texts, np.array(classes, bool), sampling_rates)


def _make_scoring_udf(model: ToxicityModel) -> Callable:
    return make_batched_udf(model.score, _RESULT_SCHEMA, SLICE_BYTES)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``score`` (0 to 1), ``predicted`` and the most toxic ``word`` for each row, without a shuffle.

    ``predicted`` is 1 for scores of at least 0.5, and ``word`` is set only for those rows. It comes from
    the highest-scoring window (the first on ties), and an insult split by separators is rejoined. Every
    window is scored regardless of text length. Null or empty text scores the same as text with no toxic
    window. Null keys and duplicate rows are preserved, and empty input returns no rows.
    """
    scored_df = docs.select(
        column(key).alias("key"),
        _make_scoring_udf(model)(sanitize_text(text)).alias("found"),
    )
    return scored_df.select(F.col("key").alias(key), "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.where(_make_scoring_udf(model)(sanitize_text(text))["predicted"] == 0)
