"""Fit the window SVM to labelled sentences by multiple-instance learning (Andrews et al., 2002).

Every window of a clean sentence is a negative instance. A toxic sentence contains at least one
positive window (the *witness* in the paper). Positives are seeded from n-grams overrepresented in
toxic sentences. Each round then fits the SVM, shifts every positive to the highest-scoring window
nearby, and mines hard negatives from the clean text. Positives are augmented with random character
insertions, and the highest-weighted window substrings are used as landmarks.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exitcast.llm.batches import sizes_to_offsets
from exitcast.llm.letters import GAP, SPACE, as_text, hash_char_ngrams
from exitcast.llm.string_kernel import WINDOW, KernelSvm, fit_svm

# Fraction of the clean text searched for hard negatives in each round.
MINING_SHARES = (1 / 16, 1 / 4, 1, 1, 1)
MAX_POSITIVE_WINDOWS = 1_000
N_AUGMENTATIONS = 2_000
MAX_NEGATIVES = 3_000
N_LANDMARKS = 512
LANDMARK_LENGTHS = (4, 5)
SVM_COST = 1.0
AUGMENTATION_COST = 0.25
# Maximum number of characters a positive window may shift in either direction.
SLACK = 3

_SEED_NGRAM_LENGTHS = (4, 5, 6)
_MAX_COUNT_PER_TEXT = 5
_MIN_POSITIVE_WINDOWS = 3
_DEDUP_NGRAM_LENGTH = 16


class PackedTexts(NamedTuple):
    """Concatenated normalized texts and their offsets. Each has a space and half a window of padding on both sides."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> PackedTexts:
        """Pack already padded texts into one array. Inverse of :meth:`texts`."""
        return cls(
            np.concatenate(texts), sizes_to_offsets(np.array(list(map(len, texts))))
        )

    def texts(self) -> list[np.ndarray]:
        """Return the individual texts, including their padding."""
        return np.split(self.letters, self.offsets[1:-1])

    def rows(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the text that each window belongs to."""
        return np.searchsorted(self.offsets, starts + WINDOW // 2, "right") - 1

    def windows(self, starts: np.ndarray, context: int = 0) -> np.ndarray:
        """Return the windows at ``starts``, one per column, with ``context`` extra characters on either side."""
        return self.letters.take(
            starts + np.arange(-context, WINDOW + context)[:, None], mode="clip"
        )


def find_peaks(
    values: np.ndarray, threshold: float, max_distance: int = 1
) -> np.ndarray:
    """Return the first argmax of each run above ``threshold``. Indices up to ``max_distance`` apart share a run."""
    indices = np.flatnonzero(values > threshold)
    is_run_start = np.diff(indices, prepend=-max_distance - 1) > max_distance
    return indices[
        np.lexsort((-values[indices], np.cumsum(is_run_start)))[is_run_start]
    ]


def drop_near_duplicates(texts: list[np.ndarray], is_toxic: np.ndarray) -> list[int]:
    """Return the indices of the texts left after removing near-duplicates within each class.

    Otherwise, n-grams shared by duplicates would be mistaken for toxic terms.
    """
    unique_indices = []
    seen = np.zeros((2, 1 << 23), bool)
    for index, (letters, label) in enumerate(
        zip(texts, is_toxic.astype(int), strict=True)
    ):
        ngrams = hash_char_ngrams(letters, _DEDUP_NGRAM_LENGTH, 23)
        ngrams = ngrams[letters[: len(ngrams)] == SPACE]
        if 2 * seen[label, ngrams].sum() <= len(ngrams):
            unique_indices.append(index)
        seen[label, ngrams] = True
    return unique_indices


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, prior: float
) -> np.ndarray:
    """Return each toxic count's log-likelihood ratio against ``prior``; 0 unless the odds ratio exceeds 4."""
    ratio = sum(
        n * np.log(np.maximum(n, 1) / ((n_toxic + n_clean) * p))
        for n, p in ((n_toxic, prior), (n_clean, 1 - prior))
    )
    return np.where(n_toxic * (1 - prior) > 4 * n_clean * prior, ratio, 0)


def _count_ngrams(corpus: PackedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of the given length and their counts.

    Only distinct continuations count, up to a cap per text, so repeated lines do not inflate the counts.
    """
    chunks = []
    for letters in corpus.texts():
        extended = hash_char_ngrams(letters, length + SLACK)
        keys = np.sort(
            hash_char_ngrams(letters, length)[: len(extended)].astype(np.uint64)
            << np.uint64(32)
            | extended
        )
        ngrams = (keys[np.append(True, keys[1:] != keys[:-1])] >> np.uint64(32)).astype(
            np.uint32
        )
        chunks += (
            ngrams[:_MAX_COUNT_PER_TEXT].copy(),
            ngrams[_MAX_COUNT_PER_TEXT:][
                ngrams[_MAX_COUNT_PER_TEXT:] != ngrams[:-_MAX_COUNT_PER_TEXT]
            ],
        )
    return np.unique(np.concatenate(chunks), return_counts=True)


def _find_toxic_ngrams(
    toxic: PackedTexts, clean: PackedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find n-grams that are overrepresented in toxic texts.

    Return their sorted hashes, scores (1 or more is significant) and fractions of occurrences in clean texts.
    """
    stats = []
    for length in _SEED_NGRAM_LENGTHS:
        (ngrams, n_toxic), (clean_ngrams, n_clean) = _count_ngrams(
            toxic, length
        ), _count_ngrams(clean, length)
        indices = np.searchsorted(clean_ngrams, ngrams) % len(n_clean)
        prior = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
        n_clean = n_clean[indices] * (clean_ngrams[indices] == ngrams)
        stats.append(
            (
                ngrams,
                _log_likelihood_ratio(n_toxic, n_clean, prior),
                n_clean / (n_toxic + n_clean),
            )
        )
    ngrams, scores, clean_fractions = map(np.concatenate, zip(*stats, strict=True))
    # Among N n-grams, some score nearly log N by chance. The context of a toxic term scores even higher.
    threshold = min(np.log(len(ngrams)) + 1, scores.max())
    selected = np.flatnonzero(scores > threshold / 2)
    selected = selected[ngrams[selected].argsort()]
    return (
        ngrams[selected],
        scores[selected] / max(threshold, scores.max() / 8),
        clean_fractions[selected],
    )


def _select_seed_windows(
    toxic: PackedTexts, clean: PackedTexts, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the toxic n-gram id, start offset, confidence and purity (both 0 to 1) of each initial positive window.

    An n-gram that also occurs in clean texts has lower purity, which lowers its target margin towards the SVM boundary.
    """
    hashes, scores, clean_fractions = _find_toxic_ngrams(toxic, clean)
    # Assign each position the id of its highest-scoring n-gram. The sentinel len(hashes) means no match.
    scores, ngram_ids = np.append(scores, 0).astype(np.float32), np.full(
        len(toxic.letters), len(hashes), np.int32
    )
    for length in _SEED_NGRAM_LENGTHS:
        text_hashes = hash_char_ngrams(toxic.letters, length)
        positions = np.flatnonzero(
            pc.is_in(text_hashes, pa.array(hashes)).to_numpy(zero_copy_only=False)
        )
        matched_ids = np.searchsorted(hashes, text_hashes[positions])
        ngram_ids[positions] = np.where(
            scores[matched_ids] >= scores[ngram_ids[positions]],
            matched_ids,
            ngram_ids[positions],
        )
    positions = rng.permutation(find_peaks(scores[ngram_ids], 0, WINDOW))
    # Drop n-grams that mostly occur beside a stronger one, which explains their score (e.g. "rthl" in "worthless").
    n_peaks, n_occurrences = (
        np.bincount(ids, minlength=len(hashes))
        for ids in (ngram_ids[positions], ngram_ids[ngram_ids < len(hashes)])
    )
    positions = positions[(3 * n_peaks > n_occurrences)[ngram_ids[positions]]]
    ngram_ids, starts = (
        ngram_ids[positions],
        positions - (WINDOW - _SEED_NGRAM_LENGTHS[-1]) // 2,
    )
    text_ids = toxic.rows(starts)
    max_scores = np.zeros(len(toxic.offsets), np.float32)
    np.maximum.at(max_scores, text_ids, scores[ngram_ids])
    purity = np.clip(1.25 - 20 * clean_fractions, 0, 1)
    # A high-confidence n-gram is significant, nearly absent from clean texts, and among the strongest in some toxic text.
    is_confident = (
        (scores[ngram_ids] >= 1)
        & (purity[ngram_ids] == 1)
        & np.isin(ngram_ids, ngram_ids[2 * scores[ngram_ids] >= max_scores[text_ids]])
    )
    # Use weaker seeds only in texts without a high-confidence one, as they may just reflect language or topic.
    is_fallback = (scores[ngram_ids] >= np.minimum(max_scores[text_ids], 1)) & ~np.isin(
        text_ids, text_ids[is_confident]
    )
    selected = np.flatnonzero(is_confident | is_fallback)

    # Select round-robin across n-grams so that frequent toxic terms do not displace rare ones.
    selected = selected[ngram_ids[selected].argsort(kind="stable")]
    counts = np.bincount(ngram_ids[selected])[ngram_ids[selected]]
    selected = selected[counts >= min(_MIN_POSITIVE_WINDOWS, counts.max(initial=0))]
    ranks = np.arange(len(selected)) - np.searchsorted(
        ngram_ids[selected], ngram_ids[selected]
    )
    selected = selected[ranks.argsort(kind="stable")[:MAX_POSITIVE_WINDOWS]]
    ngram_ids, confidence = ngram_ids[selected], np.minimum(
        scores[ngram_ids[selected]], 1
    )
    return ngram_ids, starts[selected], confidence**4, confidence**2 * purity[ngram_ids]


def _insert_random_char(excerpts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert a random letter, a copy of the previous character or a space near the middle of each excerpt."""
    length, count = excerpts.shape
    insert_at = rng.integers(SLACK + 1, SLACK + WINDOW, count)
    positions = np.arange(length)[:, None]
    options = (
        rng.integers(ord("a"), ord("z") + 1, count),
        excerpts[insert_at - 1, np.arange(count)],
        np.full(count, SPACE),
    )
    new_chars = np.choose(rng.choice(3, count, p=[0.7, 0.15, 0.15]), options)
    return np.select(
        [positions < insert_at, positions == insert_at],
        [excerpts, new_chars],
        np.roll(excerpts, 1, axis=0),
    ).astype(np.uint32)


def _augment_excerpts(excerpts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Generate copies of the excerpts with one random insertion each, or two in every fifth copy."""
    indices = np.resize(
        np.arange(excerpts.shape[1]), min(N_AUGMENTATIONS, 50 * excerpts.shape[1])
    )
    augmented = _insert_random_char(excerpts[:, rng.permutation(indices)], rng)
    augmented[:, ::5] = _insert_random_char(augmented[:, ::5], rng)
    return augmented


def _weight_landmark_candidates(windows: np.ndarray, weights: np.ndarray) -> Counter:
    """Sum the window weights over each candidate substring's occurrences, normalized by its squared length."""
    totals = Counter()
    for window, weight in zip(
        map(as_text, windows.T[weights > 0]), weights[weights > 0].tolist(), strict=True
    ):
        for length in LANDMARK_LENGTHS:
            for start in range(len(window) - length + 1):
                totals[window[start : start + length]] += weight / length**2
    return Counter(
        {
            substring: weight
            for substring, weight in totals.items()
            if chr(GAP) not in substring
        }
    )


def _find_common_substrings(
    windows: np.ndarray, ngram_ids: np.ndarray, confidence: np.ndarray
) -> list[str]:
    """Return substrings shared by most positive windows of an n-gram. The rest are only context around a toxic term."""
    common = Counter()
    for ngram_id in np.unique(ngram_ids):
        mask = ngram_ids == ngram_id
        for substring, weight in _weight_landmark_candidates(
            windows[:, mask], confidence[mask]
        ).items():
            if weight * len(substring) ** 2 > 0.6 * confidence[mask].sum():
                common[substring] += weight
    return [substring for substring, _ in common.most_common(N_LANDMARKS // 2)]


def _mine_hard_negatives(
    clean: PackedTexts, svm: KernelSvm, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-margin windows in a fraction of the clean text, deduplicated by margin, and their counts."""
    margins = svm.margins(clean.letters[: int(fraction * len(clean.letters))])
    peaks = find_peaks(margins, -1.25)
    # Windows with equal margins differ only in characters that the model ignores.
    _, first_indices, counts = np.unique(
        -margins[peaks].round(4), return_index=True, return_counts=True
    )
    return (
        clean.windows(peaks[first_indices[: MAX_NEGATIVES // 2]]),
        counts[: MAX_NEGATIVES // 2],
    )


def fit_window_svm(
    toxic: PackedTexts, clean: PackedTexts, holdout: PackedTexts
) -> tuple[KernelSvm | None, KernelSvm | None, np.ndarray]:
    """Return the SVM before and after training on the clean ``holdout``, and its margins on augmented positives.

    Both models are None if the toxic texts have no distinctive substrings.
    """
    rng = np.random.default_rng(0)
    ngram_ids, starts, confidence, purity = _select_seed_windows(toxic, clean, rng)
    originals = toxic.windows(starts, SLACK)
    if not (
        positive_landmarks := _find_common_substrings(originals, ngram_ids, confidence)
    ):
        return None, None, np.empty(0)
    augmented = _augment_excerpts(originals[:, (confidence == 1) & (purity == 1)], rng)
    excerpts = np.hstack([originals, augmented])
    ones = np.ones(augmented.shape[1])
    targets = np.append(purity, ones)
    costs = np.append(SVM_COST * confidence, AUGMENTATION_COST * ones)

    def fit_round(
        positives: np.ndarray,
        negatives: np.ndarray,
        weights: np.ndarray,
        landmark_weights: Counter,
    ) -> KernelSvm:
        negative_landmarks = [
            substring
            for substring, _ in landmark_weights.most_common(N_LANDMARKS)
            if substring not in positive_landmarks
        ]
        unit_targets = np.ones(len(weights))
        fit_args = (
            np.append(np.ones(len(costs)), -unit_targets),
            np.append(targets, unit_targets),
            np.append(costs, SVM_COST * weights),
        )
        return fit_svm(
            np.hstack([positives, negatives]),
            *fit_args,
            positive_landmarks,
            negative_landmarks[: N_LANDMARKS - len(positive_landmarks)],
        )

    negatives, weights, landmark_weights = (
        originals[:WINDOW, :0],
        np.empty(0),
        Counter(),
    )
    svm = fit_round(excerpts[SLACK:-SLACK], negatives, weights, landmark_weights)
    for corpus, fraction in [
        *((clean, fraction) for fraction in MINING_SHARES),
        (holdout, 1),
    ]:
        previous_svm, (new_negatives, counts) = svm, _mine_hard_negatives(
            corpus, svm, fraction
        )
        landmark_weights += _weight_landmark_candidates(
            new_negatives, svm.margins(new_negatives)[0] + 1
        )
        retained = np.argsort(-svm.margins(negatives)[0], kind="stable")[
            : MAX_NEGATIVES - len(counts)
        ]
        negatives, weights = np.hstack(
            [new_negatives, negatives[:, retained]]
        ), np.append(np.sqrt(counts), weights[retained])
        positive_indices = (
            svm.margins(excerpts).argmax(axis=0) + np.arange(WINDOW)[:, None]
        )
        svm = fit_round(
            np.take_along_axis(excerpts, positive_indices, axis=0),
            negatives,
            weights,
            landmark_weights,
        )
    return previous_svm, svm, svm.margins(augmented).max(axis=0)
