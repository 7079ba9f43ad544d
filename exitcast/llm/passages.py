"""Approximate passage matching using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A passage of m characters that occurs with at most e edits shares at least m + 1 - q(e + 1) q-grams
with the document, all on e + 1 adjacent diagonals. Shared q-grams are counted in a sliding window
over diagonal bands that overlap by e. Candidates that reach the threshold are filtered again using
q-grams of half the length, and the remaining passages are verified by alignment. Neither filter
produces false negatives. Matching is case-insensitive, and each run of non-alphanumeric characters
is normalized to a single space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exitcast.llm.batches import sizes_to_offsets, concat_ranges, split_by_size
from exitcast.llm.letters import (
    GAP,
    SPACE,
    as_text,
    normalize_text,
    hash_char_ngrams,
    is_unspaced_script,
)

POSITIONS_AT_ONCE = 1 << 17
HITS_AT_ONCE = 1 << 19
BANDS_PER_BATCH = 1 << 10

# Q-gram hits are grouped into tiles of this many item characters and verified together.
_TILE_SIZE = 32


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a leak: a passage of an item matches with at most ``error_rate`` edits per character.

    A passage is any substring of an item with at least ``passage_chars`` characters. A shorter item
    is treated as a single passage. Items shorter than ``min_chars`` must match exactly and on word
    boundaries, because allowing edits would produce chance matches.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 60
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "Need 1 <= q <= min_chars <= passage_chars, and an error rate from 0 to below 1 / q"
            )

    def budget(self, length):
        """Return the maximum number of edits allowed for a passage of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def bound(self, length, q: int):
        """Return the minimum number of q-grams a passage of the given length shares with a matching text."""
        return length + 1 - q * (self.budget(length) + 1)

    def lengths(self) -> np.ndarray:
        """Return the passage lengths to check: the shortest per edit budget, below ``2 * passage_chars``.

        Longer passages need no check: if one is within the error rate, so is one of its halves.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        return lengths[np.unique(self.budget(lengths), return_index=True)[1]]

    def max_edits(self) -> int:
        """Return the largest edit budget of any checked passage, which is also the overlap between bands."""
        return int(self.budget(2 * self.passage_chars - 1))

    def band_bits(self) -> int:
        """Return log2 of the band stride: a new band starts every ``2 ** band_bits`` diagonals."""
        return (2 * self.max_edits()).bit_length()

    def filter_for(self, size: int) -> tuple[int, int]:
        """Return the largest lossless q-gram length (at most ``q``) and minimum hit count for an item of this size."""
        if size < self.min_chars:
            return min(size, self.q), size + 1 - min(size, self.q)
        lengths = self.lengths() if size > self.passage_chars else np.array([size])
        q = int(min(self.q, *lengths // (self.budget(lengths) + 1)))
        return q, int(self.bound(lengths, q).min())


def normalize_item(text: str, fold_table: np.ndarray) -> np.ndarray:
    """Normalize an item for matching, with no leading or trailing space."""
    return normalize_text(f"{text} ", fold_table)[0][:-1]


class _PhraseIndex:
    """Aho-Corasick index for exact, whole-word matching of short items."""

    def __init__(self, items: list[np.ndarray]) -> None:
        self.sizes = np.array(list(map(len, items)))
        self.automaton = ahocorasick.Automaton()
        for item_id, phrase in enumerate(map(as_text, items)):
            if phrase not in self.automaton:
                self.automaton.add_word(phrase, [])
            self.automaton.get(phrase).append(item_id)
        self.automaton.make_automaton()

    def matches(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as (item, start, end, edits) rows."""
        is_word_char = (chars > SPACE) & ~is_unspaced_script(chars)
        hits = (
            (item_id, last + 1)
            for last, ids in self.automaton.iter(as_text(chars))
            for item_id in ids
        )
        while batch := list(islice(hits, POSITIONS_AT_ONCE)):
            item_ids, ends = np.array(batch).T
            starts = ends - self.sizes[item_ids]
            starts_mid_word, ends_mid_word = (
                is_word_char[pos - 1] & is_word_char[pos] for pos in (starts, ends)
            )
            yield np.column_stack([item_ids, starts, ends, np.zeros_like(item_ids)])[
                ~(starts_mid_word | ends_mid_word)
            ]


class _PassageIndex:
    """Inverted q-gram index over concatenated items. Hash collisions can only inflate hit counts."""

    def __init__(self, items: list[np.ndarray], rule: MatchRule) -> None:
        self.rule = rule
        self.lengths = rule.lengths()
        self.overlap = rule.max_edits()
        self.longest = int(self.lengths[-1])
        self.short_q = (rule.q + 1) // 2
        self.band_bits = rule.band_bits()
        self.width = (1 << self.band_bits) + self.overlap

        sizes = np.array(list(map(len, items)))
        # Align items and texts to band boundaries so that a pair's bands do not depend on the rest of the batch.
        padded = sizes + -sizes % (1 << self.band_bits)
        self.offsets = sizes_to_offsets(padded)
        self.letters = np.insert(
            np.concatenate(items), np.repeat(np.cumsum(sizes), padded - sizes), GAP
        )
        self.short_grams = self._short_grams(self.letters)
        n_left = np.repeat(self.offsets[:-1] + sizes, padded) - np.arange(
            len(self.letters)
        )
        min_lens = np.minimum(sizes, rule.passage_chars)
        # Maximum passage length to check at each position, or 0 if no passage starts there.
        self.room = np.where(
            n_left >= np.repeat(min_lens, padded), np.minimum(n_left, self.longest), 0
        ).astype(np.int32)
        min_hits = np.where(
            sizes > min_lens,
            rule.bound(self.lengths, rule.q).min(),
            rule.bound(sizes, rule.q),
        )
        self.bounds = np.repeat(min_hits, padded).astype(np.int32)

        positions = np.flatnonzero(n_left >= rule.q)
        self.slot_bits = min(len(positions).bit_length() + 5, 24)
        slots = hash_char_ngrams(self.letters, rule.q, self.slot_bits)[positions]
        positions = positions[slots.argsort(kind="stable")]
        # Adding a document position to a posting's high 32 bits gives the diagonal. The low 32 hold the item position.
        self.postings = (-positions << 32) + positions
        self.first_posting = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.first_posting) > 0

    def _short_grams(self, chars: np.ndarray) -> np.ndarray:
        return hash_char_ngrams(chars, self.short_q, 16).astype(np.uint16)

    def _hits(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of q-gram hits sorted by band and position. Batches overlap so each match fits within one."""
        slots = hash_char_ngrams(chars, self.rule.q, self.slot_bits)
        positions = np.flatnonzero(self.is_used.take(slots))
        slots = slots[positions]
        offsets = self.first_posting[slots]
        sizes = self.first_posting[slots + 1] - offsets
        band_stride = 1 << self.band_bits
        for start, stop in split_by_size(sizes, HITS_AT_ONCE):
            span = slice(
                start,
                np.searchsorted(
                    positions, positions[stop - 1] + self.longest + self.overlap
                ),
            )
            hits = self.postings[concat_ranges(offsets[span], sizes[span])] + np.repeat(
                positions[span] << 32, sizes[span]
            )
            band_offsets = hits & (band_stride - 1 << 32)
            hits -= band_offsets
            yield np.sort(
                np.concatenate(
                    [
                        hits,
                        hits[band_offsets < self.overlap << 32] - (band_stride << 32),
                    ]
                )
            )

    def candidates(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item tiles whose sliding-window hit count reaches the threshold, with each band's lowest diagonal."""
        for start in range(0, len(chars), POSITIONS_AT_ONCE):
            candidate_tiles = np.empty(0, np.int64)
            for hits in self._hits(
                chars[start : start + POSITIONS_AT_ONCE + self.longest + self.overlap]
            ):
                last_idx = np.arange(-1, len(hits) - 1) + self.bounds.take(
                    hits & 0xFFFFFFFF
                )
                is_dense = (last_idx < len(hits)) & (
                    hits.take(last_idx, mode="clip") - hits
                    <= self.longest - self.rule.q
                )
                candidate_tiles = np.union1d(
                    candidate_tiles, hits[is_dense] & -_TILE_SIZE
                )
            for tiles in _iter_batches(candidate_tiles):
                yield tiles & 0xFFFFFFFF, (tiles >> 32) + start

    def passages(
        self, short_grams: np.ndarray, tiles: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (start, lowest diagonal) rows for passages near the tiles that pass the short q-gram filter."""
        n_starts = self.longest + _TILE_SIZE
        positions = (
            tiles
            - self.longest
            + np.arange(n_starts + self.longest + self.width)[:, None]
        )
        text_grams = short_grams.take(positions + diagonals, mode="clip")
        item_grams = self.short_grams.take(positions[: -self.width], mode="clip")
        is_shared = np.zeros(item_grams.shape, bool)
        for band_offset in range(self.width):
            is_shared |= (
                text_grams[band_offset : band_offset + len(item_grams)] == item_grams
            )
        counts = np.zeros((len(item_grams) + 1, len(tiles)), np.int32)
        for row, row_hits in enumerate(is_shared):
            np.add(counts[row], row_hits, out=counts[row + 1])

        starts = positions[:n_starts]
        max_lens = self.room.take(starts, mode="clip")
        is_candidate = np.zeros(starts.shape, bool)
        for length in self.lengths:
            min_hits = self.rule.bound(
                np.minimum(np.arange(self.longest + 1), length), self.short_q
            ).astype(np.int32)
            is_candidate |= counts[length - self.short_q + 1 :][:n_starts] - counts[
                :n_starts
            ] >= min_hits.take(max_lens)
        rows, columns = np.nonzero(
            is_candidate & (max_lens > 0) & (starts >= 0) & (starts < len(self.room))
        )
        packed_candidates = np.unique(
            (diagonals[columns] << 32) + starts[rows, columns]
        )
        return np.column_stack(
            [packed_candidates & 0xFFFFFFFF, packed_candidates >> 32]
        )

    def align(
        self, chars: np.ndarray, starts: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment on candidate passages and return (item, start, end, edits) rows within the budget."""
        width = self.width
        max_lens = self.room[starts]
        text_starts = starts + diagonals
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        text_chars = chars.take(
            text_starts + np.arange(self.longest + width)[:, None], mode="clip"
        )
        item_chars = self.letters.take(
            starts + np.arange(self.longest)[:, None], mode="clip"
        )
        item_ids = np.searchsorted(self.offsets, starts, "right") - 1
        lengths_to_check = set(self.lengths.tolist())
        # Each DP cell encodes edits * width + the band offset where its best alignment started.
        dp = np.tile(band_offsets, len(starts))
        matches = []
        for row, length in enumerate(range(1, max_lens.max() + 1)):
            next_dp = dp + (
                text_chars[row : row + width] != item_chars[row]
            ) * np.int32(width)
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            for prev_cells, cells in pairwise(next_dp):
                np.minimum(cells, prev_cells + width, out=cells)
            dp = next_dp
            completed = np.flatnonzero(
                max_lens >= length if length in lengths_to_check else max_lens == length
            )
            final_dp = dp[:, completed]
            edits, start_offsets = np.divmod(final_dp.min(axis=0), width)
            spans = text_starts[completed] + start_offsets, text_starts[
                completed
            ] + length + final_dp.argmin(axis=0)
            matches.append(
                np.column_stack([item_ids[completed], *spans, edits])[
                    edits <= self.rule.budget(length)
                ]
            )
        return np.concatenate(matches)

    def matches(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as (item, start, end, edits) rows."""
        short_grams = self._short_grams(chars)
        for batch in _rebatch(
            self.passages(short_grams, *tiles) for tiles in self.candidates(chars)
        ):
            yield self.align(chars, *batch.T)


class ItemSearch:
    """Searches texts for a block of items, using one index per q-gram length and an exact index for short items."""

    def __init__(
        self, items: list[str], rule: MatchRule, fold_table: np.ndarray
    ) -> None:
        self.rule = rule
        self.folding = fold_table
        self.indexes = []
        items = [normalize_item(text, fold_table) for text in items]
        sizes = np.minimum(list(map(len, items)), rule.passage_chars + 1)
        q_by_size = {
            size: rule.filter_for(size)[0] if size >= rule.min_chars else 0
            for size in np.unique(sizes[sizes > 0])
        }
        for q in set(q_by_size.values()):
            item_ids = np.flatnonzero(
                np.isin(sizes, [size for size in q_by_size if q_by_size[size] == q])
            )
            group = [items[item_id] for item_id in item_ids]
            self.indexes.append(
                (
                    item_ids,
                    (
                        _PassageIndex(group, replace(rule, q=q))
                        if q
                        else _PhraseIndex(group)
                    ),
                )
            )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return (text, item, start, end, edits) rows for the spans of ``texts`` that match an item."""
        chars, source_positions = normalize_text(
            " ".join(texts.to_pylist()) + " ", self.folding
        )
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        # Separate texts with gaps longer than any edit budget so that an alignment cannot span two texts.
        min_gap = self.rule.max_edits() + 1
        normalized_offsets = np.searchsorted(source_positions, text_offsets)
        gaps = min_gap + -(np.diff(normalized_offsets, prepend=0) + min_gap) % (
            1 << self.rule.band_bits()
        )
        chars, shifts = np.insert(
            chars, np.repeat(normalized_offsets, gaps), GAP
        ), np.cumsum(gaps)

        def map_to_source(item_ids: np.ndarray, batch: np.ndarray) -> np.ndarray:
            local_ids, starts, ends, edits = batch.T
            rows = (
                np.searchsorted(normalized_offsets + shifts, starts + min_gap, "right")
                - 1
            )
            rows -= ends <= (normalized_offsets + shifts)[rows]
            text_bounds = normalized_offsets[rows], normalized_offsets[rows + 1] - 1
            starts, last_pos = (
                source_positions[np.clip(pos - shifts[rows], *text_bounds)]
                for pos in (starts, ends - 1)
            )
            spans = (
                starts - text_offsets[rows],
                np.minimum(last_pos + 1, text_offsets[rows + 1] - 1)
                - text_offsets[rows],
            )
            return _merge_overlapping_matches(
                np.column_stack([rows, item_ids[local_ids], *spans, edits])
            )

        matches = [
            map_to_source(item_ids, batch)
            for item_ids, index in self.indexes
            for batch in index.matches(chars)
        ]
        return _merge_overlapping_matches(
            np.concatenate([np.empty((0, 5), np.int64), *matches])
        )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + BANDS_PER_BATCH]
        for start in range(0, len(rows), BANDS_PER_BATCH)
    )


def _rebatch(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup two-column arrays into batches of ``BANDS_PER_BATCH`` rows. The last batch may be smaller."""
    buffer = np.empty((0, 2), np.int64)
    for rows in arrays:
        buffer = np.concatenate([buffer, rows])
        full_batches, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % BANDS_PER_BATCH]
        )
        yield from _iter_batches(full_batches)
    yield from _iter_batches(buffer)


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches for each (text, item) pair, keeping the minimum edit count."""
    if not len(matches):
        return matches
    matches = matches[np.lexsort(matches.T[2::-1])]
    rows, item_ids, starts, ends, edits = matches.T
    pair_keys = (
        np.cumsum(
            (np.diff(rows, prepend=-1) != 0) | (np.diff(item_ids, prepend=-1) != 0)
        )
        << 32
    )
    offsets = np.flatnonzero(
        pair_keys + starts > np.append(-1, np.maximum.accumulate(pair_keys + ends)[:-1])
    )
    return np.column_stack(
        [
            matches[offsets, :3],
            np.maximum.reduceat(ends, offsets),
            np.minimum.reduceat(edits, offsets),
        ]
    )
