"""Fingerprint documents by one-permutation MinHash, in built-in expressions only.

Each shingle is hashed once. The top bits of the hash choose a bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin borrows from the first filled bin on a random path of its
own, which is optimal densification (Shrivastava, 2017). Only a few low bits of each bin are stored,
and the estimate is corrected for their chance matches (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import column, evaluate_once
from exitcast.llm.batches import sanitize_text
from exitcast.llm.joins import unique_column_name

WORD_BITS = 64
# An empty bin asks so many random bins one by one. If all are empty, few are filled, and it goes
# straight to the one that its path would reach first.
DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHashConfig:
    """The settings of a fingerprint. Only fingerprints of one scheme can be compared."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        is_packable = (
            self.bits in (1, 2, 4, 8, 16, 32) and self.bins * self.bits % WORD_BITS == 0
        )
        if (
            self.shingle_words < 1
            or not 8 <= self.bins <= 1024
            or self.bins.bit_count() != 1
            or not is_packable
        ):
            raise ValueError(
                "Need 8 to 1024 bins and 1 to 32 bits, both powers of two, that fill whole 64-bit words"
            )


def _shingle_hashes(words: Column, scheme: MinHashConfig) -> Column:
    """One hash per shingle, with the lowest bit cleared. A shorter text is a single shingle."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - scheme.shingle_words, F.lit(0))
    )

    def hashed(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + place) for place in range(scheme.shingle_words))
        ).bitwiseAND(-2)

    return F.transform(starts, hashed)


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(1) == 0


def _with_bin_sentinels(hashes: Column, scheme: MinHashConfig) -> Column:
    """The hashes in order, each bin closed by its highest value. That value is odd, unlike any hash."""
    width = 2**WORD_BITS // scheme.bins
    return F.sort_array(
        F.concat(hashes, F.lit(list(range(width - 1 - 2**63, 2**63, width))))
    )


def _bin_minima(ordered: Column) -> Column:
    """The first value of each bin: its minimum, or its closing value if it is empty."""
    return F.filter(
        ordered,
        lambda _, at: F.coalesce(~_is_filled(F.get(ordered, at - 1)), F.lit(True)),
    )


def _densify(minima: Column, filled: Column, scheme: MinHashConfig) -> Column:
    """The low bits of each bin's own or borrowed minimum. ``minima`` is null in empty bins."""
    last = scheme.bins - 1

    def low_bits(own: Column, index: Column) -> Column:
        probes = [
            F.xxhash64(index, F.lit(-attempt))
            for attempt in range(1, DIRECT_PROBES + 1)
        ]
        turns = F.transform(
            filled,
            lambda other: F.xxhash64(index, other).bitwiseAND(~last).bitwiseOR(other),
        )
        lenders = (
            F.get(minima, asked.bitwiseAND(last).cast("int"))
            for asked in (*probes, F.array_min(turns))
        )
        # Mixing in the bin keeps the chance matches of bins with one lender independent.
        return F.xxhash64(F.coalesce(own, *lenders), index).bitwiseAND(
            2**scheme.bits - 1
        )

    return F.transform(minima, low_bits)


def _pack_bits(values: Column, scheme: MinHashConfig) -> Column:
    per_word = WORD_BITS // scheme.bits

    def word(first: Column) -> Column:
        own = F.slice(values, first, per_word)
        empty = F.lit(0).cast("bigint")
        return F.aggregate(
            own,
            empty,
            lambda so_far, bits: F.shiftleft(so_far, scheme.bits).bitwiseOR(bits),
        )

    return F.transform(F.lit(list(range(1, scheme.bins + 1, per_word))), word)


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scheme: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Add the fingerprint of the whole text as an array of 64-bit words, row by row and without a shuffle.

    Words end at white space and are lower-cased. A text with fewer words than a shingle is one
    shingle, so null, empty and blank texts share a fingerprint. Repeated shingles count once. Other
    columns and repeated rows pass through, and a column called ``name`` is replaced.
    """
    step = unique_column_name(docs, f"_{name}_step")
    filled = unique_column_name(docs, f"_{name}_filled")
    value = column(step)
    steps = (
        (step, F.array_remove(F.split(F.lower(sanitize_text(text)), r"\s+"), "")),
        (step, _with_bin_sentinels(_shingle_hashes(value, scheme), scheme)),
        (
            step,
            F.transform(
                _bin_minima(value), lambda first: F.when(_is_filled(first), first)
            ),
        ),
        (
            filled,
            F.filter(
                F.lit(list(range(scheme.bins))),
                lambda index: F.get(value, index).isNotNull(),
            ),
        ),
        (step, _densify(value, column(filled), scheme)),
        (name, _pack_bits(value, scheme)),
    )
    # Without the barrier, the optimizer may move a step into the next one's loop over its elements.
    for target, expression in steps:
        docs = docs.withColumn(target, evaluate_once(expression))
    return docs.drop(step, filled)


def estimate_jaccard(
    left: Column, right: Column, scheme: MinHashConfig = MinHashConfig()
) -> Column:
    """The Jaccard similarity of two texts' shingle sets, estimated from their fingerprints; null if one is null."""

    def differing_bins(one: Column, other: Column) -> Column:
        differs = one.bitwiseXOR(other)
        for power in range(scheme.bits.bit_length() - 1):
            differs = differs.bitwiseOR(F.shiftrightunsigned(differs, 2**power))
        if scheme.bits > 1:
            differs = differs.bitwiseAND(
                sum(1 << bit for bit in range(0, WORD_BITS, scheme.bits))
            )
        return F.bit_count(differs)

    n_differing = F.aggregate(
        F.zip_with(left, right, differing_bins), F.lit(0), lambda total, n: total + n
    )
    estimate = 1 - n_differing / (scheme.bins * (1 - 2.0**-scheme.bits))
    return F.when(
        left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
    )


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
