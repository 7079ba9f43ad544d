"""Measure term distribution divergence between the sources of each language using one-hot matrix products.

The divergence of two sources is a sum of per-term contributions, each depending only on the term's two
counts. It can therefore be computed from their *contingency table*: the number of terms with each pair
of count levels. Given a one-hot matrix with a row per term and a column per (source, count) level, the
Gram matrix contains the contingency tables of all source pairs. Spark partitions the matrix into blocks
of terms and tiles of sources. Each block's product is exact, and its cells are scored and aggregated
as they are emitted.

Shares are fixed-point integers (billionths) and scores are integers, so results do not depend on
summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exitcast.functions.columns import integer_divide
from exitcast.llm.batches import (
    from_bytes,
    get_bytes_and_offsets,
    release_memory,
    rebatch_by_bytes,
    sanitize_text,
)
from exitcast.llm.joins import LookupTable, join_lookup
from exitcast.operators.keyed import top_per_key
from exitcast.runtime import new_scratch_path
from exitcast.sources.storage import write_table

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SMOOTHING = 2
SLAB_BYTES = 8 << 20
TERMS_PER_BLOCK = 2_048
SOURCES_PER_TILE = 32
# Maximum one-hot matrix width. Term sets with more distinct levels are split before multiplying.
MAX_COLUMNS = 768

_GROUP_COLUMNS = ["lang", "source"]
# A term is a sequence of ASCII letters and non-ASCII characters. Only A-Z are lowercased.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
    ).lower(),
    "u1",
)
_LEVEL_SCHEMA = "struct<source:string,count:bigint,share:bigint>"


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the term frequency and document frequency of each (lang, source, term) in a batch."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    token_lists = pc.ascii_split_whitespace(
        from_bytes(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )
    tokens, doc_indices = (
        token_lists.flatten().dictionary_encode(),
        pc.list_parent_indices(token_lists).to_numpy(),
    )
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    group_ids = lang_ids * len(batch) + source_ids
    group_order = group_ids.argsort()

    # A single sort on a packed key orders occurrences by term, then group, then document.
    keys = np.sort(
        tokens.indices.to_numpy().astype(np.int64) << 32
        | group_order.argsort()[doc_indices]
    )
    doc_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    term_ids, doc_indices = (
        keys[doc_starts] >> 32,
        group_order[keys[doc_starts] & 0xFFFFFFFF],
    )
    group_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[doc_indices], prepend=-1)
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc_indices[group_starts])
                for name in _GROUP_COLUMNS
            },
            "term": tokens.dictionary.take(term_ids[group_starts]),
            "count": np.diff(doc_starts[group_starts], append=len(keys)),
            "n_docs": np.diff(group_starts, append=len(doc_starts)),
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", SLAB_BYTES):
        yield _count_batch_terms(batch)
        release_memory()


def _count_level_pairs(
    levels: np.ndarray, zero_levels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of (left level, right level, term count) rows from the term-by-source matrix ``levels``.

    Pairs of ``zero_levels`` are always emitted. The product only sums ones and zeros, so float32 is exact.
    """
    unique_levels = np.union1d(levels, zero_levels)
    if len(unique_levels) > MAX_COLUMNS and len(levels) > 1:
        for half in np.array_split(levels, 2):
            yield from _count_level_pairs(half, zero_levels)
        return
    one_hot = np.zeros((len(levels), len(unique_levels)), np.float32)
    is_zero = np.isin(unique_levels, zero_levels)
    np.put_along_axis(one_hot, np.searchsorted(unique_levels, levels), 1, axis=1)
    cooccurrence = one_hot.T @ one_hot
    left, right = np.nonzero(
        np.triu((cooccurrence > 0) | np.outer(is_zero, is_zero), 1)
    )
    yield np.column_stack(
        [
            unique_levels[left],
            unique_levels[right],
            cooccurrence[left, right].astype(np.int64),
        ]
    )


def _compute_joint_counts(block: pa.Table) -> pa.Table:
    """Compute one term block's partial contingency tables for source pairs across two tiles, or within one.

    Each source has a placeholder row with count 0 that represents its missing terms.
    """
    source_positions = block["place"].to_numpy()
    counts = block["count"].to_numpy()
    source_ids = np.unique(source_positions, return_inverse=True)[1]
    is_zero = counts == 0
    _, level_rows, level_ids = np.unique(
        source_ids * (counts.max() + 1) + counts, return_index=True, return_inverse=True
    )
    zero_levels = np.sort(level_ids[is_zero])
    term_ids = (
        block["term"]
        .drop_null()
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    levels = np.tile(zero_levels, (pc.max(block["n_terms"]).as_py(), 1))
    levels[term_ids, source_ids[~is_zero]] = level_ids[~is_zero]

    # Rare terms share a few levels, so sort to batch terms of similar frequency together.
    levels = levels[counts[level_rows[levels]].max(axis=1).argsort()]
    left, right, n_terms = np.concatenate(
        list(_count_level_pairs(levels, zero_levels))
    ).T
    tiles = source_positions[level_rows] // SOURCES_PER_TILE
    in_tile_pair = (tiles[left] == tiles[0]) & (tiles[right] == tiles[-1])
    level_structs = (
        block.select(["source", "count", "share"]).take(level_rows).to_struct_array()
    )
    pair_columns = {
        "one": level_structs.take(left[in_tile_pair]),
        "other": level_structs.take(right[in_tile_pair]),
    }
    return pa.table(
        {
            "lang": pa.repeat(block["lang"][0], in_tile_pair.sum()),
            **pair_columns,
            "n_terms": n_terms[in_tile_pair],
        }
    )


def _smoothed_share(count: Column, total_col: str) -> Column:
    """Return the additively smoothed share in billionths, plus one. The decimal cast keeps the product exact."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * SCALE
    return 1 + integer_divide(
        scaled, F.greatest(F.col(total_col) + SMOOTHING * F.col("n_kept"), F.lit(1))
    )


def _triangular_discrimination(p: Column, q: Column) -> Column:
    """Return the triangular discrimination of two shares, rounded down."""
    return integer_divide((p - q) * (p - q), p + q)


def _rank_per_group(df: DataFrame, limit: int | None = None) -> DataFrame:
    order = [F.desc("value"), F.asc("item")]
    if limit is None:
        return df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order)),
        )
    return top_per_key(df, _GROUP_COLUMNS, order, limit).withColumnRenamed(
        "position", "rank"
    )


@dataclass(frozen=True)
class TermProfiles:
    """Persisted per-source ``counts`` of each language's vocabulary, with (lang, source) totals in ``groups``."""

    counts: DataFrame
    groups: LookupTable

    def _with_shares(self) -> DataFrame:
        return self.groups.join(self.counts, _GROUP_COLUMNS, F.col("term")).withColumn(
            "share", _smoothed_share(F.col("count"), "total")
        )

    def _blocked_cells(self) -> DataFrame:
        """Return partial cell counts for all contingency tables, to be summed by the caller."""
        n_blocks = F.greatest(F.ceil(F.col("n_kept") / TERMS_PER_BLOCK), F.lit(1))
        observed_counts = self._with_shares().withColumn(
            "block", F.pmod(F.xxhash64("term"), n_blocks)
        )
        block_sizes = (
            observed_counts.where("is_first")
            .groupBy("lang", "block")
            .agg(F.count("*").alias("n_terms"))
        )
        zero = F.lit(0).cast("bigint")
        source_blocks = self.groups.table.withColumn(
            "block", F.explode(F.sequence(zero, n_blocks - 1))
        )
        zero_counts = join_lookup(
            source_blocks, block_sizes, ["lang", "block"], F.col("source")
        ).withColumns(
            {
                "count": zero,
                "share": _smoothed_share(zero, "total"),
                "n_terms": F.coalesce("n_terms", zero),
            }
        )
        tile, last_tile = (
            integer_divide(F.col(name), SOURCES_PER_TILE)
            for name in ("place", "last_place")
        )
        tile_pairs = F.transform(
            F.sequence(zero, last_tile),
            lambda other_tile: F.sort_array(F.array(tile, other_tile)),
        )
        return (
            observed_counts.unionByName(zero_counts, allowMissingColumns=True)
            .select(
                *_GROUP_COLUMNS,
                "block",
                "place",
                "term",
                "count",
                "share",
                "n_terms",
                F.explode(tile_pairs).alias("tiles"),
            )
            .groupBy("lang", "block", "tiles")
            .applyInArrow(
                _compute_joint_counts,
                f"lang string, one {_LEVEL_SCHEMA}, other {_LEVEL_SCHEMA}, n_terms bigint",
            )
        )

    def joint_tables(self) -> DataFrame:
        """Return ``n_terms`` per pair of counts for each source pair in a language, with ``source`` < ``other``."""
        other_columns = F.col("other.source").alias("other"), F.col(
            "other.count"
        ).alias("other_count")
        cells = self._blocked_cells().where(F.col("n_terms") > 0)
        return cells.groupBy("lang", "one.source", "one.count", *other_columns).agg(
            F.sum("n_terms").alias("n_terms")
        )

    def source_pairs(self) -> DataFrame:
        """For each source, rank the other sources in its language (``item``) by divergence (``value``)."""
        divergence = F.sum(
            F.col("n_terms")
            * _triangular_discrimination(F.col("one.share"), F.col("other.share"))
        ).alias("value")
        pair_columns = F.col("one.source").alias("a"), F.col("other.source").alias("b")
        scored_pairs = (
            self._blocked_cells().groupBy("lang", *pair_columns).agg(divergence)
        )
        return _rank_per_group(
            scored_pairs.selectExpr(
                "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
            )
        )

    def telling_terms(self, limit: int = TOP_TERMS) -> DataFrame:
        """Return each source's most overrepresented terms relative to its language, as ``item`` and ``value``."""
        p = F.col("share")
        q = _smoothed_share(F.col("lang_count"), "lang_total")
        overrepresented = self._with_shares().where(p > q)
        return _rank_per_group(
            overrepresented.select(
                *_GROUP_COLUMNS,
                F.col("term").alias("item"),
                _triangular_discrimination(p, q).alias("value"),
            ),
            limit,
        )


def profile_sources(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> TermProfiles:
    """Count terms per source, keeping those that appear in at least ``min_docs`` documents of the language.

    Null texts, languages and sources are treated as empty strings. Sources without terms are included,
    and duplicate rows count as separate documents. Each text is read once, in full. Tasks pre-aggregate
    their counts before the shuffle, so neither a large source nor a frequent term becomes a hot key.
    """
    sanitized_docs = docs.select(
        sanitize_text(lang).alias("lang"),
        sanitize_text(source).alias("source"),
        sanitize_text(text).alias("text"),
    )
    term_window = Window.partitionBy("lang", "term")
    lang_window = Window.partitionBy("lang")
    counts = (
        sanitized_docs.mapInArrow(
            _count_terms,
            "lang string, source string, term string, count bigint, n_docs bigint",
        )
        .where(F.col("term") != "")
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
        .withColumns(
            {
                "n_docs": F.sum("n_docs").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "is_first": F.col("source") == F.min("source").over(term_window),
            }
        )
    )
    vocab_counts = counts.where(F.col("n_docs") >= min_docs).drop("n_docs")
    vocab_counts = write_table(
        vocab_counts, new_scratch_path(docs.sparkSession, "term-counts")
    )
    group_totals = (
        vocab_counts.unionByName(
            sanitized_docs.select(*_GROUP_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("total"),
            F.count_if("is_first").alias("n_kept"),
        )
        .withColumns(
            {
                "n_kept": F.sum("n_kept").over(lang_window),
                "lang_total": F.sum("total").over(lang_window),
                "place": F.row_number().over(lang_window.orderBy("source")) - 1,
                "last_place": F.count("*").over(lang_window) - 1,
            }
        )
    )
    return TermProfiles(vocab_counts, LookupTable(group_totals))


def audit_sources(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Report pairwise source divergence and overrepresented terms, based on :func:`profile_sources`.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    For a term with count c in a group with total count N and language vocabulary size V, the share is
    ``1 + floor(1e9 (c + 2) / (N + 2 V))``. Two shares score ``floor((p - q)^2 / (p + q))``. Rows with part
    'pair' sum this score over the vocabulary for each other source in the language, giving 0 if the
    vocabulary is empty. Rows with part 'term' list the source's ``top_terms`` most overrepresented terms.
    Rows are ranked by value descending, then by item in byte order. Empty input returns no rows.
    """
    profiles = profile_sources(docs, min_docs, text, lang, source)
    pairs = profiles.source_pairs().withColumn("part", F.lit("pair"))
    terms = profiles.telling_terms(top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select(
        *_GROUP_COLUMNS, "part", "item", "value", "rank"
    )
