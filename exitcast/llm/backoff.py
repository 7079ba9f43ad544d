"""Score documents with a stupid-backoff language model (Brants et al., 2007), using joins on n-gram hashes.

A word's score is the relative frequency of its longest n-gram found in the corpus, multiplied by
``alpha`` for each backoff to a shorter one. The model is fully distributed:

1. Each task encodes its input texts as chunks of word IDs, so no raw text is shuffled.
2. Each chunk is exploded into n-grams and pre-aggregated, so frequent phrases do not become hot keys.
3. The partial counts are hash-partitioned and summed into a count table, which can be saved.
4. The n-grams are joined to a count table and regrouped by chunk, where scores are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh64_intdigest

from exitcast.functions.columns import column
from exitcast.llm import count_tables
from exitcast.llm.batches import release_memory, rebatch_by_bytes, sanitize_text
from exitcast.llm.count_tables import (
    CountTable,
    pack_integers,
    unpack_responses,
    partition_counts,
    unpack_integers,
)
from exitcast.runtime import create_local_df
from exitcast.sources.storage import literal, back_up_existing_output, write_table

ORDER = 3
ALPHA = 0.4
CHUNK_BYTES = 10 << 20
# Estimate used only for partition sizing.
BYTES_PER_WORD = 6
SCORES_SCHEMA = "n_words bigint, n_backoffs bigint, log10_score double"

# `words` holds indices into `vocabulary`, the hashes of the distinct words. `lengths` holds each text's word count.
_CHUNK_SCHEMA = (
    "sender bigint, n_words bigint, vocabulary binary, words binary, lengths binary"
)
# Hash of the empty n-gram, whose count is the total number of words.
_EMPTY_NGRAM_KEY = np.zeros(1, np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _encode_chunk(docs: pa.RecordBatch, sender: int) -> pa.RecordBatch:
    """Tokenize and dictionary-encode a batch of documents into a single chunk row."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(docs["text"]))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary.cast(pa.binary()).to_pylist()
    word_ids = tokens.indices.to_numpy()
    is_word = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[word_ids]
    lengths = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(docs)
    )
    return pa.record_batch(
        {
            "sender": [sender],
            "n_words": [lengths.sum()],
            "vocabulary": [
                pack_integers(
                    np.fromiter(
                        map(xxh64_intdigest, vocabulary, repeat(0)),
                        np.uint64,
                        len(vocabulary),
                    )
                )
            ],
            "words": [pack_integers(word_ids[is_word])],
            "lengths": [pack_integers(lengths)],
            "keys": pa.ListArray.from_arrays([0, len(docs)], docs["key"]),
        }
    )


def _chunk_documents(
    docs: DataFrame, key: Column, text: str, order: int
) -> tuple[DataFrame, int]:
    """Return the documents as chunks identified by ``sender``, and the partition bits needed for their n-grams."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, batch in enumerate(
            rebatch_by_bytes(batches, "text", CHUNK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield _encode_chunk(batch, sender)
        release_memory()

    text_df = docs.select(key.alias("key"), sanitize_text(text).alias("text"))
    n_words = (
        docs.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    ) // BYTES_PER_WORD
    bits = count_tables.partition_bits(
        order * n_words, docs.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType.fromDDL(_CHUNK_SCHEMA).add(
        "keys", ArrayType(text_df.schema["key"].dataType)
    )
    # Sort for determinism, so a retried task produces identical chunks.
    return (
        text_df.sortWithinPartitions("key", "text").mapInArrow(
            encode_partition, schema
        ),
        bits,
    )


def _hash_ngrams(
    chunk: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document index and, per order, the hash of the n-gram ending at that word (0 if none)."""
    vocabulary, word_ids, lengths = (
        unpack_integers(chunk[name][0].as_py())
        for name in ("vocabulary", "words", "lengths")
    )
    doc_indices = np.repeat(
        np.arange(len(lengths), dtype=np.int32), lengths.view(np.int64)
    )
    ngrams = np.zeros((order, len(doc_indices)), np.uint64)
    ngrams[0] = vocabulary[word_ids.view(np.int64)]
    for shorter, longer in pairwise(ngrams):
        context = shorter[:-1] * _HASH_MULTIPLIER
        has_context = (doc_indices[1:] == doc_indices[:-1]) & (context != 0)
        longer[1:] = np.where(
            has_context,
            (context ^ context >> np.uint64(32)) * _HASH_MULTIPLIER + ngrams[0, 1:],
            0,
        )
    return doc_indices, ngrams


def _count_chunk_ngrams(
    chunk: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        np.append(_EMPTY_NGRAM_KEY, _hash_ngrams(chunk, order)[1]), return_counts=True
    )
    counts[0] = chunk["n_words"][0].as_py()
    return keys, counts


def _build_ngram_blocks(chunks: DataFrame, order: int, bits: int) -> DataFrame:
    """Return each chunk's distinct n-grams and their partial counts as hash-partitioned blocks."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield from partition_counts(
                chunk["sender"][0].as_py(), *_count_chunk_ngrams(chunk, order), bits
            ).to_batches()

    return chunks.mapInArrow(explode_ngrams, count_tables.BLOCK_SCHEMA)


def _score_chunk(
    chunk: pa.Table, responses: pa.Table, order: int, alpha: float, self_count: int
) -> pa.Table:
    """Score a chunk's documents. ``self_count`` is 1 if the counts include them, for leave-one-out scoring."""
    doc_indices, ngrams = _hash_ngrams(chunk, order)
    keys = np.sort(np.append(_EMPTY_NGRAM_KEY, ngrams))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    totals = unpack_responses(keys, responses)

    def lookup_counts(hashes: np.ndarray) -> np.ndarray:
        sort_indices = hashes.argsort()
        counts = np.empty(len(hashes), np.int64)
        counts[sort_indices] = (
            totals[np.searchsorted(keys, hashes[sort_indices])] - self_count
        )
        return counts

    counts = lookup_counts(ngrams[0])
    scores, n_backoffs = (counts + 1) / (totals[0] - self_count + 1), np.zeros(
        len(doc_indices), np.int32
    )
    for hashes in ngrams[1:]:
        context_counts, counts, has_ngram = (
            np.maximum(np.roll(counts, 1), 1),
            lookup_counts(hashes),
            hashes != 0,
        )
        is_known = has_ngram & (counts > 0)
        scores = np.where(
            is_known,
            counts / context_counts,
            np.where(has_ngram, alpha * scores, scores),
        )
        n_backoffs = np.where(is_known, 0, n_backoffs + has_ngram)

    doc_keys = chunk["keys"][0].values
    sums = (
        np.bincount(doc_indices, values, len(doc_keys))
        for values in (None, n_backoffs, np.log10(scores))
    )
    typed_sums = (
        values.astype(dtype)
        for values, dtype in zip(sums, (np.int64, np.int64, float), strict=True)
    )
    return pa.table(
        [doc_keys, *typed_sums], ["key", "n_words", "n_backoffs", "log10_score"]
    )


@dataclass(frozen=True)
class NgramCounts:
    """Language model of n-gram counts up to ``order``, keyed by hash. Key 0 holds the total word count."""

    table: CountTable
    order: int

    def save(self, folder: str) -> NgramCounts:
        """Write the model as Parquet, overwriting any existing one, and return the reloaded model."""
        spark = self.table.blocks.sparkSession
        settings = create_local_df(
            spark, [(self.order, self.table.bits)], "order int, bits int"
        ).coalesce(1)
        # Move the old settings away first and write the new ones last, so they never mismatch the blocks.
        back_up_existing_output(settings, f"{folder}/settings")
        write_table(self.table.blocks, f"{folder}/blocks")
        write_table(settings, f"{folder}/settings")
        return load_counts(spark, folder)


def load_counts(spark: SparkSession, folder: str) -> NgramCounts:
    """Load a model written by :meth:`NgramCounts.save`."""
    order, bits = spark.read.parquet(literal(f"{folder}/settings")).first()
    return NgramCounts(
        CountTable(spark.read.parquet(literal(f"{folder}/blocks")), bits), order
    )


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, text: str = "text"
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words, without pruning rare n-grams or deduplicating rows.

    Text is lowercased and split on ASCII whitespace. Null and empty texts contain no words.
    """
    if order < 1:
        raise ValueError("Need an order of at least 1")
    chunks, bits = _chunk_documents(corpus, F.lit(False), text, order)
    return NgramCounts(
        count_tables.sum_counts(_build_ngram_blocks(chunks, order, bits), bits), order
    )


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    order: int = ORDER,
    alpha: float = ALPHA,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_backoffs``, ``log10_score`` and per-word ``perplexity`` for each input row.

    If ``counts`` is omitted, it is computed from ``docs`` and each word's own occurrence is excluded
    (leave-one-out). Words at the start of a text use the available context. Unigrams are smoothed
    as ``(count + 1) / (total words + 1)``.

    Null or empty texts have zero words, a score of 0 and null perplexity. Long texts are not truncated.
    Null keys pass through, duplicate rows are each counted and scored, and empty input returns no rows.
    """
    if not (1 <= order <= (counts.order if counts else order) and 0 < alpha <= 1):
        raise ValueError(
            "Need an order from 1 to that of the counts, and an alpha above 0 and at most 1"
        )
    chunks, bits = _chunk_documents(docs, column(key), text, order)
    # Both passes over the chunks reuse this shuffle.
    chunks = chunks.repartition("sender")
    table, self_count = (counts.table, 0) if counts else (None, 1)
    bits = max(bits, table.bits) if table else bits
    responses = count_tables.join_counts(
        _build_ngram_blocks(chunks, order, bits), bits, table
    )

    schema = StructType(
        [
            docs.select(column(key).alias("key")).schema[0],
            *StructType.fromDDL(SCORES_SCHEMA),
        ]
    )
    cogrouped = chunks.groupBy("sender").cogroup(responses.groupBy("sender"))
    scored = cogrouped.applyInArrow(
        lambda chunk, chunk_responses: _score_chunk(
            chunk, chunk_responses, order, alpha, self_count
        ),
        schema,
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed("key", key)
