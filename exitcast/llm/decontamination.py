"""Find fuzzy matches of benchmark text in documents. See :mod:`exitcast.llm.passages` for filtering and alignment.

A benchmark of up to ``MAX_BROADCAST_BYTES`` is broadcast as text. Each task indexes it block by
block and searches its own partition, so documents are read once and never shuffled.

A larger benchmark is joined to the distinct texts on their q-grams. Spark counts shared q-grams per
diagonal band, and a text is aligned only with items that reach the q-gram lemma's bound in some band.
Both strategies return the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import column
from exitcast.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    sizes_to_offsets,
    release_memory,
    split_by_size,
    rebatch_by_bytes,
    sanitize_text,
)
from exitcast.llm.joins import LookupTable, join_lookup, unique_column_name
from exitcast.llm.letters import (
    normalize_text,
    build_normalization_table,
    hash_char_ngrams,
)
from exitcast.llm.passages import ItemSearch, MatchRule, normalize_item
from exitcast.runtime import checkpointed

MAX_BROADCAST_BYTES = 128 << 20
# A task indexes BLOCK_BYTES of items at a time, and searches SEARCH_BYTES of documents with each index.
BLOCK_BYTES = 2 << 20
SEARCH_BYTES = 64 << 20


def _build_leaks_schema(items: DataFrame) -> str:
    return f"array<struct<start:bigint,end:bigint,item_id:{dict(items.dtypes)['item_id']},edits:int>>"


def _group_matches_by_text(
    n_texts: int, matches: np.ndarray, ids: pa.Array
) -> pa.Array:
    """Group the matches from :meth:`ItemSearch.search` into one list per text."""
    rows, item_indices, starts, ends, edits = matches[matches[:, 0].argsort()].T
    fields = {
        "start": starts,
        "end": ends,
        "item_id": ids.take(item_indices),
        "edits": edits.astype(np.int32),
    }
    offsets = sizes_to_offsets(np.bincount(rows, minlength=n_texts))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _search_by_broadcast(text: Column, items: DataFrame, rule: MatchRule) -> Column:
    """Find leaks in a text column, using a benchmark that is small enough to broadcast."""
    table = items.toArrow()
    norm_table = build_normalization_table()
    blocks = list(
        split_by_size(
            pc.binary_length(table["item"]).to_numpy() + ROW_BYTES, BLOCK_BYTES
        )
    )
    broadcast_items = items.sparkSession.sparkContext.broadcast(table)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def build_index(start: int, stop: int) -> ItemSearch:
            return ItemSearch(
                broadcast_items.value["item"][start:stop].to_pylist(), rule, norm_table
            )

        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for batch in rebatch_by_bytes(
            record_batches, "text", SEARCH_BYTES if len(blocks) > 1 else SLICE_BYTES
        ):
            texts, matches = batch["text"], [np.empty((0, 5), np.int64)]
            for block, (start, stop) in product(
                blocks,
                split_by_size(pc.binary_length(texts).to_numpy(), 2 * SLICE_BYTES),
            ):
                matches.append(
                    build_index(*block).search(texts[start:stop])
                    + [start, block[0], 0, 0, 0]
                )
            yield _group_matches_by_text(
                len(texts),
                np.concatenate(matches),
                broadcast_items.value["item_id"].combine_chunks(),
            )
            release_memory()

    return F.arrow_udf(search, _build_leaks_schema(items))(text)


def _build_qgram_batch(
    chars: np.ndarray, q: int, position_col: str, **constants: int
) -> pa.RecordBatch:
    qgrams = hash_char_ngrams(chars, q).astype(np.int64) + (q << 32)
    constant_columns = {
        name: np.full(len(qgrams), value) for name, value in constants.items()
    }
    return pa.record_batch(
        {"gram": qgrams, position_col: np.arange(len(qgrams)), **constant_columns}
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: MatchRule, norm_table: np.ndarray
) -> DataFrame:
    """Return the ``(text_no, item_no)`` pairs that share enough q-grams in a diagonal band."""

    def extract_item_qgrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if len(chars := normalize_item(row["item"], norm_table)):
                q, bound = rule.filter_for(len(chars))
                yield _build_qgram_batch(
                    chars, q, "place", item_no=row["item_no"], bound=bound
                )

    schema = "gram bigint, place bigint, item_no bigint, bound bigint"
    item_qgrams = LookupTable(
        items.select("item_no", "item").mapInArrow(extract_item_qgrams, schema)
    )
    qgram_lengths = [
        q
        for (q,) in item_qgrams.table.select(F.shiftright("gram", 32))
        .distinct()
        .collect()
    ]

    def extract_text_qgrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chars, _ = normalize_text(f"{row['text']} ", norm_table)
            yield from (
                _build_qgram_batch(chars, q, "position", text_no=row["text_no"])
                for q in qgram_lengths
            )

    text_qgrams = texts.mapInArrow(
        extract_text_qgrams, "gram bigint, position bigint, text_no bigint"
    )
    diagonal = F.col("position") - F.col("place")
    overlap = rule.max_edits()
    bands = F.array_distinct(
        F.array(
            *(F.floor((diagonal - shift) / (2 * overlap + 1)) for shift in (0, overlap))
        )
    )
    hits = item_qgrams.join(
        text_qgrams, ["gram"], F.col("text_no"), "inner"
    ).withColumn("band", F.explode(bands))
    candidates = (
        hits.groupBy("text_no", "item_no", "bound", "band")
        .count()
        .where(F.col("count") >= F.col("bound"))
    )
    return candidates.select("text_no", "item_no").distinct()


def _search_by_join(
    texts: DataFrame, items: DataFrame, rule: MatchRule, n_blocks: int
) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each distinct contaminated text, for a benchmark of any size.

    Texts and items use their hashes as join keys. A collision only adds a candidate pair to verify.
    """
    texts = checkpointed(
        texts.distinct().withColumn("text_no", F.xxhash64("text")), eager=True
    )
    items = items.withColumn("item_no", F.xxhash64("item"))
    norm_table = build_normalization_table()
    candidates = (
        join_lookup(
            _find_candidate_pairs(texts, items, rule, norm_table),
            items,
            ["item_no"],
            F.col("text_no"),
            "inner",
        )
        .groupBy("text_no", F.pmod("item_no", F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("item_id", "item")).alias("items"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            ids, item_texts = row["items"].flatten().flatten()
            matches = ItemSearch(item_texts.to_pylist(), rule, norm_table).search(
                row["text"]
            )
            yield row.select(["digest"]).append_column(
                "leaks", _group_matches_by_text(1, matches, ids)
            )

    joined = texts.join(candidates, "text_no").select(
        F.sha2("text", 256).alias("digest"), "text", "items"
    )
    verified = joined.mapInArrow(
        verify, f"digest string, leaks {_build_leaks_schema(items)}"
    ).where(F.size("leaks") > 0)
    return verified.groupBy("digest").agg(F.flatten(F.collect_list("leaks")))


def _with_leaks(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    rule: MatchRule,
    text: str,
    item_key: str,
    item_text: str,
) -> DataFrame:
    """Add the column ``name`` with the sorted matching spans of each row's text, or null if there are none."""
    items = benchmark.select(
        column(item_key).alias("item_id"), sanitize_text(item_text).alias("item")
    )
    n_bytes = items.agg(F.sum(F.octet_length("item") + ROW_BYTES)).first()[0] or 0
    if n_bytes <= MAX_BROADCAST_BYTES:
        result = docs.withColumn(
            name, _search_by_broadcast(sanitize_text(text), items.distinct(), rule)
        )
    else:
        digest_col = unique_column_name(docs, "_digest")
        texts = docs.select(sanitize_text(text).alias("text"))
        leaks = _search_by_join(
            texts, items.distinct(), rule, n_bytes // BLOCK_BYTES + 1
        ).toDF(digest_col, name)
        salt = F.to_json(
            F.struct(
                *(column(col_name) for col_name in docs.columns if col_name != text)
            )
        )
        result = join_lookup(
            docs.withColumn(digest_col, F.sha2(sanitize_text(text), 256)),
            leaks,
            [digest_col],
            salt,
        ).drop(digest_col)
    return result.withColumn(name, F.when(F.size(name) > 0, F.sort_array(name)))


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return ``key``, ``contaminated`` and ``leaks`` (the spans from :func:`find_leaks`) for each input row."""
    selected = docs.select(column(key).alias("key"), column(text).alias("text"))
    result = _with_leaks(
        selected, "leaks", benchmark, rule, "text", item_key, item_text
    )
    return result.select(
        F.col("key").alias(key),
        F.col("leaks").isNotNull().alias("contaminated"),
        "leaks",
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per document span that matches an item: ``key``, ``item_id``, ``start``, ``end``, ``edits``.

    ``start`` and ``end`` are zero-based code point offsets (end exclusive), and ``edits`` is the edit
    distance of the span's closest passage. A span can extend beyond an excerpt by as much as the allowed
    edits permit. Ties between alignments in a band are broken by earliest start, then earliest end.

    Each text is searched in full for every item. On either side, an empty table or a text that is null
    or has no letters or digits produces no matches. Benchmark items are deduplicated; duplicate
    documents and null keys are preserved.
    """
    flagged = flag_leaks(docs, benchmark, rule, key, text, item_key, item_text).toDF(
        "key", "contaminated", "leaks"
    )
    # With a plain inline, the optimizer would insert a filter before it and run the search twice.
    spans = flagged.select("key", F.inline_outer("leaks")).where(
        F.col("edits").isNotNull()
    )
    return spans.select(F.col("key").alias(key), "item_id", "start", "end", "edits")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a match, preserving all columns."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, leaks_col, benchmark, rule, text, item_key, item_text)
        .where(F.col(leaks_col).isNull())
        .drop(leaks_col)
    )
