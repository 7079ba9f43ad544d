"""Find near duplicates by SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints that differ in at most ``max_distance`` bits differ in at most
``max_distance // segments`` bits of some segment. Each fingerprint is therefore indexed in one hash
table per segment, and probes the small Hamming ball around each of its segments. Candidates are
verified on all 64 bits. There are no false negatives, and exact duplicates add no search cost
because only distinct fingerprints are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from exitcast.functions.columns import column, nested_literal
from exitcast.llm.batches import make_batched_udf, split_by_size, sanitize_text
from exitcast.llm.components import connected_components, to_star_edges
from exitcast.llm.joins import LookupTable, join_lookup, materialize, unique_column_name
from exitcast.runtime import checkpointed

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLES_PER_BATCH = 1 << 16
# Buckets with more entries than this are treated as skewed and split into chunks of about this size.
BUCKET_PIECE = 1_024
EDGES_PER_BATCH = 1 << 20


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        batch = np.fromiter(hashes, "<u8", min(SHINGLES_PER_BATCH, n_shingles - start))
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column: a bit is set if over half of the shingles' XXH64 hashes set it.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle. Null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(value, shingle_words) for value in values], pa.int64()
        )

    return make_batched_udf(fingerprint_batch, "bigint")(sanitize_text(text))


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _build_hamming_balls(max_distance: int, segments: int) -> list[dict]:
    """List each segment's mask with every bit-flip pattern needed to find all pairs within ``max_distance``."""
    radius, remainder = divmod(max_distance, segments)
    bounds = [BITS * segment // segments for segment in range(segments + 1)]
    return [
        {
            "segment": segment,
            "mask": _to_signed(2**high - 2**low),
            "flip": _to_signed(sum(1 << bit for bit in bits)),
        }
        for segment, (low, high) in enumerate(pairwise(bounds))
        for n_flips in range(radius + (segment <= remainder))
        for bits in combinations(range(low, high), n_flips)
    ]


def _generate_probes(
    fingerprints_df: DataFrame, hamming_balls: list[dict]
) -> DataFrame:
    """Generate the buckets to probe for each fingerprint. In each pair of buckets, only the higher probes the lower."""
    flips = F.inline(
        nested_literal(
            hamming_balls, "array<struct<segment:int,mask:bigint,flip:bigint>>"
        )
    )
    source_bucket = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_bucket = source_bucket.bitwiseXOR(F.col("flip"))
    return (
        fingerprints_df.select("*", flips)
        .where(probe_bucket <= source_bucket)
        .withColumn("bucket", probe_bucket)
        .drop("mask")
    )


def _plan_skewed_buckets(
    entries_df: DataFrame, hamming_balls: list[dict]
) -> LookupTable:
    """Compute salt counts for buckets that are skewed or probed by a skewed bucket.

    ``n_pieces`` is the number of salts on the index side, and ``n_lanes`` the number on the probe side.
    """
    skewed_df = (
        entries_df.groupBy("segment", "bucket")
        .count()
        .where(F.col("count") > BUCKET_PIECE)
    )
    probed_df = _generate_probes(
        skewed_df.toDF("own_segment", "fingerprint", "count"), hamming_balls
    ).where("segment = own_segment")
    bucket_size = F.max(F.when(F.col("flip") == 0, F.col("count")).otherwise(1))
    salt_counts = F.ceil(bucket_size / BUCKET_PIECE).alias("n_pieces"), F.ceil(
        F.sum("count") / BUCKET_PIECE
    ).alias("n_lanes")
    return LookupTable(probed_df.groupBy("segment", "bucket").agg(*salt_counts))


def _join_probes_to_buckets(
    fingerprints_df: DataFrame, hamming_balls: list[dict]
) -> DataFrame:
    """Join each probe's ``fingerprint`` to every chunk of its bucket, returned as the ``stored`` array.

    Each pair of index salt and probe salt is a separate join key, which spreads a skewed bucket over many tasks.
    """
    bucket_keys = ["segment", "bucket"]
    fingerprint = F.col("fingerprint")
    entries_df = _generate_probes(
        fingerprints_df, [pattern for pattern in hamming_balls if pattern["flip"] == 0]
    )
    skew_plan = _plan_skewed_buckets(entries_df, hamming_balls)

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64(fingerprint), F.coalesce(count_col, F.lit(1)))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(count_col, F.lit(1)) - 1))

    salt_key = (F.shiftleft("piece", 32) + F.col("lane")).alias("tile")
    index_df = (
        skew_plan.join(entries_df, bucket_keys, fingerprint)
        .groupBy(*bucket_keys, "n_lanes", assign_salt("n_pieces").alias("piece"))
        .agg(F.collect_list(fingerprint).alias("stored"))
        .withColumn("lane", explode_salts("n_lanes"))
    )
    probes_df = skew_plan.join(
        _generate_probes(fingerprints_df, hamming_balls), bucket_keys, fingerprint
    ).withColumn("lane", assign_salt("n_lanes"))
    probes_df = probes_df.withColumn("piece", explode_salts("n_pieces")).select(
        *bucket_keys, salt_key, fingerprint
    )
    return probes_df.join(
        index_df.select(*bucket_keys, salt_key, "stored"), [*bucket_keys, "tile"]
    ).select(fingerprint, "stored")


def _batches_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.list_value_length(batch["near"]).to_numpy()
        for start, stop in split_by_size(counts, EDGES_PER_BATCH):
            rows = batch.slice(start, stop - start)
            sources = np.repeat(rows["fingerprint"].to_numpy(), counts[start:stop])
            yield pa.record_batch(
                list(to_star_edges(sources, rows["near"].flatten().to_numpy())),
                ["node", "root"],
            )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = 2
) -> DataFrame:
    """Build ``(node, root)`` edges with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    Each probe fetches its candidates as one array, and each batch of verified pairs is immediately reduced
    to a spanning forest. A large cluster of near duplicates therefore never explodes into one row per pair.
    """
    if not (0 <= max_distance < BITS and 1 <= segments <= BITS):
        raise ValueError(
            f"Need a distance from 0 to {BITS - 1}, and 1 to {BITS} segments"
        )
    fingerprint = F.col("fingerprint")
    matches = F.filter(
        "stored",
        lambda candidate: F.bit_count(candidate.bitwiseXOR(fingerprint)).between(
            1, max_distance
        ),
    )
    matches_df = _join_probes_to_buckets(
        fingerprints_df.select(fingerprint),
        _build_hamming_balls(max_distance, segments),
    ).select(fingerprint, matches.alias("near"))
    return matches_df.where(F.size("near") > 0).mapInArrow(
        _batches_to_star_edges, "node bigint, root bigint"
    )


def _assign_components(df: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Given ``member`` and ``fingerprint`` columns, add the smallest member of each connected component as ``leader``."""
    df = checkpointed(df, eager=True)
    fingerprints_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n_rows")
        )
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, segments)
    )

    roots_df = components_df.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    duplicates_df = fingerprints_df.join(roots_df, "fingerprint", "left").where(
        F.col("root").isNotNull() | (F.col("n_rows") > 1)
    )
    duplicates_df = materialize(
        duplicates_df.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    leaders_df = join_lookup(
        duplicates_df,
        duplicates_df.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
        F.col("fingerprint"),
    )
    assigned_df = join_lookup(
        df, leaders_df.select("fingerprint", "leader"), ["fingerprint"], F.col("member")
    )
    return assigned_df.withColumn("leader", F.coalesce("leader", "member"))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` (the smallest key in the component) for each input row.

    Null and blank texts form one component. Identical rows are treated like any other duplicates.
    ``component_id`` is null only if every key in the component is null. Empty input returns no rows.
    """
    fingerprints_df = docs.select(
        column(key).alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    components_df = _assign_components(fingerprints_df, max_distance, segments)
    return components_df.select(
        F.col("member").alias(key), "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_duplicate_groups` component, preserving all columns.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by the hash of the
    text, and arbitrarily among rows with the same key and text.
    """
    member_key = F.struct(
        column(key).isNull().alias("is_last"),
        column(key).alias("key"),
        F.xxhash64(sanitize_text(text)),
    )
    member_key = member_key.cast(
        f"struct<is_last:boolean,key:{docs.select(column(key)).dtypes[0][1]},digest:bigint>"
    )
    fingerprints_df = docs.select(
        member_key.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    members_df = (
        _assign_components(fingerprints_df, max_distance, segments)
        .groupBy("member", "leader")
        .count()
    )
    is_leader = F.col("member") == F.col("leader")

    member_col = unique_column_name(docs, "_member")
    duplicates_df = members_df.where(~is_leader | (F.col("count") > 1)).select(
        F.col("member").alias(member_col), is_leader.alias("stays")
    )
    duplicates_df = materialize(duplicates_df)
    keyed_df = docs.withColumn(member_col, member_key)
    salt_by = column(key)
    deduped_df = join_lookup(
        keyed_df, duplicates_df.select(member_col), [member_col], salt_by, "left_anti"
    )
    tied_leaders_df = duplicates_df.where("stays").select(member_col)
    if not tied_leaders_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            join_lookup(
                keyed_df, tied_leaders_df, [member_col], salt_by, "left_semi"
            ).dropDuplicates([member_col])
        )
    return deduped_df.select(*map(column, docs.columns))
