import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from exitcast.llm import minhash
from exitcast.llm.minhash import MinHashConfig
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns
from tests.test_plans import explain_plan


def jaccard(left: str, right: str) -> float:
    word_lists = (text.lower().split() for text in (left, right))
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def test_bins_use_min_hash_of_first_non_empty_bin_in_probe_order(spark):
    config = MinHashConfig(shingle_words=2, bins=32, bits=16)
    docs = table(
        spark, [(i, prose(i, n_words)) for i, n_words in enumerate([1, 3, 6, 20, 300])]
    )
    hashed = docs.select(
        "doc_id", minhash._shingle_hashes(F.split("text", " "), config)
    )

    bin_pairs = spark.range(32).selectExpr(
        "int(id) AS own", f"explode(sequence(-{minhash.DIRECT_PROBES}, 31)) AS other"
    )
    probe_hashes = {
        (bin_id, other): value
        for bin_id, other, value in bin_pairs.selectExpr(
            "*", "xxhash64(own, other)"
        ).collect()
    }
    bin_rows = []
    for doc_id, hashes in hashed.collect():
        min_hashes = {
            (value >> 59) + 16: value for value in sorted(hashes, reverse=True)
        }
        for bin_id in range(32):
            probes = [
                probe_hashes[bin_id, -attempt] % 32
                for attempt in range(1, minhash.DIRECT_PROBES + 1)
            ]
            probe_order = [
                bin_id,
                *probes,
                *sorted(range(32), key=lambda other: probe_hashes[bin_id, other]),
            ]
            bin_rows.append(
                (
                    doc_id,
                    bin_id,
                    next(
                        min_hashes[other]
                        for other in probe_order
                        if other in min_hashes
                    ),
                )
            )
    bin_values = table(spark, bin_rows, "doc_id bigint, bin int, value bigint")
    low_bits = bin_values.selectExpr("*", "xxhash64(value, bin) & 65535")
    expected = [
        "".join(
            f"{row[3]:04x}" for row in sorted(low_bits.collect()) if row.doc_id == i
        )
        for i in range(5)
    ]
    result = minhash.with_fingerprint(docs, scheme=config).select(
        "doc_id", minhash.to_hex(F.col("fingerprint"))
    )
    assert collect_sorted_rows(result) == list(enumerate(expected))


@pytest.mark.parametrize("scheme", [MinHashConfig(), MinHashConfig(bins=512, bits=1)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, scheme):
    pairs = []
    for i in range(150):
        words = prose(i, (12, 60, 900)[i % 3]).split()
        n_shared = len(words) * (5 + i % 5) // 10
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    [*words[:n_shared], prose(f"other{i}", len(words) - n_shared)]
                ),
            )
        )
    pairs_df = table(spark, pairs, "one string, other string")
    for column in ("one", "other"):
        pairs_df = minhash.with_fingerprint(pairs_df, column, f"{column}_print", scheme)
    result = pairs_df.select(
        "one",
        "other",
        minhash.estimate_jaccard(F.col("one_print"), F.col("other_print"), scheme),
    )
    errors = np.array(
        [estimate - jaccard(left, right) for left, right, estimate in result.collect()]
    )
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.05


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  word"),
        (None, " one\tWORD"),
        *[(5, "other")] * 2,
        (6, long_text),
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, (7, long_text[:-50_000])])
    ).withColumn("_fingerprint_step", F.lit(1))
    result = minhash.with_fingerprint(docs)
    assert result.columns == docs.columns and collect_sorted_rows(
        result.drop("fingerprint")
    ) == collect_sorted_rows(docs.drop("fingerprint"))
    fingerprints = dict(result.select("doc_id", "fingerprint").collect())
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[None] != fingerprints[5]
    )

    pairs = [
        (0, fingerprints[4], fingerprints[4]),
        (1, fingerprints[4], fingerprints[5]),
        (2, fingerprints[6], fingerprints[7]),
        (3, fingerprints[4], None),
    ]
    pairs_df = table(spark, pairs, "i int, a array<bigint>, b array<bigint>")
    similarities = [
        value
        for _, value in collect_sorted_rows(
            pairs_df.select("i", minhash.estimate_jaccard(F.col("a"), F.col("b")))
        )
    ]
    assert similarities == [
        1,
        pytest.approx(0, abs=0.06),
        pytest.approx(0.97, abs=0.04),
        None,
    ]
    assert minhash.with_fingerprint(table(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = explain_plan(
        minhash.with_fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("split(") == 1
    )


def test_config_rejects_non_power_of_two_bins():
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(bins=100)
