import hashlib
import json
import os
import random
import re
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exitcast.llm import bpe, queries
from tests.llm.support import prose, collect_sorted_rows, table, with_clashing_columns

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
# Synthetic fragments that cover edge cases of the pre-tokenization regex.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\0'!<é字😀",
    "  ",
    " ",
    "'s",
    "'LL",
    "the",
    "aaa",
    "e\u0301",
]
FRAGMENTS += ["42", "½", "€", "、", "<|endoftext|>", "<|endoftext", "Ġ"]


@pytest.fixture(scope="module")
def own():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZERS / bpe.DEFAULT_FILE))


def assert_same_ids(tokenizer, reference_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    comparisons = zip(texts, np.split(ids, offsets[1:-1]), expected, strict=True)
    assert [
        ascii(text[:60])
        for text, actual_ids, encoding in comparisons
        if actual_ids.tolist() != encoding.ids
    ] == []
    assert tokenizer.decode(ids, offsets).to_pylist() == texts


def test_random_text_encoding_matches_reference(own, library):
    rng = random.Random(0)
    assert_same_ids(
        own,
        library,
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)],
    )


def test_word_boundaries_match_reference_across_unicode_planes(own, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_same_ids(
        own,
        library,
        [f"{character}'s 1{character}'s" for character in map(chr, code_points)],
    )


def test_character_classes_match_reference_for_all_code_points(own, library):
    for start in range(0, sys.maxunicode, 0x800):
        text = "".join(
            chr(code_point)
            for code_point in range(start, start + 0x800)
            if not 0xD800 <= code_point < 0xE000
        )
        expected = [
            span for _, span in library.pre_tokenizer.pre_tokenize_str(f"a{text}1")
        ]
        assert [
            word.span() for word in re.finditer(own.pattern, f"a{text}1")
        ] == expected


def test_long_words_and_tied_merge_ranks(own, library):
    rng = random.Random(1)
    lengths = (*range(1, 9), bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 20_001)
    words = [
        unit * n for unit in ("a", "ab", " ", "\n", "=", "0", "字") for n in lengths
    ]
    assert_same_ids(
        own, library, [*words, *("".join(rng.choices("etaoin", k=n)) for n in lengths)]
    )
    assert_same_ids(own, library, ["a" * 1_000])


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, own, packed):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(0, 700_000)),
        (None, "no key"),
        *[(4, "twice <|endoftext|>")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows))
    expected = collect_sorted_rows(docs.selectExpr("doc_id", "coalesce(text, '')"))
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(docs, own, packed=packed), own))
        == expected
    )
    round_trip_df = bpe.encode_and_decode(docs, own, packed=packed)
    assert collect_sorted_rows(round_trip_df.select("doc_id", "decoded")) == expected
    assert bpe.encode_and_decode(table(spark, []), own, packed=packed).collect() == []


def test_malformed_id_decoding_matches_reference(spark, own, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [15496, None, 10**6, -1, 995], [*partial_char_ids, 995]]
    decoded = bpe.decode(
        table(spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"), own
    )
    assert collect_sorted_rows(decoded) == list(
        enumerate(["", "", "Hello world", library.decode(id_lists[3])])
    )
    packed_rows = [(1, np.array([15496], "<u4").tobytes() + b"\1"), (2, None)]
    truncated_df = table(spark, packed_rows, "doc_id bigint, token_ids binary")
    assert collect_sorted_rows(bpe.decode(truncated_df, own)) == [(1, "Hello"), (2, "")]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = {
        "model": {"type": "BPE", "end_of_word_suffix": "</w>"},
        "normalizer": {"type": "Lowercase"},
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="a normalizer.*end_of_word_suffix"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_token_digests_query_matches_reference(spark, data_dir, library):
    digests = (
        queries.token_digests(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    for row, encoding in zip(
        digests.itertuples(), library.encode_batch(digests.text.tolist()), strict=True
    ):
        assert row.n_tokens == len(encoding.ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(np.array(encoding.ids, "<u4").tobytes()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
