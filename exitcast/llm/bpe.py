"""Byte-level BPE encoding and decoding, with the vocabulary of a Hugging Face ``tokenizer.json``.

A word is stored as a contiguous array of tokens and a parallel array of merge ranks for adjacent
pairs. Each step finds the lowest rank, merges that pair and updates the two neighbouring ranks. Words
with the same token count are stacked into one matrix so the steps are vectorized, and each distinct
word in a batch is encoded only once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from exitcast.functions.columns import column
from exitcast.llm.batches import (
    make_batched_udf,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    sanitize_text,
)
from exitcast.llm.word_pattern import FIRST_ASTRAL, word_pattern

DEFAULT_FILE = "byte_bpe_50k.json"
# The possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Repeatedly scanning for the minimum rank is quadratic, so longer words use a heap instead.
SHORT_WORD_BYTES = 128
SLICE_BYTES = 4 << 20
NO_MERGE = np.iinfo(np.int32).max

_ID_TYPE = np.dtype("<u4")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, otherwise one from U+0100 upwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _gather(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
):
    """Concatenate the lists at ``indices``, and map ``group_offsets`` (into ``indices``) to offsets in the result."""
    lists = from_bytes(values, offsets * values.itemsize).take(indices)
    data, byte_offsets = get_bytes_and_offsets(lists)
    return data.view(values.dtype), byte_offsets[group_offsets] // values.itemsize


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer on flat arrays. ``pairs`` holds sorted ``left << 32 | right`` keys, parallel to ``pair_ranks``."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added: dict[str, int]
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    pattern: str
    basic_plane_pattern: str

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each (left, right) token pair, or ``NO_MERGE`` if it has none."""
        pair_keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[positions] == pair_keys, self.pair_ranks[positions], NO_MERGE
        )

    def _merge_step(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_positions: np.ndarray
    ):
        """Merge the pair at ``merge_positions`` in every row. ``ranks[:, i]`` is the rank of tokens i and i + 1."""
        rows = np.arange(len(tokens))
        merged = self.merged_ids[ranks[rows, merge_positions]]
        is_before = np.arange(tokens.shape[1] - 1) < merge_positions[:, None]
        tokens, ranks = (
            np.where(is_before, matrix[:, :-1], matrix[:, 1:])
            for matrix in (tokens, ranks)
        )
        tokens[rows, merge_positions] = merged
        for boundary in (merge_positions - 1, merge_positions):
            in_bounds = (boundary >= 0) & (boundary < tokens.shape[1] - 1)
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self.ranks(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge all short words in place, writing each word's tokens at its start and its token count to ``sizes``."""
        adjacent_ranks = np.append(self.ranks(ids[:-1], ids[1:]), np.int32(NO_MERGE))
        adjacent_ranks[starts + sizes - 1] = NO_MERGE
        lengths = sizes.copy()
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        words, tokens, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            indices = starts[new_words, None] + np.arange(width)
            words = np.concatenate([words, new_words])
            tokens = np.concatenate([tokens, ids[indices]])
            ranks = np.concatenate([ranks, adjacent_ranks[indices]])

            merge_positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(words)), merge_positions] == NO_MERGE
            ids[starts[words[is_done], None] + np.arange(width)] = tokens[is_done]
            sizes[words[is_done]] = width
            words = words[~is_done]
            tokens, ranks = self._merge_step(
                tokens[~is_done], ranks[~is_done], merge_positions[~is_done]
            )

    def _merge_long(self, tokens: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply the same merges to one long word, using a linked list of tokens and a min-heap of pairs."""
        end = len(tokens)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            is_pair = left >= 0 and tokens[left] >= 0 and next_index[left] < end
            return (
                rank_by_pair.get(tokens[left] << 32 | tokens[next_index[left]])
                if is_pair
                else None
            )

        heap = sorted(
            (rank, left) for left in range(end) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_index[left]
                tokens[left], tokens[right] = int(self.merged_ids[rank]), -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for neighbour in (prev_index[left], left):
                    if (new_rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (new_rank, neighbour))
        return [token for token in tokens if token >= 0]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(words)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        long_words = np.flatnonzero(sizes > SHORT_WORD_BYTES)
        self._merge_short(ids, starts, sizes)
        rank_by_pair = (
            dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))
            if len(long_words)
            else {}
        )
        for word in long_words:
            tokens = self._merge_long(
                ids[offsets[word] : offsets[word + 1]].tolist(), rank_by_pair
            )
            ids[starts[word] : starts[word] + len(tokens)], sizes[word] = tokens, len(
                tokens
            )
        for content, token_id in self.added.items():
            if (word := pc.index(words, content).as_py()) >= 0:
                ids[starts[word]], sizes[word] = token_id, 1
        return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def _split_words(self, phrases: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Pre-tokenize phrases and return the words and each phrase's offset. An added token counts as one word."""
        find_words = re.compile(self.pattern).findall
        find_basic_words = re.compile(self.basic_plane_pattern).findall
        added_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})"
        )
        first_chars = re.escape("".join(content[0] for content in self.added))
        needs_slow_path = re.compile(
            f"[{first_chars}{chr(FIRST_ASTRAL)}-{chr(sys.maxunicode)}]"
        ).search
        words, offsets = [], [0]
        for phrase in phrases:
            if not needs_slow_path(phrase):
                words += find_basic_words(phrase)
            else:
                for index, piece in enumerate(added_re.split(phrase)):
                    words += [piece] if index % 2 else find_words(piece)
            offsets.append(len(words))
        return words, np.array(offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        if not len(data):
            return np.empty(0, np.int32), offsets
        # A space followed by anything but whitespace or an added token always starts a word. Splitting
        # there produces mostly duplicate phrases, so the regex only has to run on the distinct ones.
        starts_word = np.ones(256, bool)
        starts_word[
            [*WHITESPACE_LEAD_BYTES, *(content.encode()[0] for content in self.added)]
        ] = False
        is_boundary = np.append(
            (data[:-1] == 32) & starts_word[data[1:]], [False, False]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases = from_bytes(data, boundaries).dictionary_encode()

        words, phrase_offsets = self._split_words(
            phrases.dictionary.cast(pa.string()).to_pylist()
        )
        words = pa.array(words, pa.string()).dictionary_encode()
        encoded_phrases = _gather(
            *self._encode_words(words.dictionary), words.indices, phrase_offsets
        )
        return _gather(
            *encoded_phrases, phrases.indices, np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self.token_offsets) - 2
        clamped_ids = np.minimum(ids.astype(np.uint32), unknown_id)
        texts = from_bytes(
            *_gather(self.token_bytes, self.token_offsets, clamped_ids, offsets)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": spec.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "a prefix space or no word pattern": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that hold or strip spaces": any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in spec.get("added_tokens", ())
        ),
    } | {option: model.get(option) for option in options}
    return [name for name, is_used in checks.items() if is_used]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE ``tokenizer.json``, by default from the ``TOKENIZER_DIR`` directory.

    Only the driver needs the file. Other tokenizer types raise ``ValueError``.
    """
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )
    if unsupported := _find_unsupported_features(spec):
        raise ValueError(
            f"Not a plain byte-level BPE tokenizer; it has {', '.join(unsupported)}"
        )
    vocabulary = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {
        token["content"]: token["id"] for token in spec.get("added_tokens", ())
    }
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]

    # The last pair is a sentinel that keeps binary searches in bounds. The last token is a placeholder for unknown ids.
    pairs = np.array(
        [
            *(vocabulary[left] << 32 | vocabulary[right] for left, right in merges),
            2**63 - 1,
        ]
    )
    order = pairs.argsort()
    char_to_byte = str.maketrans(
        {character: byte for byte, character in enumerate(alphabet)}
    )
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token_id: content.encode() for content, token_id in added_tokens.items()
    }
    tokens = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
    ]
    return Tokenizer(
        np.array([vocabulary[character] for character in alphabet], np.int32),
        pairs[order],
        order.astype(np.int32),
        np.array([vocabulary[left + right] for left, right in merges], np.int32),
        added_tokens,
        np.frombuffer(b"".join(tokens), np.uint8),
        sizes_to_offsets(np.array([len(token) for token in tokens])),
        word_pattern(),
        word_pattern(FIRST_ASTRAL),
    )


def _ids_to_arrow(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        return from_bytes(ids.astype(_ID_TYPE), offsets * _ID_TYPE.itemsize)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str,
    text: str,
    packed: bool,
    decoded: bool,
) -> DataFrame:
    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = tokenizer.encode(texts)
        columns = {
            "n_tokens": pa.array(np.diff(offsets)),
            "token_ids": _ids_to_arrow(ids, offsets, packed),
        }
        if decoded:
            columns["decoded"] = tokenizer.decode(ids, offsets)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    fields = (
        f"n_tokens:bigint,token_ids:{'binary' if packed else 'array<int>'}"
        + ",decoded:string" * decoded
    )
    result = make_batched_udf(encode_batch, f"struct<{fields}>", SLICE_BYTES)(
        sanitize_text(text)
    )
    return docs.select(column(key).alias("key"), result.alias("result")).select(
        F.col("key").alias(key), "result.*"
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``key``, ``n_tokens`` and ``token_ids``.

    The ids are an array or, if ``packed`` is set, one binary value of little-endian 32-bit integers.
    Null or empty text has no tokens. An added token's string is encoded as that token. On rank ties the
    leftmost pair merges first. Null keys and duplicate rows are preserved, and empty input returns no rows.
    """
    return _encode_documents(docs, tokenizer, key, text, packed, decoded=False)


def encode_and_decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    text: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Like :func:`encode`, but also decode the ids into a ``decoded`` column in the same pass."""
    return _encode_documents(docs, tokenizer, key, text, packed, decoded=True)


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    key: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Decode array or packed ids from :func:`encode`, returning ``key`` and ``decoded`` for each input row.

    Null, unknown and truncated ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_packed(values: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(values)
        return tokenizer.decode(data.view(_ID_TYPE), offsets // _ID_TYPE.itemsize)

    def decode_lists(lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(lists).to_numpy())
        return tokenizer.decode(lists.flatten().fill_null(-1).to_numpy(), offsets)

    ids = column(token_ids)
    if isinstance(df.select(ids).schema[0].dataType, BinaryType):
        complete_ids = F.substring(
            ids, 1, F.length(ids) - F.length(ids) % _ID_TYPE.itemsize
        )
        decoded = make_batched_udf(decode_packed, "string")(
            F.coalesce(complete_ids, F.lit(b""))
        )
    else:
        decoded = make_batched_udf(decode_lists, "string")(
            F.coalesce(ids.cast("array<int>"), F.array().cast("array<int>"))
        )
    return df.select(column(key), decoded.alias("decoded"))
