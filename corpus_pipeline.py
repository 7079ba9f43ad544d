"""Corpus pipeline: filter by language and toxicity, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages except the last preserve the input columns.
Every stage reads untruncated texts, uses only ``doc_id`` and ``text``, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.llm import bpe, decontamination, language, simhash, toxicity
from exitcast.runtime import new_scratch_path, repartition_small_scan
from exitcast.sources.storage import write_table
from exitcast.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model fit on the documents in ``sf_dir``.

    Null and empty texts are dropped, as are texts where two languages tie. Duplicate rows are kept or dropped together.
    """
    model = language.fit_language_model(read_table(spark, sf_dir, "documents"))
    return language.filter_identified_languages(repartition_small_scan(docs), model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier fit on the labelled documents in ``sf_dir``.

    Null and empty texts are non-toxic, and a score of exactly 0.5 is toxic.
    Duplicate rows are kept or dropped together.
    """
    model = toxicity.fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(repartition_small_scan(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the document with the smallest id in each near-duplicate group.

    Null and empty texts form one group. Null ids sort last, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with the length and SHA-256 digest of the decoded text.

    Null and empty texts have no tokens. Duplicate rows are encoded separately.
    """
    tokens = bpe.encode_and_decode(docs, bpe.load_tokenizer())
    decoded = F.length("decoded").cast("bigint").alias("decoded_chars"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokens.select("doc_id", "n_tokens", "token_ids", *decoded)


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
