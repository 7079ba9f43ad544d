"""Queries that run each operator with its default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.llm import (
    backoff,
    bpe,
    decontamination,
    divergence,
    extraction,
    language,
    layouts,
    neighbours,
    simhash,
    toxicity,
    url_filter,
)
from exitcast.runtime import create_local_df, repartition_small_scan
from exitcast.sources.tables import read_table

# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood using n-gram counts from the full corpus."""
    return backoff.score_documents(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked according to ``URL_RULES``."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and report the match locations."""
    return decontamination.flag_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    is_held_out = _is_in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels
    )
    scores = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "word"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    is_held_out = _is_in_fold(1, 3)
    model = language.fit_language_model(
        read_table(spark, data_dir, "documents").where(~is_held_out)
    )
    predictions = language.identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    extractor = extraction.fit_extractor(layouts.generate_labelled_pages(spark))
    return extraction.extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages")),
        extractor,
        ("page_id", "url"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokens = bpe.encode_and_decode(
        _read_documents(spark, data_dir), bpe.load_tokenizer(), packed=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokens.select("doc_id", "n_tokens", *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth one, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.where(F.col("vec_id") % 100 == 0)
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence within each language and each source's ten most overrepresented terms."""
    return divergence.audit_sources(
        repartition_small_scan(
            read_table(spark, data_dir, "documents").select("lang", "source", "text")
        )
    )
