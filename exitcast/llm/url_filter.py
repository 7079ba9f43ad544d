"""Classify URLs against allowlists and blocklists, using Safe Browsing-style hash prefix matching.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix. These
are equi-joined to the rules on the first four bytes of their SHA-256, and candidate matches are verified
on the full digest. Expressions are generated only for shapes (host label count and path length) that
occur in the rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import column, evaluate_once, nested_literal
from exitcast.llm.batches import sanitize_text
from exitcast.llm.joins import join_lookup
from exitcast.runtime import collect_at_most

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
MAX_RULE_SHAPES = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _host_path_hash(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _url_match_key() -> Column:
    """Build a fixed-size join key from the host and path prefix, the only URL parts that affect rule matching."""
    return _host_path_hash(F.col("host"), F.col("stem"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(column("host").cast("string"))
    path = F.coalesce(column("path").cast("string"), F.lit(""))
    verdict = F.lower(F.trim(column("verdict").cast("string")))
    normalized_df = rules.select(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    )
    return normalized_df.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).distinct()


def _match_rules(
    urls_df: DataFrame, rules: DataFrame, shapes: list[dict], prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence matching rule, if any, for each ``host`` and ``stem`` (path prefix)."""
    lengths_df = urls_df.withColumns(
        {
            "own_labels": F.size(_host_labels(F.col("host"))),
            "own_chars": F.length("stem"),
        }
    )
    applicable_shapes = F.filter(
        nested_literal(shapes, "array<struct<n_labels:int,n_chars:int>>"),
        lambda shape: (shape["n_labels"] <= F.col("own_labels"))
        & (shape["n_chars"] <= F.col("own_chars")),
    )
    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
    )
    expressions_df = (
        lengths_df.select("host", "stem", F.inline(applicable_shapes))
        .select(
            "host",
            "stem",
            evaluate_once(
                _host_path_hash(host_suffix, F.left("stem", "n_chars"))
            ).alias("digest"),
        )
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )

    rule = F.concat("host", "path")
    digest = _host_path_hash(F.col("host"), F.col("path"))
    precedence = F.struct(
        F.length(rule).alias("n_chars"),
        F.length("host").alias("host_chars"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    hash_prefix = F.substring(digest, 1, prefix_bytes)
    hashed_rules_df = rules.select(
        hash_prefix.alias("prefix"), digest.alias("listed"), precedence.alias("match")
    )
    candidates_df = join_lookup(
        expressions_df, hashed_rules_df, ["prefix"], F.concat("host", "stem"), "inner"
    )
    best_matches_df = (
        candidates_df.where(F.col("digest") == F.col("listed"))
        .groupBy("host", "stem")
        .agg(F.max("match").alias("match"))
    )
    return best_matches_df.select(
        _url_match_key().alias("site"), "match.rule", "match.verdict"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, the matched ``rule`` (or null) and the ``verdict`` for each input row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains, by path prefix. The longest rule takes precedence, then the longer host, then
    'block'. Unmatched URLs get the ``default`` verdict. Rules with a missing host or an unknown verdict
    are ignored, and a null path matches every path.

    The host runs from the first '://' up to '/', '?' or '#', with A to Z lowercased, and the path
    runs up to '?' or '#'. Both are empty if the URL is null or has no '://'. Null keys and
    duplicate rows are preserved, and empty input returns no rows. URLs are deduplicated on host and
    path prefix before matching, so repeated ones add no work to the rule join.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}")
    rules = _normalize_rules(rules)
    shape_cols = F.size(_host_labels(F.col("host"))).alias("n_labels"), F.length(
        "path"
    ).alias("n_chars")
    shapes = rules.select(*shape_cols).distinct()
    shapes = [
        row.asDict()
        for row in collect_at_most(shapes, MAX_RULE_SHAPES, "shapes of rule")
    ]

    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = pages.select(
        column(key).alias("key"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    urls_df = urls_df.withColumn(
        "stem",
        F.substring("path", 1, max((shape["n_chars"] for shape in shapes), default=0)),
    )
    best_matches_df = _match_rules(
        urls_df.select("host", "stem").distinct(), rules, shapes, prefix_bytes
    )
    classified_df = join_lookup(
        urls_df.withColumn("site", _url_match_key()),
        best_matches_df,
        ["site"],
        F.col("key"),
    )
    verdict = F.coalesce("verdict", F.lit(default))
    return classified_df.select(
        F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict")
    )
