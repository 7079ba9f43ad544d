"""Data quality rules that validate a company table against the models' assumptions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitcast.functions.columns import finite_sql, get_float_columns
from exitcast.operators.keyed import top_per_key
from exitcast.operators.prepare import require_numeric
from exitcast.operators.reshape import aggregate_rows
from exitcast.spec import CATEGORY_FLAGS, FEATURES, FLAGS, LABEL, STATE_FLAGS

# Rows that violate any of these rules cannot be used for training. The first two also block scoring.
BLOCKING_RULES = ("null_feature", "non_finite_feature", "bad_label")


def _any_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def _not_one_hot_sql(flags: Iterable[str]) -> str:
    return " + ".join(f"double({flag})" for flag in flags) + " <> 1"


def _out_of_order_sql(first_col: str, last_col: str) -> str:
    return f"{finite_sql(first_col)} AND {finite_sql(last_col)} AND {first_col} > {last_col}"


def row_rules(companies: DataFrame) -> dict[str, str]:
    """Return a SQL predicate for each rule. True indicates a violation; false or null passes."""
    require_numeric(companies, [*FEATURES, LABEL])
    return {
        "null_feature": _any_sql(f"{name} IS NULL" for name in FEATURES),
        "non_finite_feature": _any_sql(
            f"NOT {finite_sql(name)}" for name in get_float_columns(companies, FEATURES)
        ),
        "no_label": f"{LABEL} IS NULL",
        "bad_label": f"{LABEL} NOT IN (0, 1)",
        "bad_flag": _any_sql(f"{flag} NOT IN (0, 1)" for flag in FLAGS),
        "state_flags": _not_one_hot_sql(STATE_FLAGS),
        "category_flags": _not_one_hot_sql(CATEGORY_FLAGS),
        "funding_age_order": _out_of_order_sql(
            "age_first_funding_year", "age_last_funding_year"
        ),
        "milestone_age_order": _out_of_order_sql(
            "age_first_milestone_year", "age_last_milestone_year"
        ),
        "negative_amount": _any_sql(
            f"{name} < 0"
            for name in ("funding_rounds", "funding_total_usd", "milestones")
        ),
    }


def find_invalid_rows(companies: DataFrame) -> DataFrame:
    """Return the rows that violate a blocking rule, listing every violated rule in ``broken_rules``."""
    rules = row_rules(companies)
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    invalid_df = companies.where(_any_sql(rules[rule] for rule in BLOCKING_RULES))
    return invalid_df.withColumn(
        "broken_rules", F.expr(f"array_compact(array({violations_sql}))")
    )


def summarize_rule_violations(
    companies: DataFrame, row_key: str = "row_id", company_key: str = "startup_id"
) -> DataFrame:
    """Return the violation count and the id of the first violating row for each rule.

    Covers :func:`row_rules` plus 'repeated_company', which flags every row after a company's first as a duplicate.
    """
    rules = row_rules(companies)
    violation_flags = companies.selectExpr(
        row_key, *(f"{condition} AS {rule}" for rule, condition in rules.items())
    )
    agg_exprs = {
        rule: f"count_if({rule}) AS n_rows, min(if({rule}, {row_key}, NULL)) AS first_row_id"
        for rule in rules
    }

    # The earliest duplicate is always some company's second row, so two rows per company are enough.
    top_two_df = top_per_key(
        companies.select(company_key, row_key), [company_key], [row_key], 2
    )
    duplicate_summary = top_two_df.agg(
        F.count_if(F.col("position") == 1).alias("n_companies"),
        F.min(F.when(F.col("position") == 2, F.col(row_key))).alias("first_row_id"),
    ).select(
        F.lit("repeated_company").alias("rule"),
        (companies.select(F.count("*")).scalar() - F.col("n_companies")).alias(
            "n_rows"
        ),
        "first_row_id",
    )
    return aggregate_rows(violation_flags, "rule", agg_exprs).unionByName(
        duplicate_summary
    )
