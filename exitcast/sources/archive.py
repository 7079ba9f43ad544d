"""Read and parse legacy report files, which mix scalar metrics with printed matrices and vectors.

Each file is a few hundred bytes of key/value CSV. It is parsed within a single row using Spark's
string and array functions, so reading an archive of any size needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitcast.functions.columns import nested_literal
from exitcast.functions.csv_text import build_field_pattern, whole
from exitcast.runtime import repartition_small_scan
from exitcast.sources.tables import is_table
from exitcast.spec import FEATURES

# Report file keys. Keys with a scalar value map to a (metric, item) pair.
MATRIX_KEY = "Confusion Matrix"
VECTOR_KEY = "Important Feature"
NUMBER_KEYS = {
    "Accuracy": ("accuracy", "all"),
    "Precision 0.0": ("precision", "0"),
    "Precision 1.0": ("precision", "1"),
    "Recall 0.0": ("recall", "0"),
    "Recall 1.0": ("recall", "1"),
    "Training count": ("rows", "train"),
    "Testing count": ("rows", "test"),
    "Final Dataset count": ("rows", "all"),
    "ROC": ("train_auc", "all"),
    "Time(s)": ("elapsed_seconds", "all"),
}
KEYS = (MATRIX_KEY, VECTOR_KEY, *NUMBER_KEYS)
# Confusion matrix cells in printed order, as 'actual:predicted'.
MATRIX_CELLS = ("0:0", "0:1", "1:0", "1:1")

DECIMAL = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
MATRIX_ROW = rf"\[\s*+{DECIMAL}\s++{DECIMAL}\s*+\]"
MATRIX = rf"\s*+\[\s*+{MATRIX_ROW}\s*+{MATRIX_ROW}\s*+\]\s*+"
VECTOR = rf'"\({len(FEATURES)},\[(?:\d++(?:,\d++)*+)?+\],\[(?:{DECIMAL}(?:,{DECIMAL})*+)?+\]\)"'
# A record ends at a line feed outside quotes.
RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+'


def read_reports(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(report_id, model, body)`` rows from a Parquet table or a directory of report files.

    For files, the ID is the file path and the model is inferred from a key unique to that report type.
    """
    if is_table(source):
        return repartition_small_scan(
            spark.read.parquet(source).select("report_id", "model", "body")
        )
    body = F.col("content").cast("string")
    model = F.when(body.contains(f"{VECTOR_KEY},"), "tree").when(
        body.contains("ROC,"), "logistic"
    )
    files = spark.read.format("binaryFile").load(source)
    return files.select(
        F.col("path").alias("report_id"), model.alias("model"), body.alias("body")
    )


def _is_finite(value_sql: str) -> str:
    return f"abs({value_sql}) < double('inf')"


def _extract_decimals(text_sql: str) -> str:
    return f"CAST(regexp_extract_all({text_sql}, r'{DECIMAL}', 0) AS array<double>)"


# Each step maps new column names to SQL expressions, which may reference columns from earlier steps.
PARSING_STEPS = (
    # \G anchors each match to the end of the previous one, so parsing stops at an unclosed quote.
    {"newest_first": rf"reverse(regexp_extract_all(body, r'\G({RECORD})\r?\n'))"},
    {
        "found_keys": r"""transform(newest_first, record -> if(startswith(record, '"'),
            regexp_extract(record, r'\A"([^"]*+)"(?:,|\z)'), substring_index(record, ',', 1)))""",
    },
    {
        "records": "transform(keys, key -> get(newest_first, int(array_position(found_keys, key)) - 1))"
    },
    {
        "texts": "transform(records, record -> substr(record, instr(record || ',', ',') + 1))"
    },
    {
        "cells": f"if(texts[0] RLIKE r'{whole(build_field_pattern(MATRIX))}', {_extract_decimals('texts[0]')}, NULL)",
        "vector": f"if(texts[1] RLIKE r'{whole(VECTOR)}', split(texts[1], r'\\['), NULL)",
        "decimals": f"""transform(
            slice(texts, 3, {len(NUMBER_KEYS)}),
            text -> if(text RLIKE r'{whole(build_field_pattern(DECIMAL))}', double(replace(text, '"')), NULL))""",
    },
    {
        "listed": _extract_decimals("vector[1]"),
        "shares": _extract_decimals("vector[2]"),
    },
    {
        "is_sound": f"""size(listed) = size(shares) AND size(array_distinct(listed)) = size(listed)
            AND forall(listed, i -> i < {len(FEATURES)}) AND forall(shares, x -> {_is_finite("x")})""",
    },
    {
        "numbers": f"transform(decimals, x -> if({_is_finite('x')}, x, NULL))",
        "matrix": f"if(forall(cells, x -> {_is_finite('x')}), cells, NULL)",
        "indexes": "if(is_sound, CAST(listed AS array<int>), NULL)",
        "importances": "if(is_sound, shares, NULL)",
    },
    {
        "unreadable": """filter(keys, (key, i) -> texts[i] IS NOT NULL AND
            CASE i WHEN 0 THEN matrix IS NULL WHEN 1 THEN indexes IS NULL ELSE numbers[i - 2] IS NULL END)""",
        "is_cut_off": rf"NOT coalesce(body RLIKE r'\A(?:{RECORD}\r?\n)++\z', false)",
    },
)


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse each report body into columns. Duplicate keys use the last record, and missing values are null.

    ``numbers`` is ordered by ``NUMBER_KEYS`` and ``matrix`` by ``MATRIX_CELLS``. ``indexes`` and
    ``importances`` hold the sparse feature importance vector. ``unreadable`` lists the keys with
    invalid values, and ``is_cut_off`` is true if the body is empty or truncated mid-record.
    """
    parsed_df = reports.withColumn("keys", nested_literal(KEYS, "array<string>"))
    for step in PARSING_STEPS:
        # A generator stops Catalyst from inlining a step into the next one and re-evaluating it for every key.
        fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in step.items())
        parsed_df = parsed_df.selectExpr("*", f"inline(array(struct({fields_sql})))")
    return parsed_df.select(
        *reports.columns,
        "numbers",
        "matrix",
        "indexes",
        "importances",
        "unreadable",
        "is_cut_off",
    )
