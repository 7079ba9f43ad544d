"""Read CSV exports of the company list as lines, validate each line, and parse accepted lines into typed columns.

The source is either a Parquet table of ingested lines or a directory of CSV files, which are read in parallel
regardless of size. Multi-line records are assembled first by :mod:`exitcast.sources.records` and
then handled like table rows. A table provides each line's ``file_id`` and ``line_no``.
A directory provides the file, split and ``serial`` instead, which are converted to ``line_no`` only for
outputs that include it. This avoids copying or shuffling the files before they reach a model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from exitcast.functions.columns import (
    column,
    evaluate_once,
    nested_literal,
    is_finite,
    quoted,
)
from exitcast.functions.csv_text import (
    ANY_DECIMAL,
    CSV_DIALECT,
    DATE,
    FIELD,
    INFERRED_CLASS,
    INTEGER,
    NUMBER,
    build_field_pattern,
    is_well_quoted,
    split_raw_fields,
    unquote_field,
    whole,
)
from exitcast.operators.keyed import find_hot_keys, lookup_join
from exitcast.runtime import MAX_BROADCAST_ROWS, materialize_lookup
from exitcast.sources.tables import is_table
from exitcast.spec import (
    COMPANY_SPEC,
    EXPORT_LABEL,
    FEATURES,
    LABEL,
    LEADING_COLUMNS,
    ModelSpec,
)

# A line gets the first status that applies, or 'ok' if none does. Rejected lines produce no typed
# values; the other unusable lines do, but cannot be used for training.
REJECTED_STATUSES = ("blank", "malformed", "bad_value")
UNUSABLE_STATUSES = (*REJECTED_STATUSES, "incomplete", "unlabelled")

# Both options default to the NUL character, which the parser would then strip from text.
PARSER_OPTIONS = {
    **CSV_DIALECT,
    "charToEscapeQuoteEscaping": "\ufffe",
    "comment": "\ufffe",
}
# Non-string descriptive columns. Values that do not match the pattern become null, and the line is kept.
LEADING_COLUMN_TYPES = {"row_id": ("bigint", INTEGER), "founded_on": ("date", DATE)}


@dataclass(frozen=True)
class ExportLayout:
    """The ordered columns of an export, with the key, features and label identified by ``spec``.

    With ``infer_types``, numbers and labels may use any format that Spark's type inference accepts.
    """

    columns: tuple[str, ...] = (*LEADING_COLUMNS, *FEATURES, LABEL)
    spec: ModelSpec = COMPANY_SPEC
    infer_types: bool = False

    def _pattern(self, feature: str, label: str) -> str:
        spec = self.spec
        patterns = {
            **dict.fromkeys(spec.features, feature),
            spec.label: label,
            spec.key: INTEGER,
        }
        return whole(
            ",".join(
                build_field_pattern(patterns[name]) if name in patterns else FIELD
                for name in self.columns
            )
        )

    def digits(self, line: Column, name: str) -> Column:
        """Extract the sign and digits of a known integer field without parsing the other fields."""
        return F.regexp_extract(
            line, rf'\A(?:{FIELD},){{{self.columns.index(name)}}}"?([-\d]*+)', 1
        )

    def _has_infinite_feature(self, line: Column) -> Column:
        """Check whether any well-formed feature value overflows a double. A regex pre-check avoids splitting most lines."""
        is_feature = nested_literal(
            [name in self.spec.features for name in self.columns], "array<boolean>"
        )
        features = F.filter(
            split_raw_fields(line), lambda _, index: F.get(is_feature, index)
        )
        is_infinite = F.exists(
            features, lambda field: ~is_finite(unquote_field(field).try_cast("double"))
        )
        return line.rlike(r"[eE]\+?+\d{3}|\d{200}") & is_infinite

    def status(self, line: Column) -> Column:
        """Classify a line as 'ok' or one of ``UNUSABLE_STATUSES``. Valid lines short-circuit on the first pattern."""
        key = self.spec.key
        number, label = (
            (ANY_DECIMAL, INFERRED_CLASS) if self.infer_types else (NUMBER, "[01]")
        )
        overflows = (
            F.lit(False)
            if key is None
            else self.digits(line, key).try_cast("bigint").isNull()
        )
        if self.infer_types:
            overflows |= self._has_infinite_feature(line)

        def check_overflow(status: str) -> Column:
            return F.when(overflows, "bad_value").otherwise(status)

        return (
            F.when(line.rlike(self._pattern(number, label)), check_overflow("ok"))
            .when(line.rlike(self._pattern(number, "")), check_overflow("unlabelled"))
            .when(
                line.rlike(self._pattern(f"(?:{number})?", f"(?:{label})?")),
                check_overflow("incomplete"),
            )
            .when(
                line.rlike(whole(f"{FIELD}(?:,{FIELD}){{{len(self.columns) - 1}}}")),
                "bad_value",
            )
            .when(line == "", "blank")
            .otherwise("malformed")
        )

    def typed(
        self,
        lines: DataFrame,
        keep: Sequence[str] = (),
        text: Column | str = "line_text",
    ) -> DataFrame:
        """Parse accepted lines into typed columns. Features are doubles because an export may write 2 as 2.0."""
        spec = self.spec
        column_types = {
            **dict.fromkeys([*spec.features, spec.label], "double"),
            spec.key: "bigint",
        }
        schema_ddl = ", ".join(
            f"c{i} {column_types.get(name, 'string')}"
            for i, name in enumerate(self.columns)
        )
        select_exprs = []
        for i, name in enumerate(self.columns):
            expr = f"int(record.c{i})" if name == spec.label else f"record.c{i}"
            if name in LEADING_COLUMN_TYPES and name not in column_types:
                data_type, pattern = LEADING_COLUMN_TYPES[name]
                expr = f"if({expr} RLIKE r'{whole(pattern)}', try_cast({expr} AS {data_type}), NULL)"
            select_exprs.append(f"{expr} AS {quoted(name)}")
        record = evaluate_once(F.from_csv(text, F.lit(schema_ddl), PARSER_OPTIONS))
        return lines.select(*keep, record.alias("record")).selectExpr(
            *keep, *select_exprs
        )


DECLARED_LAYOUT = ExportLayout()


def read_text(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Read a directory as text lines, each with its file path and the start offset of its file split."""
    return reader.text(directory).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def with_sequence_number(text: DataFrame) -> DataFrame:
    """Add a ``serial`` column. It is consecutive within a file split because one task reads the split in order."""
    return text.withColumn("serial", F.monotonically_increasing_id())


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``line_text`` and position columns from a Parquet table of ingested lines or a directory of CSV files."""
    if is_table(source):
        return spark.read.parquet(source).select("file_id", "line_no", "line_text")
    return with_sequence_number(read_text(spark.read, source))


def get_position_columns(lines: DataFrame) -> list[str]:
    """Return the columns that uniquely identify each line and sort the lines in file order."""
    return (
        ["file_id", "split_start", "serial"]
        if "serial" in lines.columns
        else ["file_id", "line_no"]
    )


def build_line_numberer(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``line_no`` to any subset of ``lines``, using one offset per file split.

    ``lines`` must be cached or be a streaming micro-batch. Rescanning is unsafe: Spark sizes splits
    based on the available cores, so two scans may split a file differently.
    """
    if "serial" not in lines.columns:
        return lambda df: df
    split_key = ["file_id", "split_start"]
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - F.col("n_lines")
    offsets = materialize_lookup(
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .select(
            *split_key, (n_preceding_lines + 1 - F.col("first_serial")).alias("_offset")
        )
    )

    def add_line_numbers(df: DataFrame) -> DataFrame:
        names = [name for name in df.columns if name != "split_start"]
        line_no = (F.col("serial") + F.col("_offset")).alias("line_no")
        return df.join(offsets, split_key).select(
            *(line_no if name == "serial" else column(name) for name in names)
        )

    return add_line_numbers


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header line and ``file_id``. Only one line per file is shuffled."""
    if "serial" not in lines.columns:
        return lines.where(F.col("line_no") == 1).select("file_id", "line_text")
    first_split = lines.where(F.col("split_start") == 0)
    return first_split.groupBy("file_id").agg(
        F.min_by("line_text", "serial").alias("line_text")
    )


def join_file_metadata(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Left join ``file_metadata`` to the lines on ``file_id``.

    Uses a broadcast join for up to ``MAX_BROADCAST_ROWS`` files; above that, the join keys of large files are salted.
    """
    if file_metadata.count() <= MAX_BROADCAST_ROWS:
        return lines.join(F.broadcast(file_metadata), "file_id", "left")
    return lookup_join(
        lines,
        file_metadata,
        "file_id",
        find_hot_keys(lines, "file_id"),
        get_position_columns(lines)[-1],
    )


def _text_to_parse(lines: DataFrame) -> Column:
    """Return ``arranged_text`` if fields were reordered, otherwise the original ``line_text``."""
    return F.col("arranged_text" if "arranged_text" in lines.columns else "line_text")


def validate_lines(
    lines: DataFrame, layout: ExportLayout = DECLARED_LAYOUT
) -> DataFrame:
    """Add a validation ``status`` to each line. Headers are dropped only if ``line_no`` is present."""
    body = lines.where(F.col("line_no") > 1) if "line_no" in lines.columns else lines
    return body.withColumn(
        "status", evaluate_once(layout.status(_text_to_parse(lines)))
    )


def parse_lines(lines: DataFrame, layout: ExportLayout = DECLARED_LAYOUT) -> DataFrame:
    """Validate and parse each line once, returning its position, ``status``, typed values and, unless 'ok', raw text."""
    status = F.col("status")
    validated_lines = validate_lines(lines, layout).withColumns(
        {
            "line_text": F.when(status != "ok", F.col("line_text")),
            "_accepted": F.when(
                ~status.isin(*REJECTED_STATUSES), _text_to_parse(lines)
            ),
        }
    )
    return layout.typed(
        validated_lines,
        [*get_position_columns(lines), "line_text", "status"],
        "_accepted",
    )


def quarantine(
    validated_lines: DataFrame, statuses: Sequence[str] = REJECTED_STATUSES
) -> DataFrame:
    """Return the file, line number, text and ``reason`` of non-header lines whose status is in ``statuses``."""
    rejected_lines = validated_lines.where(
        F.col("status").isin(*statuses) & (F.col("line_no") > 1)
    )
    return rejected_lines.select(
        "file_id", "line_no", "line_text", F.col("status").alias("reason")
    )


def parse_header_names() -> Column:
    """Parse a header's ``line_text`` into unquoted, lowercase column names."""
    return F.transform(
        split_raw_fields(F.col("line_text")),
        lambda field: F.lower(unquote_field(field)),
    )


def unexpected_headers(
    headers: DataFrame, layout: ExportLayout = DECLARED_LAYOUT
) -> DataFrame:
    """Return the files whose header does not match ``layout``, ignoring case and optional quoting."""
    header = F.col("line_text")
    names = parse_header_names()
    expected_names = [
        EXPORT_LABEL if name == LABEL else name for name in layout.columns
    ]
    expected_array = nested_literal(expected_names, "array<string>")
    return headers.where(~(is_well_quoted(header) & (names == expected_array))).select(
        "file_id",
        header.alias("header"),
        F.array_except(expected_array, names).alias("missing"),
        F.array_except(names, expected_array).alias("unknown"),
    )
