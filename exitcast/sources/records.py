"""Assemble multi-line CSV records in parallel, with one task per file split.

Spark's ``multiLine`` reader assigns a whole file to one task, and a single unmatched quote breaks parsing
for the rest of that file. This module reads files as lines and uses regexes to classify each line:

* starting outside a quoted field, it *opens* one if it is well-formed and ends inside quotes;
* starting inside one, it stays inside, *closes* the record, or is not a valid continuation.

A line that both opens and closes toggles the quote state. Any other line that does not stay inside resets
the state to a known value, regardless of earlier lines. The state after a line is therefore that of the last reset,
inverted once per later toggle. The same window logic computes it across a file's splits and across a split's lines.

If a quote is never properly closed, its line becomes a malformed record and parsing resumes
on the next line. Splits in which no line opens a quote are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from exitcast.functions.csv_text import FIELD, QUOTED_TEXT, whole
from exitcast.runtime import cached, materialize_lookup
from exitcast.sources.exports import read_lines, read_text, with_sequence_number
from exitcast.sources.tables import is_table

# A line's quote transition (``role``) is a bitmask of these flags, or null if it stays inside an open quote.
OPENS, CLOSES = 1, 2
TOGGLES = OPENS + CLOSES
N_QUOTE_TRANSITIONS = 4

_OPENING_PATTERN = f'(?:{FIELD},)*+"{QUOTED_TEXT}'
_CONTINUATION_PATTERN = f'{QUOTED_TEXT}(?:",{_OPENING_PATTERN})?'
_CLOSING_PATTERN = rf'{QUOTED_TEXT}"(?:,{FIELD})*+\r?'
_SPLIT_KEY = ["file_id", "split_start"]


def _quote_transition(line: Column) -> Column:
    opens, closes = (
        line.rlike(whole(pattern)).cast("int")
        for pattern in (_OPENING_PATTERN, _CLOSING_PATTERN)
    )
    return F.when(
        line.contains('"') & ~line.rlike(whole(_CONTINUATION_PATTERN)),
        opens * OPENS + closes * CLOSES,
    )


def _with_record_start(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``opener``: the position (``place``) of the earlier segment whose record this segment continues, if any.

    A segment is a run of lines, described by its first transition (``first_role``), the last transition that
    resets the quote state (``settling_role``), and the number of toggles after that reset (``n_flips``).
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reset_parity = F.col("settling_role") % 2 + F.col("all_flips") - F.col("n_flips")
    last_reset_parity = F.coalesce(
        F.last(reset_parity, ignorenulls=True).over(running_window), F.lit(0)
    )
    last_transition_pos = F.last(
        F.when(F.col("first_role").isNotNull(), F.col("place")), ignorenulls=True
    ).over(running_window)
    next_transition = F.coalesce(
        "first_role", F.expr("lead(first_role) IGNORE NULLS").over(window)
    )
    return (
        segments.withColumn("all_flips", F.sum("n_flips").over(running_window))
        .withColumn(
            "open_since",
            F.when(
                (last_reset_parity + F.col("all_flips")) % 2 == 1, last_transition_pos
            ),
        )
        .withColumn(
            "opener",
            F.when(next_transition >= CLOSES, F.lag("open_since").over(window)),
        )
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return one row per file split, identified by its first ``serial`` (``place``).

    Lines up to ``head_end`` belong to a record that starts in the split ``opener``. Adding ``offset``
    to a ``serial`` gives its line number.
    """
    transition = F.col("role")
    serial = F.col("serial")
    # Pack the transition into the low bits of the sequence number to keep the aggregation buffers numeric.
    packed = serial * N_QUOTE_TRANSITIONS + transition
    by_toggle = lines.groupBy(
        *_SPLIT_KEY, F.when(transition == TOGGLES, packed).alias("flip")
    ).agg(
        F.count("*").alias("n_lines"),
        F.min(serial).alias("place"),
        F.min(packed).alias("first"),
        F.max(F.when(transition != TOGGLES, packed)).alias("settling"),
        F.count_if(transition % 2 == OPENS).alias("n_opening"),
    )
    splits = (
        by_toggle.withColumn(
            "settling", F.max("settling").over(Window.partitionBy(*_SPLIT_KEY))
        )
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("place").alias("place"),
            (F.min("first") % N_QUOTE_TRANSITIONS).alias("first_role"),
            F.expr(
                f"coalesce(min(first) div {N_QUOTE_TRANSITIONS}, min(place) + sum(n_lines))"
            ).alias("head_end"),
            (F.max("settling") % N_QUOTE_TRANSITIONS).alias("settling_role"),
            F.count_if(F.col("flip") > F.coalesce("settling", F.lit(-1))).alias(
                "n_flips"
            ),
            (F.sum("n_opening") > 0).alias("has_opening"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    offset = F.sum("n_lines").over(file_window) - F.col("n_lines") + 1 - F.col("place")
    linked_splits = _with_record_start(splits, file_window)
    return linked_splits.select(
        *_SPLIT_KEY,
        "place",
        "opener",
        "head_end",
        "has_opening",
        offset.alias("offset"),
    )


def _merge_record_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into records. Each line must have ``home`` set to the split in which its record starts."""
    transition = F.col("role")
    line_no = F.col("line_no")
    segments = lines.withColumns(
        {
            "place": line_no,
            "first_role": transition,
            "settling_role": F.when(transition != TOGGLES, transition),
            "n_flips": transition.eqNullSafe(TOGGLES).cast("int"),
        }
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return (
        _with_record_start(segments, Window.partitionBy("home").orderBy(line_no))
        .groupBy("home", F.coalesce("opener", line_no).alias("first_line"))
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    splits = materialize_lookup(_summarise_splits(lines))
    opening_split = F.when(F.col("serial") <= F.col("head_end"), F.col("opener"))
    numbered_lines = lines.join(splits, _SPLIT_KEY).withColumns(
        {
            "line_no": F.col("serial") + F.col("offset"),
            "home": F.coalesce(
                opening_split, F.when(F.col("has_opening"), F.col("place"))
            ),
        }
    )
    file_lookup = splits.select(F.col("place").alias("home"), "file_id")
    merged_records = _merge_record_lines(
        numbered_lines.where(F.col("home").isNotNull())
    ).join(file_lookup, "home")

    text = F.col("line_text")
    columns = ["file_id", "line_no", "line_text"]
    records = (
        numbered_lines.where(F.col("home").isNull())
        .select(columns)
        .union(merged_records.select(columns))
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.where(~text.isin("", "\r")).withColumn("line_text", text_without_cr)


@contextmanager
def open_records(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield CSV records (``file_id``, starting ``line_no``, ``line_text``), cached for the duration of the context.

    Lines may end in LF or CRLF, and line breaks inside quotes are preserved. Blank lines between
    records are dropped. Headers and malformed records are included. The files are scanned
    once, and task memory scales with the longest record.
    """
    lines = with_sequence_number(read_text(spark.read.option("lineSep", "\n"), path))
    # Caching also pins the split boundaries, which could otherwise differ between scans.
    with cached(
        lines.withColumn("role", _quote_transition(F.col("line_text")))
    ) as lines:
        with cached(_assemble_records(lines), fill=True) as records:
            yield records


def open_lines(
    spark: SparkSession, source: str, multi_line: bool
) -> AbstractContextManager[DataFrame]:
    """Open an export as lines, or as records if ``multi_line`` is set. Parquet rows are already complete records."""
    if multi_line and not is_table(source):
        return open_records(spark, source)
    return nullcontext(read_lines(spark, source))
