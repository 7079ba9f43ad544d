"""Fuzz the CSV line and report parsers against character-by-character reference parsers.

All text is synthetic and intentionally corrupted.
"""

import math
import random
import re

from exitcast.plans.archive import extract_report_metrics
from exitcast.runtime import create_local_df
from exitcast.sources.archive import MATRIX_CELLS, NUMBER_KEYS, parse_reports
from exitcast.sources.exports import DECLARED_LAYOUT, REJECTED_STATUSES, validate_lines
from exitcast.spec import FEATURES
from tests.support import awkward

N_SAMPLES = 4_000
NOISE = [
    '"',
    '""',
    ",",
    ",,",
    " ",
    "\t",
    "\\",
    "-",
    ".",
    "e",
    "0",
    "1",
    "9" * 20,
    "#",
    "'",
    "é",
    " ",
    "\0",
    "٣",
]


def corrupt_text(rng: random.Random, text: str, noise: list[str], within: int) -> str:
    for _ in range(rng.randint(0, 3)):
        offset = rng.randrange(min(rng.choice([within, len(text)]), len(text)) + 1)
        text = (
            text[:offset]
            + rng.choice([*noise, ""])
            + text[offset + rng.choice([0, 0, 1]) :]
        )
    return text


def parse_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def expected_status(line: str) -> str:
    fields = parse_fields(line)
    if fields is None or len(fields) != 40:
        return "malformed" if line else "blank"
    has_valid_key = (
        re.fullmatch("-?[0-9]+", fields[1]) and -(2**63) <= int(fields[1]) < 2**63
    )
    has_valid_features = all(
        re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", value) for value in fields[9:39]
    )
    if not (has_valid_key and has_valid_features and fields[39] in ("", "0", "1")):
        return "bad_value"
    return "incomplete" if "" in fields[9:39] else "ok" if fields[39] else "unlabelled"


def test_corrupted_lines_match_reference_parser(spark):
    rng = random.Random(0)
    companies = ["Firm", '"A, ""B"""', '" C "', ""]
    clean_lines = (
        awkward.make_csv_line(key, awkward.make_clean_state(rng), rng.choice(companies))
        for key in range(N_SAMPLES)
    )
    lines = {
        line_no: corrupt_text(rng, line, NOISE, within=22)
        for line_no, line in enumerate(clean_lines, start=2)
    }
    validated_df = validate_lines(
        create_local_df(spark, lines.items(), "line_no bigint, line_text string")
    )
    assert dict(validated_df.select("line_no", "status").collect()) == {
        line_no: expected_status(line) for line_no, line in lines.items()
    }

    for row in DECLARED_LAYOUT.typed(
        validated_df.where(~validated_df.status.isin(*REJECTED_STATUSES)), ["line_no"]
    ).collect():
        fields = parse_fields(lines[row.line_no])
        expected = [int(fields[1]), *(text or None for text in fields[2:7])]
        assert [*row[2:8], *row[10:]] == expected + [
            float(text) if text else None for text in fields[9:]
        ], fields


def parse_numbers(text: str, separator: str | None) -> list[float]:
    parts = text.split(separator) if text else []
    if not all(
        re.fullmatch(r"[-+.0-9eE]+", part) and math.isfinite(float(part))
        for part in parts
    ):
        raise ValueError(text)
    return [float(part) for part in parts]


def parse_metrics(key: str, value: str) -> dict[tuple[str, str], float]:
    if key in NUMBER_KEYS:
        [number] = parse_numbers(value, ",")
        return {NUMBER_KEYS[key]: number}
    if key == "Confusion Matrix" and (
        matrix_match := re.fullmatch(
            r"\s*\[\s*\[(.*)\]\s*\[(.*)\]\s*\]\s*", value, re.S
        )
    ):
        (tn, fp), (fn, tp) = (parse_numbers(row, None) for row in matrix_match.groups())
        return {
            ("confusion", cell): n
            for cell, n in zip(MATRIX_CELLS, (tn, fp, fn, tp), strict=True)
        }
    if key == "Important Feature" and (
        vector_match := re.fullmatch(r"\(30,\[([0-9,]*)\],\[(.*)\]\)", value)
    ):
        indexes, importances = (
            parse_numbers(text, ",") for text in vector_match.groups()
        )
        if len(set(indexes)) == len(indexes) and max(indexes, default=0) < 30:
            return {
                ("importance", FEATURES[int(i)]): importance
                for i, importance in zip(indexes, importances, strict=True)
            }
    return {}


def parse_report(body: str) -> dict[tuple[str, str], float]:
    fields_by_key, record = {}, ""
    for character in body:
        if character == "\n" and record.count('"') % 2 == 0:
            key, _, value = record.removesuffix("\r").partition(",")
            fields_by_key[(parse_fields(key) or [None])[0]], record = (
                parse_fields(value),
                "",
            )
        else:
            record += character
    metrics = {}
    for key, fields in fields_by_key.items():
        try:
            metrics |= (
                parse_metrics(key, fields[0]) if fields and len(fields) == 1 else {}
            )
        except ValueError:
            continue
    return metrics


def test_corrupted_reports_match_reference_parser(spark):
    rng = random.Random(0)
    noise = [*NOISE[:13], "\n", "\r\n", "\r", "[", "]", "nan", "\nAccuracy,0.5\n"]
    bodies = [
        corrupt_text(rng, awkward.VALID_REPORT, noise, within=50)
        for _ in range(N_SAMPLES)
    ]
    rows = [(report_id, "tree", body) for report_id, body in enumerate(bodies)]
    reports_df = create_local_df(
        spark, rows, "report_id bigint, model string, body string"
    )
    actual = [{} for _ in bodies]
    for report_id, _, metric, item, value in extract_report_metrics(
        parse_reports(reports_df)
    ).collect():
        actual[report_id][metric, item] = value
    for body, metrics in zip(bodies, actual, strict=True):
        assert metrics == parse_report(body), repr(body)
