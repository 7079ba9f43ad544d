"""Small test tables covering every data quality issue that the real tables may contain.

All companies, CSV lines and reports are synthetic, and the invalid data is intentional.
"""

import random
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from exitcast.spec import CATEGORY_FLAGS, FEATURES, FLAGS, LEADING_COLUMNS, STATE_FLAGS

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
HOT_COMPANY_ID = 7
N_COMPANIES = 900

HEADER = (
    ",".join([*LEADING_COLUMNS, *FEATURES, "acq/closed"])
    .replace("is_ca", "is_CA")
    .replace("has_vc", "has_VC")
)


def _arrow_type(feature: str) -> pa.DataType:
    if feature.startswith(("age_", "avg_")):
        return pa.float64()
    return pa.int64() if feature == "funding_total_usd" else pa.int32()


STATE_FIELDS = [
    *((name, _arrow_type(name)) for name in FEATURES),
    ("acq_closed", pa.int32()),
]


def _table(rows: list[dict], fields: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_clean_state(rng: random.Random) -> dict:
    """Generate valid features and a noisy label that depends on milestones and funding."""
    state = dict.fromkeys(FLAGS, 0)
    state |= {
        rng.choice(STATE_FLAGS): 1,
        rng.choice(CATEGORY_FLAGS): 1,
        "has_vc": rng.randint(0, 1),
        "has_roundd": 1,
    }
    state |= {name: round(rng.uniform(-1, 9), 3) for name in FEATURES[:4]}
    state |= {
        "funding_rounds": rng.randint(1, 6),
        "funding_total_usd": rng.choice([1, 2, 5, 40, 3000]) * 1_000_000,
        "milestones": rng.randint(0, 5),
        "avg_participants": rng.choice([1.0, 1.5, 2.0, 4.25]),
    }
    probability = (
        0.1
        + 0.5 * (state["milestones"] > 1)
        + 0.3 * (state["funding_total_usd"] > 2_000_000)
    )
    return state | {"acq_closed": int(rng.random() < probability)}


def _random_state(rng: random.Random) -> dict:
    corruptions = [
        {rng.choice(FEATURES): None},
        {rng.choice(FEATURES[:4]): rng.choice([NAN, INF, -INF, -0.0])},
        {rng.choice(FLAGS[:-3]): 2},
        {"funding_total_usd": -1},
        {"acq_closed": rng.choice([-1, 2])},
        *[{"acq_closed": None}] * 4,
    ]
    return make_clean_state(rng) | (
        rng.choice(corruptions) if rng.random() < 0.35 else {}
    )


def _random_company_id(rng: random.Random) -> int:
    return HOT_COMPANY_ID if rng.random() < 1 / 3 else rng.randrange(-20, N_COMPANIES)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually at or just before UTC midnight, to test day, month and horizon boundaries."""
    offset = rng.choice(
        [timedelta(0), timedelta(0), timedelta(microseconds=-1), timedelta(hours=5)]
    )
    return (
        NEW_YEAR
        + timedelta(days=rng.choice([0, 31, 60, 90, 91, 121, 182, 274, 335]))
        + offset
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, repeat the first to fill about a third of the table, and shuffle."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _make_startups(rng: random.Random) -> pa.Table:
    rows = [
        {
            "row_id": row_id,
            "startup_id": _random_company_id(rng),
            "company": rng.choice([f"Firm {row_id}", "", None, " Größe 工房 "]),
            "state_code": rng.choice(
                ["CA", " ca ", "NY", "all", "", "  ", None, "\tTX"]
            ),
            "category_code": (
                rng.choice(["web", "Web ", "web", "biotech", "", None])
                if row_id
                else "lonely"
            ),
            "founded_on": rng.choice(
                [
                    None,
                    date(2014, 12, 31),
                    date(2015, 1, 1),
                    date(2009, 5, 5),
                    date(2017, 2, 2),
                ]
            ),
            **_random_state(rng),
        }
        for row_id in rng.sample(range(1500), 1500)
    ]
    string_fields = [(name, pa.string()) for name in LEADING_COLUMNS[2:7]]
    leading_fields = [
        ("row_id", pa.int64()),
        ("startup_id", pa.int64()),
        *string_fields,
        ("founded_on", pa.date32()),
    ]
    return _table(rows, [*leading_fields, ("description", pa.string()), *STATE_FIELDS])


def make_csv_line(
    key: int | str, state: dict, company: str = "Firm", description: str = ""
) -> str:
    values = [
        "" if state[name] is None else str(state[name])
        for name in (*FEATURES, "acq_closed")
    ]
    return ",".join(
        [
            "0",
            str(key),
            company,
            "CA",
            "Town",
            "01234",
            "web",
            "2012-03-04",
            description,
            *values,
        ]
    )


def _make_csv_lines(rng: random.Random) -> pa.Table:
    def make_line(
        key: int | str = 1, company: str = "Firm", description: str = "", **overrides
    ) -> str:
        return make_csv_line(
            key, make_clean_state(rng) | overrides, company, description
        )

    edge_case_lines = [
        "",
        " ",
        ",",
        HEADER,
        make_line()[:40],
        make_line() + ",",
        make_line(company="Mills, Ltd"),
        make_line(company='"Mills, Ltd"'),
        make_line(company='"The ""best"", really"'),
        make_line(company='""'),
        make_line(company='""""'),
        make_line(company=" Größe 工房 "),
        make_line(company="back\\slash"),
        make_line(company='"back\\"'),
        make_line(company="#1"),
        make_line(company='in"side'),
        make_line(company='"closed"early'),
        make_line(company='"never closed'),
        make_line(description='"' + 'long, ""quoted"" ' * 2_000 + '"'),
        *(
            make_line(key)
            for key in (
                "",
                "1.5",
                " 1",
                '"12"',
                "007",
                "-3",
                2**63 - 1,
                2**63,
                -(2**63),
            )
        ),
        *(
            make_line(milestones=text)
            for text in ("NaN", "1e3", "+1", "1.", ".5", " 1", '"$1,250"')
        ),
        *(make_line(milestones=text) for text in ('"2"', '""', None, "2.5")),
        *(
            make_line(acq_closed=text)
            for text in (None, '""', '"1"', "1.0", "2", "-1", "acquired")
        ),
        make_line(milestones=None, acq_closed=None),
        make_line(milestones=None, acq_closed=2),
    ]
    files = {
        1: [HEADER, *(make_line(_random_company_id(rng)) for _ in range(500))],
        2: [HEADER, *edge_case_lines, *edge_case_lines[:12]],
        3: [HEADER],
        4: ["", make_line()],
        5: ['a,"b', make_line()],
        6: [
            'n,wide,"x,""y""",day,mixed,none,huge,nan,no_day',
            f"007,{2**31},1,2020-02-29,1,,{2**63},NaN,2021-02-29",
            f'{-(2**31)},1,-1.5,,2020-01-01,"",1,2,2021-01-01',
            "too,short",
        ],
    }
    rows = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "landed_at": NEW_YEAR,
            "line_text": text,
        }
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows.append(
        {"file_id": 7, "line_no": 2, "landed_at": NEW_YEAR, "line_text": make_line()}
    )
    rng.shuffle(rows)
    key_fields = [("file_id", pa.int64()), ("line_no", pa.int64())]
    return _table(
        rows, [*key_fields, ("landed_at", TIMESTAMP_TYPE), ("line_text", pa.string())]
    )


def _make_updates(rng: random.Random) -> pa.Table:
    rows = []
    for update_id in range(600):
        changed_at = _random_timestamp(rng)
        is_deleted = update_id > 0 and rng.random() < 0.15
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.choice([0, 21])),
        }
        keys = {
            "update_id": update_id,
            "startup_id": _random_company_id(rng) + rng.choice([0, 0, 0, 5_000]),
        }
        rows.append(
            keys
            | timestamps
            | {"is_deleted": is_deleted}
            | ({} if is_deleted else _random_state(rng))
        )
    fields = [
        ("update_id", pa.int64()),
        ("startup_id", pa.int64()),
        ("changed_at", TIMESTAMP_TYPE),
        ("received_at", TIMESTAMP_TYPE),
    ]
    return _table(
        _with_duplicates(rng, rows),
        [*fields, ("is_deleted", pa.bool_()), *STATE_FIELDS],
    )


def _make_predictions(rng: random.Random) -> pa.Table:
    def make_row(prediction_id: int, **overrides) -> dict:
        boundaries = [
            0.0,
            -0.0,
            1.0,
            0.07,
            0.29,
            0.3,
            0.5,
            0.57,
            0.58,
            0.7,
            0.1 + 0.2,
            1e-300,
        ]
        invalid = [None, NAN, -1.0, 1.5]
        probability = rng.choice(
            [
                rng.random(),
                rng.choice(boundaries),
                rng.choice(boundaries),
                rng.choice(invalid),
            ]
        )
        return {
            "prediction_id": prediction_id,
            "run_id": rng.choice([1, 1, 2, 3]),
            "model": rng.choice(["tree", "logistic"]),
            "startup_id": (
                _random_company_id(rng) if rng.random() < 0.5 else rng.randrange(40)
            ),
            "split": rng.choice(["train", "test", "test", "live", "live", "other"]),
            "scored_at": _random_timestamp(rng),
            "logged_at": NEW_YEAR,
            "probability": probability,
            "prediction": rng.choice([0.0, 1.0] * 6 + [None, NAN, 0.5]),
            "label": rng.choice([0.0, 1.0] * 6 + [None, NAN, -1.0]),
        } | overrides

    valid_values = {
        "split": "test",
        "probability": 0.5,
        "prediction": 1.0,
        "label": 1.0,
    }
    rows = [
        make_row(0, **valid_values, run_id=1),
        *(make_row(i) for i in range(1, 2_400)),
        make_row(3_000, **valid_values, run_id=4),
        make_row(3_001, **valid_values | {"label": 0.0}, run_id=5),
        make_row(3_002, **valid_values | {"split": "train"}, run_id=6),
        make_row(3_003, **valid_values, run_id=7, model='odd/"name", 100%+\n'),
    ]
    id_fields = [
        ("prediction_id", pa.int64()),
        ("run_id", pa.int64()),
        ("model", pa.string()),
        ("startup_id", pa.int64()),
    ]
    metadata_fields = [
        ("split", pa.string()),
        ("scored_at", TIMESTAMP_TYPE),
        ("logged_at", TIMESTAMP_TYPE),
    ]
    score_fields = [
        (name, pa.float64()) for name in ("probability", "prediction", "label")
    ]
    return _table(
        _with_duplicates(rng, rows), [*id_fields, *metadata_fields, *score_fields]
    )


def _make_outcomes(rng: random.Random) -> pa.Table:
    outcome_values = ["acquired", "closed", " ACQUIRED ", "Closed", "ipo", "", None]
    rows = [
        {
            "outcome_id": outcome_id,
            "startup_id": HOT_COMPANY_ID if outcome_id < 12 else rng.randrange(60),
            "outcome": rng.choice(outcome_values) if outcome_id else "closed",
            "decided_at": _random_timestamp(rng) if outcome_id % 10 < 9 else None,
            "reported_at": _random_timestamp(rng),
        }
        for outcome_id in range(150)
    ]
    fields = [
        ("outcome_id", pa.int64()),
        ("startup_id", pa.int64()),
        ("outcome", pa.string()),
    ]
    return _table(
        _with_duplicates(rng, rows),
        [*fields, ("decided_at", TIMESTAMP_TYPE), ("reported_at", TIMESTAMP_TYPE)],
    )


VALID_REPORT = (
    'Confusion Matrix,"[[ 50. 30.]\n [ 10. 110.]]"\nAccuracy,0.8\nPrecision 0.0,0.8333333333333334\n'
    "Precision 1.0,0.7857142857142857\nRecall 0.0,0.625\nRecall 1.0,0.9166666666666666\nTraining count,400\n"
    'Testing count,200\nFinal Dataset count,600\nImportant Feature,"(30,[0,5],[0.25,7.5e-01])"\nTime(s),12.5\n'
)


def _make_report_files() -> pa.Table:
    vectors = [
        "30,[],[]",
        "30,[3,1],[0.5,0.5]",
        "30,[1,1],[0.5,0.5]",
        "30,[30],[1]",
        "29,[1],[1]",
        "30,[1,2],[1]",
    ]
    vectors += [
        "30,[1],[nan]",
        "30,[1],[1e999]",
        "30,[2],[0.0]",
        "30,[99999999999],[1]",
    ]
    suffixes = [
        "\n\n",
        "Accuracy,0.9\n",
        "Accuracy,0.9",
        "Accuracy,nan\n",
        "Accuracy,1e999\n",
        "Accuracy\n",
        "Accuracy,0.8,0.8\n",
        '"Accuracy","0.7"\n',
        "accuracy,0.1\n Accuracy,0.1\nUnknown,1\n",
        'Note,"Accuracy,0.1\nAccuracy,0.2\n"\n',
        'Note,"never closed\nAccuracy,0.1\n',
        "Testing count,201\nROC,7.5E-1\n",
        'Confusion Matrix,"[[0. 0.]\n [0. 0.]]"\n',
        'Confusion Matrix,"[[1. 2. 3.]\n [4. 5. 6.]]"\n',
        "Unknown,1\n" * 20_000,
        *(f'Important Feature,"({vector})"\n' for vector in vectors),
    ]
    bodies = [None, "", VALID_REPORT, VALID_REPORT, VALID_REPORT.replace("\n", "\r\n")]
    bodies += [
        VALID_REPORT[:30],
        VALID_REPORT[:-1],
        *(VALID_REPORT + suffix for suffix in suffixes),
    ]
    rows = [
        {
            "report_id": i,
            "model": "logistic" if i == 3 else "tree",
            "written_at": NEW_YEAR,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    key_fields = [("report_id", pa.int64()), ("model", pa.string())]
    return _table(
        rows, [*key_fields, ("written_at", TIMESTAMP_TYPE), ("body", pa.string())]
    )


def _make_registry() -> dict[str, pa.Table]:
    models = [
        (1, "tree", "live", None),
        (2, "tree", "candidate", None),
        (3, "tree", "live", None),
        (4, "logistic", "live", -1.0),
        (5, "logistic", "live", None),
        (6, "logistic", "retired", 0.0),
        (7, "logistic", "candidate", -1.0),
        (8, "forest", "live", None),
    ]
    nodes = [
        # A tree with a missing child, an out-of-range feature index, a null threshold and an empty leaf.
        (1, 1, 6, 1.0, 50, 50),
        (1, 2, 5, 2_000_000.0, 30, 5),
        (1, 3, 0, 4.0, 20, 45),
        (1, 4, 30, 1.0, 20, 1),
        (1, 5, 1, None, 0, 0),
        (1, 7, -1, 0.5, 5, 5),
        (1, 8, None, None, 10, 0),
        (1, 9, None, None, 10, 1),
        (1, 2**31 - 1, None, None, 1, 0),
        (1, 0, 1, 1.0, 1, 0),
        # A single leaf with tied class counts, a tree without a root, and a tree missing from saved_models.
        (2, 1, None, None, 4, 4),
        (3, 2, None, None, 1, 9),
        (9, 1, 22, 0.5, 10, 10),
        (9, 2, None, None, 8, 2),
        (9, 3, None, None, 2, 8),
    ]
    shared_weights = [(6, 0.61), (0, -0.013), (22, 0.2), (30, 5.0), (-1, 5.0)]
    weights = [
        *((model_id, *weight) for model_id in (4, 7) for weight in shared_weights),
        (6, 5, -1.0),
        (6, 6, 1e6),
    ]

    def make_table(rows: list[tuple], fields: list[tuple]) -> pa.Table:
        return _table(
            [dict(zip(dict(fields), row, strict=True)) for row in rows], fields
        )

    model_id = ("model_id", pa.int64())
    index = ("feature_index", pa.int32())
    saved_models = make_table(
        models,
        [
            model_id,
            ("model", pa.string()),
            ("stage", pa.string()),
            ("intercept", pa.float64()),
        ],
    )
    count_fields = [("n_closed", pa.int64()), ("n_acquired", pa.int64())]
    return {
        "saved_models": saved_models.append_column(
            "trained_at", pa.array([NEW_YEAR] * len(models), TIMESTAMP_TYPE)
        ),
        "tree_nodes": make_table(
            nodes,
            [
                model_id,
                ("node_no", pa.int32()),
                index,
                ("threshold", pa.float64()),
                *count_fields,
            ],
        ),
        "logistic_weights": make_table(
            weights, [model_id, index, ("weight", pa.float64())]
        ),
    }


@cache
def tables() -> dict[str, pa.Table]:
    rng = random.Random(5)
    return {
        "startups": _make_startups(rng),
        "csv_lines": _make_csv_lines(rng),
        "startup_updates": _make_updates(rng),
        "predictions": _make_predictions(rng),
        "outcomes": _make_outcomes(rng),
        "report_files": _make_report_files(),
        **_make_registry(),
    }


def pieces(table: pa.Table, n_chunks: int) -> list[pa.Table]:
    chunk_size = -(-table.num_rows // n_chunks)
    return [table.slice(i * chunk_size, chunk_size) for i in range(n_chunks)]


def write_tables(output_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table as a directory of three Parquet files, so that Spark reads multiple partitions."""
    for name, table in tables_by_name.items():
        (output_dir / f"{name}.parquet").mkdir()
        for i, chunk in enumerate(pieces(table, 3)):
            pq.write_table(chunk, output_dir / f"{name}.parquet" / f"part-{i}.parquet")
    return str(output_dir)
