"""Small synthetic census tables that cover dirty data and edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.sources.tables import SCHEMAS

NAN = float("nan")
START = datetime(2024, 4, 20)

# Includes one letter in both NFC and NFD form, and two characters whose UTF-16 and code point orders differ.
CATEGORIES = [
    "a",
    "a",
    "a",
    "b",
    "b",
    "B",
    " b",
    "",
    "?",
    "unknown",
    None,
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
NUMBERS = [0, 0, 0, 1, 2, 2, 3, 7, 40, -1, 999, 2**31 - 1, None]
INCOMES = (
    ["<=50K"] * 8
    + [">50K"] * 4
    + [None, "?", "<=50K.", " <=50K", "<=50k", "> 50k.", ""]
)
DISTRICT_IDS = [0, 0, 1, 2, 3, 9, None]

VALID_NUMBER_TEXTS = [
    "0",
    "0",
    "3",
    "7",
    " 40",
    "37.5",
    ".5",
    "5.",
    "+300",
    "1.5e3",
    "-0",
    "12 ",
    "",
]
EDGE_CASE_NUMBER_TEXTS = [
    "?",
    "NaN",
    "Infinity",
    "12k",
    '"1,200"',
    "1d",
    "0x1p3",
    "1e999",
    "\u0663",
    " ",
    '""',
    '"8"',
    "1_0",
]
NUMBER_TEXTS = VALID_NUMBER_TEXTS * 3 + EDGE_CASE_NUMBER_TEXTS + ["5\u2028"]
CATEGORY_TEXTS = [
    "a",
    "a",
    "b",
    " b",
    "?",
    "",
    '""',
    '"a"',
    '"x, y"',
    "01",
    "1",
    "#",
    "null",
    "\xa0a",
    "\U0001f600",
]

VALID_PROBABILITIES = [
    [p, 1 - p]
    for p in (0.0, 1.0, 0.5, 0.5, 0.29, 0.3, 0.1, 0.7, 0.375, 0.57, 0.9, 1e-20)
]
EDGE_CASE_PROBABILITIES = [
    None,
    [],
    [0.4],
    [None, 0.5],
    [0.5, None],
    [NAN, NAN],
    [60.0, 40.0],
    [0.3, 0.3],
    [-0.0, 1.0],
]
PROBABILITIES = VALID_PROBABILITIES * 2 + EDGE_CASE_PROBABILITIES + [[0.2, 0.8, 0.0]]

# Each tuple is (true positive gain, false positive cost, threshold).
SCENARIOS = [(5, 2, 0.375), (1, 1, 0.5), (3, 0, 1.0), (0, 4, 0.0), (9, 9, 0.5)]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of all tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "census_records": _make_records(rng),
        "census_lines": _make_lines(rng),
        "census_arrivals": _with_duplicates(rng, _make_arrivals(rng)),
        "income_checks": _with_duplicates(rng, _make_checks(rng)),
        "score_log": _with_duplicates(rng, _make_scores(rng)),
        "forest_nodes": _make_nodes(rng, lambda: rng.random()),
        "booster_nodes": _make_nodes(rng, lambda: rng.uniform(-1, 1)),
        "districts": [
            {"district_id": i, "district_name": "same", "region_name": region}
            for i, region in enumerate(["North", "North", "Süd", None])
        ],
        "gain_scenarios": [
            {
                "scenario_id": i,
                "gain_true_positive": gain,
                "cost_false_positive": cost,
                "threshold": threshold,
            }
            for i, (gain, cost, threshold) in enumerate(SCENARIOS)
        ],
    }


def make_learnable_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dirty data like `tables`, but with income determined by two features plus 5% label noise."""
    rng = random.Random(seed)

    def generate_income(form: dict) -> str | None:
        is_high = form["education"] == "a" or form["hours_per_week"] in (40, 999)
        return (
            rng.choice(INCOMES)
            if rng.random() < 0.05
            else ">50K" if is_high else "<=50K"
        )

    def to_csv_line(record: dict) -> str:
        values = (record.get(CENSUS_ROLES.new_name(name)) for name in CSV_HEADER)
        return ",".join("" if value is None else f'"{value}"' for value in values)

    records = [
        row | {"income": generate_income(row)} for row in _make_records(rng, 1500)
    ]
    lines = [",".join(CSV_HEADER), "", "1,2", *map(to_csv_line, records)]
    arrivals = [
        row | {"record_id": 2000 + row["arrival_id"]} for row in _make_arrivals(rng)
    ]
    checks = [
        {
            "check_id": row["arrival_id"],
            "record_id": row["record_id"],
            "checked_at": START,
            "income": generate_income(row),
        }
        for row in arrivals
    ]
    return tables(seed) | {
        "census_records": records,
        "census_lines": [
            {"line_id": n, "file_id": 1, "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ],
        "census_arrivals": _with_duplicates(rng, arrivals),
        "income_checks": _with_duplicates(rng, checks),
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(
    folder: Path, rows_by_table: dict[str, list[dict]], part: str = "0"
) -> str:
    """Write one Parquet part file to each table's folder and return the data folder path."""
    for name, rows in rows_by_table.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            folder / f"{name}.parquet" / f"part-{part}.parquet",
        )
    return str(folder)


def _random_features(rng: random.Random, extra_categories: tuple = ()) -> dict:
    categories = {
        name: rng.choice([*CATEGORIES, *extra_categories])
        for name in CENSUS_ROLES.categorical
    }
    return categories | {name: rng.choice(NUMBERS) for name in CENSUS_ROLES.continuous}


def _random_timestamp(rng: random.Random, days: int) -> datetime:
    """Return a timestamp within a microsecond of midnight, to produce ties and hit interval boundaries."""
    return START + timedelta(
        days=rng.randrange(days), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_record_id(rng: random.Random) -> int | None:
    return rng.choice([None, 7, 7, *[rng.randrange(200, 380) for _ in range(9)]])


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_records(rng: random.Random, count: int = 300) -> list[dict]:
    """Generate census records with two degenerate columns: one constant and one always null."""
    return [
        {
            "record_id": i,
            "district_id": rng.choice(DISTRICT_IDS),
            **_random_features(rng),
            "sex": "F",
            "capital_loss": None,
            "income": rng.choice(INCOMES),
        }
        for i in range(count)
    ]


def _make_lines(rng: random.Random) -> list[dict]:
    rows = []
    for file_id, num_data_lines in enumerate([150, 0, 1, 60]):
        lines = [",".join(CSV_HEADER)]
        for _ in range(num_data_lines):
            fields = [rng.choice(["1", "+2", ""]), rng.choice(["5", "3000000000"])]
            fields += rng.choices(NUMBER_TEXTS, k=4) + rng.choices(CATEGORY_TEXTS, k=7)
            fields += [rng.choice(INCOMES) or "", "surplus", ""]
            line = ",".join(fields[: rng.choice([14] * 12 + [1, 4, 13, 15, 16])])
            lines.append(
                rng.choice([line] * 20 + ["", "   ", "," * 13, "#" + line, lines[-1]])
            )
        rows += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
    rows.append({"file_id": 9, "line_no": 2, "line": "1,2,3" + "," * 30_000})
    return [row | {"line_id": i} for i, row in enumerate(rows)]


def _make_arrivals(rng: random.Random) -> list[dict]:
    return [
        {
            "arrival_id": i,
            "record_id": _random_record_id(rng),
            "revision": rng.randint(1, 3),
            "withdrawn": rng.choice([None, False, False, False, True]),
            "district_id": rng.choice([0, 1, None]),
            "collected_at": rng.choice([None, *[_random_timestamp(rng, 50)] * 9]),
            "received_at": _random_timestamp(rng, 60),
            **_random_features(rng, ("new", "newer")),
        }
        for i in range(300)
    ]


def _make_checks(rng: random.Random) -> list[dict]:
    return [
        {
            "check_id": i,
            "record_id": _random_record_id(rng),
            "checked_at": _random_timestamp(rng, 55),
            "income": rng.choice(INCOMES),
        }
        for i in range(250)
    ]


def _make_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "score_id": i,
            "record_id": _random_record_id(rng),
            "district_id": rng.choice(DISTRICT_IDS),
            "model_name": rng.choice(["m", "m", "M", "\uff5e", "\U0001f600"]),
            "scored_at": (scored_at := _random_timestamp(rng, 20)),
            "logged_at": scored_at + (_random_timestamp(rng, 4) - START),
            "label": rng.choice([0, 0, 0, 0, 1, 1, 1, 2, -1, None]),
            "prediction": rng.choice(
                [0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 0.5, NAN, None]
            ),
            "probability": rng.choice(PROBABILITIES),
        }
        for i in range(700)
    ]
    unlabelled = {
        "score_id": 700,
        "model_name": "useless",
        "label": None,
        "probability": None,
    }
    one_class = {
        "score_id": 701,
        "model_name": "one class",
        "label": 1,
        "prediction": 1.0,
        "probability": [0.2, 0.8],
    }
    return [*rows, rows[0] | unlabelled, rows[0] | one_class]


def _make_nodes(rng: random.Random, value_fn) -> list[dict]:
    """Generate malformed trees with missing roots, missing children, unknown features and null categories."""
    rows = [
        {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": rng.choice(
                [*CENSUS_ROLES.features, *CENSUS_ROLES.features, "age", None]
            ),
            "category": rng.choice(CATEGORIES),
            "fill_value": rng.choice([0.0, 2.5]),
            "threshold": rng.choice([0.5, 0.5, 0.5, 0.0, 1.0, 2.0, -1.0, 40.0]),
            "missing_left": rng.random() < 0.5,
            "node_value": value_fn(),
        }
        for tree_no in (1, 2, 4, 5, 8, 9, 10)
        for node_no in range(2 if tree_no == 5 else 1, 32)
        if node_no == 1 or rng.random() < 0.9
    ]
    rng.shuffle(rows)
    return [row | {"node_id": i} for i, row in enumerate(rows)]
