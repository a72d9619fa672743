"""Empty and fuzzed copies of the sample tables for testing. All corruption is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spotledger.sources.inputs import SOURCES

# Columns that the sources guarantee to be non-null, in addition to each table's first column.
_NON_NULL_COLUMNS = {
    "fetched_at",
    "pulled_at",
    "endpoint",
    "line",
    "body",
    "kind",
    "target",
    "pattern",
}

# The column to skew in each table: one hot key is assigned to a third of the rows.
_SKEW_KEY_COLUMNS = {
    "deal_feed": "id",
    "proposal_feed": "id",
    "organization_feed": "id",
    "sales_sheet": "sale_id",
    "stored_deals": "organization_id",
    "stored_dues": "main_id",
    "stored_items": "main_id",
}

# Few values per type, to force ties. Some timestamps fall in New York's daylight saving time gap.
_TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:00",
    "2025-03-08T23:30:00-03:00",
    "2025-03-09T02:45:00.000001Z",
    "2025-05-31T23:59:59.5-00:30",
    "2025-06-01",
    "2025-06-01T07:15:00Z",
    "2025-06-01T08:00:00Z",
    " 2025-06-01",
    "2025-06-01 10:00:00",
    "2025-02-29",
    "",
]
_STRINGS = [
    "",
    " ",
    "#REF!",
    " DIGITAL\t",
    "INSTITUC",
    "INSTITUC.",
    "7.005",
    "-1.5",
    "1e30",
]
_AMOUNTS = [Decimal(text) for text in ("0.00", "100.00", "-100.00", "0.01")]
_DATES = [date(2023, 2, 28), date(2024, 2, 29), date(2024, 4, 30), date(2024, 8, 31)]
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 1, 1),
    datetime(2025, 6, 1, 0, 0, 0, 120000),
]
_JSON_VALUES = [
    None,
    "",
    "n/d",
    True,
    7,
    -1.5,
    "12",
    1e30,
    [],
    {},
    {"id": "3.9"},
    _TIMESTAMP_STRINGS[0],
]


def write_empty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Write an empty copy of each table, preserving its schema."""
    for name in SOURCES:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return target_dir


def write_fuzzed_copy(
    source_dir: Path, target_dir: Path, seed: int = 1, rate: float = 0.12
) -> Path:
    """Copy each table with nulls at any depth, edge-case values, ties, skew and shuffled rows."""
    rng = random.Random(seed)
    for name in SOURCES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        # Fuzz lookups at a lower rate; otherwise they would all be rejected.
        table_rate = rate / 40 if name == "lookups" else rate
        for field in list(table.schema)[1:]:
            if field.name not in _NON_NULL_COLUMNS:
                for row in rows:
                    row[field.name] = _fuzz_value(
                        row[field.name], field, rng, table_rate
                    )
        if name in _SKEW_KEY_COLUMNS:
            column = _SKEW_KEY_COLUMNS[name]
            hot_key = min(
                row[column] for row in rows if (row[column] or "#REF!") not in _STRINGS
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        if name == "api_lines":
            for row in rows:
                line_rng = random.Random(row["line_id"] + seed)
                row["line"] = _fuzz_json_line(row["line"], line_rng, rate / 2)
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def _fuzz_value(
    value: object, field: pa.Field, rng: random.Random, rate: float
) -> object:
    data_type = field.type
    if value is None or rng.random() < rate / 2:
        return None
    if pa.types.is_struct(data_type):
        return {
            child.name: _fuzz_value(value[child.name], child, rng, rate)
            for child in data_type
        }
    if pa.types.is_list(data_type):
        elements = value * rng.choice([0, 2]) if rng.random() < rate else value
        return [
            _fuzz_value(element, data_type.value_field, rng, rate)
            for element in elements
        ]
    if rng.random() >= rate:
        return value
    if pa.types.is_string(data_type):
        return rng.choice(
            _TIMESTAMP_STRINGS if field.name.endswith("date") else _STRINGS
        )
    if pa.types.is_decimal(data_type):
        return rng.choice(_AMOUNTS)
    if pa.types.is_date(data_type):
        return rng.choice(_DATES)
    if pa.types.is_timestamp(data_type):
        return rng.choice(_TIMESTAMPS)
    if pa.types.is_boolean(data_type):
        return not value
    return rng.choice([0, -1, value + 1, 1154, 15661, 2**63 - 1, -(2**63)])


def _fuzz_json_line(line: str, rng: random.Random, rate: float) -> str:
    try:
        record = json.loads(line)
    except ValueError:
        return line
    if not isinstance(record, dict):
        return line
    if rng.random() < 1 / 3:
        record["dealId"] = 100_000
    if rng.random() < 1 / 3:
        hour = rng.randrange(1, 4)
        minute = rng.choice([0, 30, 59])
        record["enterDate"] = datetime(2025, 3, 9, hour, minute).isoformat()
    fuzzed_record = {
        key: rng.choice(_JSON_VALUES) if rng.random() < rate else value
        for key, value in record.items()
    }
    return json.dumps(fuzzed_record) + (" }" if rng.random() < rate / 2 else "")
