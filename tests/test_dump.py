"""Tests for dump line classification against Python's JSON parser, using fuzzed synthetic lines."""

import json
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from keyslice import Slots
from keyslice.jobs.dumps import RECEIPT_EXTRACTORS
from keyslice.sources.dump import (
    classify_lines,
    profile_key_types,
    load_dump_by_slots,
    migrate_dump,
)
from tests.support import get_physical_plan, rows, table

VALUES = [
    *('"a"', '""', '"\\u00e9\\n\\/\\u0000"', "null", "true", "{}", '{"_id":"inner"}'),
    *("0", "-0", "0.0001", "0." + "0" * 60 + "1", "1E-400", "9" * 38, "-" + "9" * 39),
    '[0.001,"x",' + "9" * 38 + ',{"a":1},{"a":[]}]',
    "[" + "9" * 38 + ",0." + "1" * 37 + "]",
    "[" * 200 + "]" * 200,
]


def generate_malformed_lines(count):
    rng = random.Random(0)
    for _ in range(count):
        names = rng.choices(["_id", "_\\u0069d", "a", "b", "c", ""], k=rng.randrange(4))
        line = "{" + ",".join(f'"{name}":{rng.choice(VALUES)}' for name in names) + "}"
        for _ in range(rng.randrange(3)):
            offset = rng.choice([0, len(line), rng.randint(0, len(line))])
            inserted = rng.choice(["", *"{}[],:\"\\' \t\n\x00\x0b\xa00.e-+/"])
            line = line[:offset] + inserted + line[offset + rng.randrange(2) :]
        yield line


def without_repeats(fields):
    if len(dict(fields)) < len(fields):
        raise ValueError("repeated name")
    return dict(fields)


def classify_line(line):
    try:
        document = json.loads(line, object_pairs_hook=without_repeats)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "malformed", None
    key = document.get("_id")
    if isinstance(key, str):
        return "loaded", key
    return "no_key" if key is None else "not_string", None


@pytest.mark.parametrize(
    "opening", ["{", '{"huge":' + "7" * 1001 + ","], ids=["plain", "oversized"]
)
def test_fuzzed_line_classification_matches_python_parser(spark, opening):
    lines = [line.replace("{", opening, 1) for line in generate_malformed_lines(20_000)]
    classified_df = classify_lines(
        table(spark, "n int, body string", enumerate(lines)), "_id"
    )
    actual = [row[1:] for row in rows(classified_df, "n", "verdict", "key")]
    mismatches = [
        line
        for line, verdict in zip(lines, actual, strict=True)
        if verdict != classify_line(line)
    ]
    assert mismatches[:5] == []
    assert len({verdict for verdict, _ in actual}) == 4


def test_documents_exceeding_parser_limits_are_loaded_and_profiled(spark):
    oversized_fields = [
        '"n":' + "1" * 1001,
        '"deep":' + "[" * 50_000 + "]" * 50_000,
        f'"{"x" * 50_001}":null',
    ]
    bodies = [f'{{"storeId":"2",{field}}}' for field in oversized_fields] + [
        f'{{"storeId":"2",{oversized_fields[1]}]}}'
    ]
    lines_df = table(spark, "body string", zip(bodies))
    verdicts = rows(classify_lines(lines_df, "storeId"), "verdict", "key")
    assert verdicts == [("loaded", "2")] * 3 + [("malformed", None)]
    assert rows(load_dump_by_slots(lines_df, "storeId", Slots(1, 2))) == [
        (0, "1", 0),
        (1, "2", 3),
    ]
    type_counts = rows(
        profile_key_types(lines_df),
        "n_string",
        "n_number",
        "n_null",
        "n_other",
        "n_missing",
    )
    assert type_counts == [
        (0, 0, 0, 1, 2),
        (0, 0, 1, 0, 2),
        (0, 1, 0, 0, 2),
        (3, 0, 0, 0, 0),
    ]


def test_migration_keeps_latest_versions_and_casts_only_valid_values(spark, tmp_path):
    bodies = [
        '{"_id": "a", "storeId": "9"}',
        '{"_id": "a", "storeId": 3.0, "amount": -1.005, "createdAt": "2024-02-29T23:59:59Z"}',
        '{"_id": "b", "storeId": "03", "amount": "1", "createdAt": "2023-02-29T00:00:00Z"}',
        '{"_id": "c", "storeId": 2e1, "amount": 9999999999.995, "status": "paid"}',
        '{"_id": "d", "storeId": 3.5, "amount": 25e-3, "status": 1, "createdAt": "2024-01-01"}',
        '{"_id": "e", "storeId": 2147483648, "createdAt": "2024-01-01T24:00:00Z"}',
        '{"_id": "f", "storeId": -0.0, "amount": 1e400, "createdAt": 5}',
        '{"_id": "g", "storeId": true, "amount": true}',
        '{"_id": "a", "x": {"y": 1, "y": 2}}',
        '{"_id": 5}',
    ]
    lines_df = table(spark, "line_id long, body string", enumerate(bodies))
    export = migrate_dump(
        lines_df, "_id", RECEIPT_EXTRACTORS, "store_id", Slots(1, 200), str(tmp_path)
    )
    assert rows(export.read(), "_id", *RECEIPT_EXTRACTORS, "partition_id") == [
        ("a", "3", None, Decimal("-1.01"), datetime(2024, 2, 29, 23, 59, 59), 2),
        ("b", "03", None, None, None, -1),
        ("c", "20", "paid", None, None, 19),
        ("d", None, None, Decimal("0.03"), None, -1),
        ("e", None, None, None, None, -1),
        ("f", "0", None, None, None, -1),
        ("g", None, None, None, None, -1),
    ]
    assert rows(export.read(), "line_id", "body") == list(enumerate(bodies))[1:8]
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines/area=quarantine")
    assert rows(quarantine_df, "line_id", "verdict") == [
        (8, "malformed"),
        (9, "not_string"),
    ]


NUMBERS = [
    *(
        "3.00000000000000000000000000000001",
        "1e-400",
        "1.00499999999999999999e0",
        "1.005e0",
    ),
    *(
        "3." + "0" * 60,
        "3." + "0" * 60 + "1",
        "2." + "9" * 1500,
        "0." + "0" * 1500 + "7e1501",
    ),
    *(
        "-1.00" + "4" + "9" * 50,
        "-0e5",
        "0.0",
        "-0.004",
        "2147483647e0",
        "21474836.48e2",
        "1e38",
    ),
    *(
        "1" + "0" * 37,
        "1" + "0" * 50 + "e-49",
        "5e-" + "9" * 30,
        "5e" + "9" * 30,
        "0.000000001",
    ),
]


def test_numeric_casts_use_full_precision(spark):
    def get_expected_values(text):
        number = Fraction(text.replace("9" * 30, "999") if "e" in text[:3] else text)
        cents = int(number * 100 + Fraction(1 if number > 0 else -1, 2))
        store_id = (
            str(number) if number.denominator == 1 and abs(number) < 2**31 else None
        )
        return store_id, Decimal(cents) / 100 if abs(cents) < 10**12 else None

    bodies = [
        f'{{"_id": "a", "storeId": {n}, "x": [1e3], "amount":{n}}}' for n in NUMBERS
    ]
    lines_df = table(spark, "n int, body string", enumerate(bodies))
    actual = rows(
        classify_lines(lines_df, "_id", columns=RECEIPT_EXTRACTORS),
        "n",
        "store_id",
        "amount",
    )
    assert actual == [
        (index, *get_expected_values(text)) for index, text in enumerate(NUMBERS)
    ]


def test_lines_within_parser_limits_do_not_use_python_workers(spark):
    lines_df = table(
        spark, "body string", [('{"_id": "1e5", "amount": 1.5}',), ("{" + "x" * 2000,)]
    )
    assert "Python" not in get_physical_plan(
        classify_lines(lines_df, "_id", columns=RECEIPT_EXTRACTORS)
    )
