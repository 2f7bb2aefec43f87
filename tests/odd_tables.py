"""Small tables of edge-case rows that match the shop schemas. All data is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from keyslice.jobs.shop import SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_CHARS = "\x00 '\\689AGakz\xe9\ud7ff\ue000\uffff\U0001f600\U0010ffff"
STORE_IDS = [
    *(
        "1",
        "2",
        "5",
        "6",
        "9",
        "10",
        "200",
        "201",
        "0",
        "-1",
        "-2",
        "2147483647",
        "-2147483648",
    ),
    *(
        None,
        "",
        "03",
        "+3",
        " 3",
        "3 ",
        "3\n",
        "3.0",
        "-0",
        "\uff13",
        "2147483648",
        "9" * 22,
    ),
]
DUMP_LINES = [
    *("", " ", "null", "[{}]", "{}", '"text"', '{"_id": "cut', '{"_id": "a"} trailing'),
    '{"_id": "a"}{"_id": "b"}',
    '{"_id": "", "storeId": "\\u0033", "": 1}',
    ' {"storeId" : "3" , "_id" : "\\ud83d\\ude00\\""}\n',
    '{"_id": 7, "storeId": 3, "origin": {"_id": "x", "storeId": "1"}}',
    '{"_id": null, "StoreID": "1", "storeId": ["1"], "a.b": 1e400, "c": true}',
    '{"_\\u0069d": "escaped", "storeId": "03", "amount": 123456789012345678901234567890.5}',
]
READ_JOBS = {
    "widest": "partitioner=numbers lowestNumber=-2147483648 highestNumber=2147483647",
    "reversed": "partitioner=numbers lowestNumber=+5 highestNumber=0000000000001",
    "newline": "partitioner=numbers lowestNumber=1 highestNumber=5\n",
    "fastest": "PARTITIONKEY=_id partitioner=ranges approxDocsPerSecond=2147483647 readBatchSize=1",
    "null keys": "partitioner=ranges",
    "nested": "partitionKey=ship.postal partitioner=ranges",
    "wrong case": "partitionKey=_ID partitioner=ranges",
    "kelvin sign": "partition\u212aey=_id partitioner=ranges",
}


def write_tables(folder, tables):
    """Write every shop table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_edge_case_rows(seed=1):
    """Return rows for every table. Most columns are skewed, with one value in a third of rows."""
    rng = random.Random(seed)

    def make_text():
        return "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(4)))

    def sample_skewed(hot_value, *other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def make_distinct_keys(count, *prefixes):
        return sorted({rng.choice(prefixes) + make_text() for _ in range(count)})

    def make_sale():
        amount = rng.choice(
            [None, Decimal("50.00"), Decimal(rng.randrange(-999, 9999)) / 100]
        )
        return (
            sample_skewed("3", *STORE_IDS),
            sample_skewed("paid", "refunded", "open", "PAID", None),
            amount,
        )

    receipt_ids = make_distinct_keys(4000, "", "68a8", "6916", "68", "6")
    timestamps = [
        None,
        datetime(2024, 12, 31),
        datetime(2026, 1, 1),
        datetime(2025, 3, 30, 2, 30),
    ]
    timestamps += [datetime(2025, month, 1) for month in (1, 7, 10, 12)]
    receipts = []
    for receipt_id in receipt_ids:
        store, status, amount = make_sale()
        ship = sample_skewed(
            None,
            {
                "area": sample_skewed("north", None),
                "postal": sample_skewed("", None, make_text()),
            },
        )
        member = sample_skewed(
            "1", None, "", str(rng.randrange(120)), str(rng.randrange(120))
        )
        tags = rng.choice([None, [], [None, "gift", "gift"], [None]])
        sku = sample_skewed("a", None, make_text(), make_text())
        timestamp = rng.choice(timestamps)
        receipts.append(
            (
                receipt_id,
                store,
                member,
                sku,
                status,
                amount,
                timestamp,
                ship,
                tags,
                None,
            )
        )

    changes = []
    for change_id in rng.sample(range(-50, 5000), 300):
        changed_at = datetime(2026, 3, 28) + timedelta(minutes=30 * rng.randrange(150))
        published_at = changed_at + timedelta(
            seconds=rng.choice([-5, 600, 601, 200_000])
        )
        target_id = sample_skewed(receipt_ids[7], make_text(), *receipt_ids[::300])
        operation = rng.choice(["insert", "replace", "delete", "DELETE"])
        changes += [
            (change_id, target_id, operation, changed_at, published_at, *make_sale())
        ] * rng.choice([1, 1, 3])

    members = []
    for member_id in range(40):
        name = sample_skewed("Guest", None, "Guest ", make_text())
        members.append(
            (str(member_id), name, rng.choice(STORE_IDS), "silver", member_id or None)
        )
    replica = [
        (key, name, tier, points, timestamps[1])
        for key, name, _, tier, points in members
    ]
    replica = (
        rng.sample(replica[1:9] + replica[10:], 30)
        + [("2", None, None, 5, timestamps[1])] * 15
    )
    replica += [
        ("", "extra", None, 0, timestamps[1]),
        ("zz", None, None, None, timestamps[1]),
    ]

    prefixes = [
        "v/a",
        "v/\ue000",
        "v/" + "old/" * 40,
        *("v/" + "x" * n for n in range(1, 30)),
    ]
    paths = make_distinct_keys(5000, *prefixes)
    sizes = [None, -1, 0, *(3**n for n in range(25))]
    return {
        "receipts": rng.sample(receipts, len(receipts)),
        "receipt_changes": changes,
        "receipt_dump": list(enumerate(DUMP_LINES * 2)),
        "assets": [
            (
                path,
                sample_skewed("t", None, "", "T", "u"),
                sample_skewed("m", None),
                sample_skewed(1, *sizes),
                None,
            )
            for path in ["v/", *paths]
        ],
        "members": members,
        "member_replica": replica,
        "range_stats": [
            (
                sample_skewed("big", "", make_text()),
                lo,
                sample_skewed(lo, make_text(), lo + "z"),
                sample_skewed(0, 1, 7, 900),
            )
            for lo in make_distinct_keys(900, "", "k")
        ],
        "saved_ranges": [
            (
                n,
                name,
                *(
                    sample_skewed(None, make_text(), *receipt_ids[::200])
                    for _ in range(2)
                ),
            )
            for n, name in enumerate(["coarse", "fine", "edited", "names"] * 7)
        ],
        "read_options": [
            (n, job, *option.split("="))
            for n, (job, option) in enumerate(
                (job, option)
                for job, options in READ_JOBS.items()
                for option in [
                    "collection=receipts",
                    "partitionKey=store_id",
                    *options.split(" "),
                ]
            )
        ],
    }
