"""Small source tables for tests. All names, IDs and malformed strings are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PAYMENT_COLUMNS = {
    "customer_id": _TEXT,
    "transaction_date": _TIME,
    "amount": pa.float64(),
}
_CUSTOMER_COLUMNS = {"customer_name": _TEXT, "active": pa.bool_()}

TABLE_COLUMNS = {
    "source_transactions": {
        "transaction_id": _ID,
        **_PAYMENT_COLUMNS,
        "loaded_at": _TIME,
    },
    "source_customers": {
        "customer_id": _TEXT,
        **_CUSTOMER_COLUMNS,
        "updated_at": _TIME,
    },
    "customer_categories": {"customer_id": _TEXT, "customer_category": _TEXT},
    "customer_changes": {
        "change_id": _ID,
        "customer_id": _TEXT,
        "change_type": _TEXT,
        **_CUSTOMER_COLUMNS,
        "changed_at": _TIME,
    },
    "transaction_corrections": {
        "correction_id": _ID,
        "transaction_id": _ID,
        "change_type": _TEXT,
        **_PAYMENT_COLUMNS,
        "corrected_at": _TIME,
    },
    "customer_merges": {
        "merge_id": _ID,
        "old_customer_id": _TEXT,
        "new_customer_id": _TEXT,
        "merged_at": _TIME,
    },
    "landed_lines": {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT},
    "batch_requests": {"request_id": _ID, "batch_date": _TEXT, "requested_at": _TIME},
    "orders": {
        "o_orderkey": _ID,
        "o_custkey": _ID,
        "o_orderdate": _TIME,
        "o_totalprice": pa.float64(),
    },
    "customer": {"c_custkey": _ID, "c_name": _TEXT, "c_acctbal": pa.float64()},
}

CUSTOMER_IDS = [f"C{n:03d}" for n in range(1, 41)] + [
    None,
    "",
    " ",
    "c002",
    " C003\t",
    "C004 ",
    "Ç005",
]
NAMES = [
    None,
    "",
    "Ada",
    "Ada ",
    "ada",
    "Zoë",
    "Zoë",
    "～",
    "😀",
    "O'\"\n",
    "x" * 5000,
]
AMOUNTS = [
    *[None, NAN, INF, -INF, 0.0, -0.0, -3.5],
    *[0.005, 1.005, 0.125, 20.0, 999999999.99, 1e9, 1e18],
]
CHANGE_TYPES = ["insert", "update", "update", "delete", "DELETE", ""]
TIME_GAPS = [
    timedelta(0),
    timedelta(seconds=60),
    timedelta(hours=168),
    timedelta(hours=720),
]

# Batch dates and cutoffs, the Unix epoch, and nonexistent or ambiguous New York DST times.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 3, 1),
    datetime(2025, 4, 1),
    datetime(2025, 4, 15),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(1970, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
BATCH_DATES = [
    *[
        None,
        "2025-01-01",
        "2025-03-09",
        "2025-04-15",
        "2024-02-29",
        "1970-01-01",
        "1970-01-02",
    ],
    *[
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
        "2025-02-29",
        "2025-3-7",
        "20250307",
        "",
    ],
    *["2025-03-07\n", " 2025-03-07", "2025-03-07 00:00:00", "２０２５-03-07"],
    "2025-03-07' OR '1'='1",
]
LINES = [
    *[None, "", "\r", "\r\r", " ", ",,", ",,,", "C1;2025-01-01 00:00:00;1", "x" * 9000],
    *[f"customer_id,transaction_date,amount{end}" for end in ("", "\r", "\n", " ")],
    *[
        f'"C1",{timestamp},1'
        for timestamp in (
            *[
                "2025-03-09 02:30:00",
                "0001-01-01 00:00:00",
                "1582-10-10 23:59:59",
                "2025-01-01",
            ],
            *["0000-01-01 00:00:00", "2025-02-29 00:00:00", "2025-01-01 24:00:00", ""],
            *[
                "2025-01-01 00:00:60",
                "2025-01-01T00:00:00",
                "2025-01-01 00:00:00\n",
                " ",
            ],
        )
    ],
    *[
        f" C2,2024-02-29 10:11:12,{amount}"
        for amount in (
            *[
                "",
                "-0",
                "45.10\r",
                "1\r\r",
                "1\n",
                "1\r\n",
                "1.",
                ".5",
                "+1",
                "1e3",
                "NaN",
                "٣",
            ],
            *["9" * 15, "9" * 16, "0." + "1" * 15, "0." + "1" * 16, " 1", "1d"],
        )
    ],
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = TABLE_COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write(source_dir: Path, **rows: list[tuple]) -> str:
    """Write all source tables to `source_dir` as Parquet; omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows with nulls, ties, duplicates, boundary values and skew (a third on one key)."""
    rng = random.Random(seed)
    pick = rng.choice

    def jitter_timestamp(timestamp: datetime) -> datetime:
        return timestamp + pick(TIME_GAPS) + pick([-1, 0, 0, 1]) * MICROSECOND

    def sample_customer_id() -> str | None:
        return "C001" if rng.random() < 1 / 3 else pick(CUSTOMER_IDS)

    def sample_payment() -> tuple:
        amount = pick([pick(AMOUNTS), 20.0, rng.randrange(1, 9000) / 100])
        return (
            sample_customer_id(),
            (
                None
                if rng.random() < 0.05
                else jitter_timestamp(pick(BOUNDARY_TIMESTAMPS))
            ),
            amount,
        )

    def sample_customer_fields() -> tuple:
        return pick(NAMES[:3] * 4 + NAMES), pick([True, True, True, False, None])

    def sample_load_time(event_time: datetime | None) -> datetime:
        return jitter_timestamp(
            event_time
            if event_time and event_time.year > 2000
            else pick(BOUNDARY_TIMESTAMPS[:5])
        )

    def add_duplicates(rows: list[tuple], copies_of_first: int = 0) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * copies_of_first
        return rng.sample(rows, len(rows))

    payments = [("C001", BOUNDARY_TIMESTAMPS[1], 20.0)] + [
        sample_payment() for _ in range(900)
    ]
    transactions = [
        (rng.randrange(700), *row, sample_load_time(row[1])) for row in payments
    ]
    corrected_transactions = transactions[:1] * 5 + rng.choices(transactions, k=150)
    corrections = [
        (
            n,
            row[0] + pick([0, 0, 0, 1000]),
            pick(CHANGE_TYPES),
            *sample_payment(),
            jitter_timestamp(row[-1]),
        )
        for n, row in enumerate(corrected_transactions)
    ]
    customers = [("C001", "Ada", True, BOUNDARY_TIMESTAMPS[0])] + [
        (
            pick(CUSTOMER_IDS[:25] + CUSTOMER_IDS[40:]),
            *sample_customer_fields(),
            pick([None, *BOUNDARY_TIMESTAMPS]),
        )
        for _ in range(50)
    ]
    changes = [
        (
            n,
            sample_customer_id(),
            pick(CHANGE_TYPES),
            *sample_customer_fields(),
            jitter_timestamp(pick(BOUNDARY_TIMESTAMPS)),
        )
        for n in range(300)
    ]
    merge_chain = ["C030", *[f"R{n}" for n in range(5)], "C001"]
    merge_pairs = [
        *zip(merge_chain, merge_chain[1:]),
        ("C002", "C031"),
        ("C031", "C002"),
        ("C032", "C031"),
    ]
    merge_pairs += [("C003", "C003")] + [
        (pick(CUSTOMER_IDS[33:]), sample_customer_id()) for _ in range(25)
    ]
    merges = [
        (n, *pair, pick(BOUNDARY_TIMESTAMPS[:2])) for n, pair in enumerate(merge_pairs)
    ]
    return {
        "source_transactions": add_duplicates(transactions, copies_of_first=300),
        "source_customers": add_duplicates(customers, copies_of_first=2),
        "customer_categories": [
            (customer_id, pick(["Gold", "Silver", "Bronze", "Unknown"]))
            for customer_id in [*CUSTOMER_IDS[:40:2], "", "c002"]
        ],
        "customer_changes": add_duplicates(changes, copies_of_first=50),
        "transaction_corrections": add_duplicates(corrections, copies_of_first=50),
        "customer_merges": add_duplicates(merges),
        "landed_lines": [
            (n, f"inbox/{n % 3}.csv", text) for n, text in enumerate(LINES * 2)
        ],
        "batch_requests": [
            (n, day, jitter_timestamp(pick(BOUNDARY_TIMESTAMPS)))
            for n, day in enumerate(BATCH_DATES * 4)
        ],
        "orders": [
            (
                n,
                pick([None, *range(9)]),
                pick([None, jitter_timestamp(datetime(1998, 1, 1))]),
                pick(AMOUNTS),
            )
            for n in range(80)
        ],
        "customer": [
            (key, pick(NAMES), balance)
            for key, balance in enumerate([0.0, 1.0, NAN, INF, 5.0, None])
        ],
    }
