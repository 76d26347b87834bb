"""Small synthetic versions of the standard tables for tests, with far more edge cases than real data."""

import csv
import io
import math
import random
import shutil
from datetime import timedelta
from pathlib import Path

from tests.support import (
    FEED_DDL,
    TRANSACTION_DDL,
    UPLOAD_DDL,
    make_transaction,
    utc,
    write_rows,
)
from txrisk.schema import MODEL_FEATURES, TRANSACTION_FIELDS

HEADERS = [field.header for field in TRANSACTION_FIELDS]

ONE_LINE_TEXTS = [
    "NA",
    "null",
    " x ",
    "X",
    "x",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "`a.b`",
    "#1",
    "a%,%b",
]
ONE_LINE_TEXTS += [
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f4b3",
    "\ufeffmark",
    "tab\t",
    "long " * 900,
]
EDGE_CASE_TEXTS = [*ONE_LINE_TEXTS, "", "two\nlines", "dos\r\nline", "old\rmac"]

_CATEGORIES = [
    "phone_credit",
    "data_pack",
    "streaming",
    "wallet_transfer",
    'gifts, "seasonal"',
]
_AMOUNTS = [
    0.0,
    -0.0,
    0.1,
    0.2,
    -37.5,
    499.99,
    1000.0,
    1000.0,
    2000.0,
    1 / 3,
    66000.0,
    1.5e7,
    math.nan,
]

# The date range covers month ends, a leap day and the start of daylight saving time.
_START_TIME = utc("2023-12-30T00:00:00")


def random_transaction(
    rng: random.Random, texts=EDGE_CASE_TEXTS, customers: int = 60
) -> dict:
    """Generate a random transaction. Any field but the ID may be null, and one customer gets about a third of rows."""
    regular_customer_id = f"Customer_{int(customers * rng.random() ** 2)}"
    row = {
        "batch_id": rng.choice(texts),
        "account_id": "Account_1",
        "subscription_id": "Sub_1",
        "customer_id": rng.choices(
            ["Busy", regular_customer_id, rng.choice(texts)], [7, 12, 1]
        )[0],
        "currency_code": "XTS",
        "country_code": 999,
        "provider_id": f"Provider_{rng.randint(1, 8)}",
        "product_id": f"Product_{rng.randint(1, 12)}",
        "product_category": rng.choice(_CATEGORIES if rng.random() < 0.8 else texts),
        "channel_id": f"Channel_{rng.choice([1, 2, 4, 5])}",
        "amount": (
            rng.choice(_AMOUNTS)
            if rng.random() < 0.5
            else round(rng.gauss(3000, 5000), 2)
        ),
        "txn_value": rng.choice([0, 500, 500, 2000, 10**12, rng.randrange(20_000)]),
        "transaction_start_time": _START_TIME
        + timedelta(hours=rng.randrange(24 * 75), microseconds=rng.choice([0, -1])),
        "pricing_strategy": rng.choice([0, 1, 2, 2, 2, 3, 4, 10, -1]),
        "fraud_result": int(rng.random() < 0.1),
    }
    row_with_nulls = {
        name: None if rng.random() < 0.05 else value for name, value in row.items()
    }
    return {"transaction_id": f"Txn_{rng.randrange(2500)}"} | row_with_nulls


def csv_text(
    rows, headers=HEADERS, line_end: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Format transactions as valid CSV text."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, headers, lineterminator=line_end, quoting=quoting, extrasaction="ignore"
    )
    writer.writeheader()
    for row in rows:
        amount = row["amount"]
        time = row["transaction_start_time"]
        record = {field.header: row[field.name] for field in TRANSACTION_FIELDS}
        record["Amount"] = (
            None if amount is None or math.isnan(amount) else f"{amount:.2f}"
        )
        record["TransactionStartTime"] = (
            time and f"{time:%Y-%m-%d %H:%M:%S}" + ["", "Z", "-04:30"][time.hour % 3]
        )
        writer.writerow(record)
    return buffer.getvalue()


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [random_transaction(rng) for _ in range(1500)]
    rows += [
        make_transaction("Txn_latest", None, 5.0, "2024-03-20T00:00:00"),
        make_transaction("Txn_timeless", "Timeless", 10.0),
        make_transaction("Txn_free", "Penniless", math.nan, "2024-01-01T00:00:00"),
        make_transaction("Txn_moved", "Leaving", 10.0, "2024-01-31T23:59:59.999999"),
        make_transaction("Txn_ancient", "Busy", 10.0, "1969-12-31T23:30:00"),
        make_transaction(""),
        make_transaction("", "Busy"),
    ]
    return rows + rng.sample(rows, 30) + [rows[0]] * 300


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = [random_transaction(rng, customers=80) for _ in range(400)]
    rows += [
        make_transaction("Txn_moved", "Arriving", 10.0, "2024-02-01T00:00:00"),
        make_transaction("Txn_latest", None, 5.0, "2024-01-20T00:00:00"),
        make_transaction("Txn_new", "Timeless", 7.0),
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "received_at": _START_TIME + timedelta(days=rng.randrange(3)),
        }
        | row
        for delivery_id, row in enumerate(rows)
    ]
    return deliveries + rng.sample(deliveries, 20) + [deliveries[0]] * 150


def _generate_uploads(rng: random.Random) -> list[dict]:
    def generate_csv(num_rows: int, customers: int = 20, **options) -> str:
        rows = [
            random_transaction(rng, ONE_LINE_TEXTS, customers) for _ in range(num_rows)
        ]
        return csv_text(
            [
                row | {"transaction_id": None} if rng.random() < 0.1 else row
                for row in rows
            ],
            **options,
        )

    valid_csv = generate_csv(12)
    texts = [
        valid_csv,
        valid_csv,
        generate_csv(1),
        generate_csv(2, customers=0),
        generate_csv(1300, customers=400),
        generate_csv(60).rstrip("\n"),
    ]
    reordered_csv = generate_csv(
        30,
        headers=["Remark", *reversed(HEADERS)],
        line_end="\r\n\r\n",
        quoting=csv.QUOTE_ALL,
    )
    texts.append("\ufeff" + reordered_csv)

    # Deliberately malformed files.
    texts += [
        None,
        "",
        "\r\n\n",
        "\ufeff",
        generate_csv(0),
        valid_csv[:-40],
        valid_csv.replace("Amount", "amount"),
    ]
    texts += [
        generate_csv(3, headers=HEADERS[2:]),
        valid_csv.replace(",999,", ",9 9,"),
        valid_csv.replace(",XTS,", ',X"TS,'),
    ]
    texts += [valid_csv.replace("2024-0", "2024-2"), valid_csv + "one,too,few\n"]
    return [
        {
            "upload_id": upload_id,
            "received_at": _START_TIME,
            "file_name": "made_up.csv",
            "csv_text": text,
        }
        for upload_id, text in enumerate(texts)
    ]


def _generate_model_rows(rng: random.Random):
    for row_id in range(600):
        row = {name: rng.choice([-0.5, 0.0, -0.0, 0.7]) for name in MODEL_FEATURES}
        row |= {
            "frequency": rng.randrange(9),
            "recency": rng.randrange(100),
            "pricing_strategy_woe": 0.25,
        }
        row |= {
            "amount": rng.choice([*_AMOUNTS, 1e300, -1e300]),
            "stability": rng.choice([None, math.nan, 1.0, 2.0]),
        }
        label = int(rng.random() < row["recency"] / 150)
        yield {
            "row_id": row_id,
            "split_name": rng.choice(["train", "train", "test"]),
            "vd": label,
        } | row


def _generate_eval_scores(rng: random.Random):
    for score_id in range(900):
        model = rng.choice(
            ["spread", "Spread", "tied", "constant", "good only", "bad only"]
        )
        label = {"good only": 0, "bad only": 1}.get(
            model, rng.choice([0, 0, 0, 1, 1, None])
        )
        tied_score = rng.choice(
            [0.0, -0.0, 0.5, math.nextafter(0.5, 1), 1.0, math.nan, None]
        )
        yield {
            "score_id": score_id,
            "model_name": model,
            "split_name": rng.choice(["train", "test"]),
            "product_category": rng.choice([None, "", "a", "A"]),
            "vd": label,
            "probability": {"tied": tied_score, "constant": 0.25}.get(
                model, rng.random()
            ),
        }


MODEL_ROWS_DDL = "row_id bigint, split_name string, {}, vd int".format(
    ", ".join(
        f"{name} {'bigint' if name in ('frequency', 'recency') else 'double'}"
        for name in MODEL_FEATURES
    )
)
_SCORES_DDL = "score_id bigint, model_name string, split_name string, product_category string, vd int, probability double"


def write_edge_case_tables(output_dir: Path, settings_dir: str) -> None:
    """Write the synthetic tables to ``output_dir`` and copy in the saved model from ``settings_dir``."""
    rng = random.Random(7)
    customer_ids = [
        "Busy",
        "Timeless",
        "Stranger",
        *EDGE_CASE_TEXTS,
        *[f"Customer_{i}" for i in range(55)],
    ]
    outcomes = [
        {"customer_id": customer_id, "defaulted": rng.choice([0, 0, 0, 1, 1, None])}
        for customer_id in customer_ids
    ]

    write_rows(
        output_dir / "txn_history.parquet", _generate_history(rng), TRANSACTION_DDL
    )
    write_rows(output_dir / "txn_feed.parquet", _generate_feed(rng), FEED_DDL)
    write_rows(output_dir / "csv_uploads.parquet", _generate_uploads(rng), UPLOAD_DDL)
    write_rows(
        output_dir / "customer_outcomes.parquet",
        outcomes,
        "customer_id string, defaulted int",
    )
    write_rows(
        output_dir / "model_rows.parquet", _generate_model_rows(rng), MODEL_ROWS_DDL
    )
    write_rows(
        output_dir / "eval_scores.parquet", _generate_eval_scores(rng), _SCORES_DDL
    )
    for name in ("bin_rules", "saved_woe", "saved_weights", "saved_knots"):
        shutil.copyfile(
            Path(settings_dir) / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
