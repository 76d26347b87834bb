from tests.support import (
    FEED_DDL,
    TRANSACTION_DDL,
    collect_by_key,
    physical_plan,
    make_transaction,
    utc,
    write_rows,
)
from txrisk.session import session_settings
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.tables import create_small_table
from txrisk.streaming.history_upsert import track_history


def test_insert_heavy_feed_does_not_sort_or_shuffle_history_by_id(spark, tmp_path):
    # Synthetic feed of 2,000 inserts and three updates, which exceeds the configured broadcast threshold.
    rows = [
        make_transaction(f"T{n}", f"C{n % 2000}", 1.0, "2024-01-01")
        for n in range(4000)
    ]
    overrides = {"received_at": utc("2024-02-01"), "amount": 2.0}
    deliveries = [
        row | overrides | {"delivery_id": n} for n, row in enumerate(rows[1997:])
    ]
    history_path = write_rows(
        tmp_path / "history.parquet", rows[:2000], TRANSACTION_DDL
    )
    feed_path = write_rows(tmp_path / "feed.parquet", deliveries, FEED_DDL)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        merged_df = track_history(spark, history_path, feed_path, str(tmp_path / "out"))
        plan = physical_plan(merged_df)
        actual = collect_by_key(merged_df, "transaction_id")
    assert (
        "SortMergeJoin" not in plan
        and "hashpartitioning(coalesce(transaction_id" not in plan
    )
    assert [actual[f"T{n}"]["amount"] for n in range(4000)] == [1.0] * 1997 + [
        2.0
    ] * 2003
    assert (actual["T0"]["monetary"], actual["T1999"]["monetary"]) == (3.0, 4.0)


def test_keys_first_read_applies_upserts_to_null_and_duplicate_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        create_small_table(
            spark,
            [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)],
            "key string, value int",
        ),
        0,
    )
    table.upsert(
        create_small_table(
            spark, [("a", 5), (None, 6), ("c", 7)], "key string, value int"
        ),
        1,
    )
    assert sorted(row.value for row in table.read(keys_first=True).collect()) == [
        3,
        3,
        5,
        6,
        7,
    ]
