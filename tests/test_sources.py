import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.made_up_tables import EDGE_CASE_TEXTS, HEADERS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    make_transaction,
    create_transactions_df,
    utc,
)
from txrisk.checks import MissingColumnError
from txrisk.schema import TIME_COLUMN, Field
from txrisk.sources.csv_files import read_csv, write_csv, write_transactions_csv
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.storage import materialise, scratch_folder, scratch_scope
from txrisk.sources.tables import (
    normalise_columns,
    read_transactions,
    create_small_table,
)
from txrisk.sources.uploads import ParsedUploads, validate_uploads

TEXTS = [
    *EDGE_CASE_TEXTS,
    '""',
    '\\"',
    '","',
    " ",
    "\n",
    "\r",
    "\r\n",
    "nul\0",
    "\0",
    "\x85 ",
    '"a" b',
    "\\N",
    None,
]


def test_csv_round_trips_edge_case_strings_in_every_column(spark, tmp_path):
    df = create_small_table(
        spark, [(a, b, a) for a in TEXTS for b in TEXTS], "a string, b string, c string"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "texts.csv")), df)

    reloaded_df = read_csv(
        spark,
        str(tmp_path / "texts.csv"),
        [Field(name, "string", name) for name in "abc"],
    )
    assert_same_rows(
        reloaded_df,
        [
            {name: text or None for name, text in row.items()}
            for row in collect_rows(df)
        ],
    )


def test_csv_round_trips_extreme_numbers_and_timestamps(spark, tmp_path):
    amounts = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-7, 123456789012.34]
    timestamps = [
        "0001-01-02T00:00:00",
        "1582-10-10T12:00:00",
        "1969-12-31T23:59:59.999999",
    ]
    timestamps += ["2024-11-03T04:00:00", "9999-12-30T00:00:00"]
    rows = [
        make_transaction("T", "C", amount, timestamp, txn_value=2**63 - 1)
        for amount, timestamp in zip(amounts, timestamps)
    ]
    write_transactions_csv(
        create_transactions_df(spark, rows), str(tmp_path / "out.csv")
    )
    assert (
        sorted(
            collect_rows(read_transactions(spark, str(tmp_path / "out.csv"))),
            key=lambda row: row[TIME_COLUMN],
        )
        == rows
    )


def test_external_csv_is_read_by_header_name(spark, tmp_path):
    content = b"\xef\xbb\xbfWhen,Other,N\r\n2024-01-01 10:00:00,x,1\r\n2024-01-01T12:00:00+02:00,y,\r\n"
    (tmp_path / "in.csv").write_bytes(content)
    fields = [Field("n", "int", "N"), Field("time", "timestamp", "When")]
    actual = collect_rows(read_csv(spark, str(tmp_path / "in.csv"), fields))
    assert actual == [{"n": n, "time": utc("2024-01-01T10:00:00")} for n in (1, None)]
    with pytest.raises(MissingColumnError, match="Amount"):
        read_transactions(spark, str(tmp_path / "in.csv"))


def test_read_csv_parses_numeric_formats_from_dataframe_libraries(spark, tmp_path):
    (tmp_path / "in.csv").write_text("N,X,T\n2.0,1e-05,NA\nNA,nan,nan\n")
    fields = [
        Field("n", "int", "N"),
        Field("x", "double", "X"),
        Field("t", "string", "T"),
    ]
    actual = read_csv(spark, str(tmp_path / "in.csv"), fields).collect()
    assert [tuple(row) for row in actual] == [(2, 0.00001, "NA"), (None, None, "nan")]


@pytest.mark.parametrize(
    "second, complaint",
    [
        ("B,A\n1,2\n", "header does not conform"),
        ("A,B\n1,2.5\n", "B holds .* no int: 2.5"),
    ],
)
def test_read_csv_directory_raises_on_header_or_type_mismatch(
    spark, tmp_path, second, complaint
):
    (tmp_path / "1.csv").write_text("A,B\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path), [Field("a", "int", "A"), Field("b", "int", "B")]
        ).collect()


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    df = create_small_table(
        spark,
        [(datetime(2024, 3, 10, 2, 30, 0, 7), math.nan)],
        "time timestamp_ntz, x double",
    )
    assert collect_rows(normalise_columns(df)) == [
        {"time": utc("2024-03-10T02:30:00.000007"), "x": None}
    ]


def make_csv_record(**field_values) -> str:
    return ",".join(field_values.get(header, "") for header in HEADERS)


# Synthetic CSV records, many deliberately malformed, each paired with its expected error code or (column, value).
RECORDS = [
    (make_csv_record(TransactionId='" a,""b"" "'), ("transaction_id", ' a,"b" ')),
    (make_csv_record(TransactionId='""'), ("transaction_id", None)),
    (
        make_csv_record(TransactionId='"' + 'x""' * 30_000 + '"'),
        ("transaction_id", 'x"' * 30_000),
    ),
    (
        make_csv_record(BatchId="a\\", AccountId="lone\rreturn"),
        ("account_id", "lone\rreturn"),
    ),
    (make_csv_record(Amount='"-007.50"'), ("amount", -7.5)),
    (make_csv_record(Value="-9223372036854775808"), ("txn_value", -(2**63))),
    (make_csv_record(FraudResult="0" * 40 + "1"), ("fraud_result", 1)),
    (
        make_csv_record(TransactionStartTime="2024-02-29 23:59:59"),
        (TIME_COLUMN, utc("2024-02-29T23:59:59")),
    ),
    (
        make_csv_record(TransactionStartTime="2024-03-10T02:30:00-04:30"),
        (TIME_COLUMN, utc("2024-03-10T07:00:00")),
    ),
    (
        make_csv_record(TransactionStartTime="2024-01-01T00:00:00+19:45"),
        (TIME_COLUMN, utc("2023-12-31T04:15:00")),
    ),
    *[
        (line, "bad_fields")
        for line in (" ", make_csv_record() + ",", make_csv_record()[1:])
    ],
    *[
        (make_csv_record(BatchId=text, Amount="x"), "bad_fields")
        for text in ('a"b', '"a', '"a"b', ' "a"', '"""')
    ],
    *[
        (make_csv_record(Amount=text), "bad_number")
        for text in (" 1", "+1", "1.", ".5", "1e3", "NaN", "-", "\uff11", "9" * 400)
    ],
    *[
        (make_csv_record(FraudResult=text), "bad_number")
        for text in ("1.0", "2147483648", "1\r\r", "1 ")
    ],
    (
        make_csv_record(Value="9223372036854775808", TransactionStartTime="soon"),
        "bad_number",
    ),
    *[
        (make_csv_record(TransactionStartTime=text), "bad_time")
        for text in (
            "2023-02-29T00:00:00Z",
            "2024-01-01",
            "2024-1-01T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:60",
            "2024-01-01T00:00:00.5",
            "2024-01-01T00:00:00+0300",
            "2024-01-01T00:00:00+25:00",
            "0000-01-01T00:00:00",
        )
    ],
]


def test_upload_records_are_parsed_strictly(spark):
    csv_text = "\n".join([",".join(HEADERS), *[line for line, _ in RECORDS]])
    uploads_df = create_small_table(
        spark, [(1, csv_text)], "upload_id bigint, csv_text string"
    )
    actual = collect_by_key(ParsedUploads.parse(uploads_df).records(), "record_no")
    assert len(actual) == len(RECORDS)
    for record_no, (line, expected) in enumerate(RECORDS, start=1):
        column, value = ("error", expected) if isinstance(expected, str) else expected
        assert actual[record_no][column] == value, line
        assert column == "error" or actual[record_no]["error"] is None, line


def test_headers_match_exactly_and_duplicates_use_first_occurrence(spark):
    header = ",".join(HEADERS)
    misspelt_header = header.replace("Value", " Value").replace("BatchId", "batchid")
    csv_texts = [
        f"{header},Amount\n{make_csv_record(Amount='1')},two",
        f"{misspelt_header}\nx",
    ]
    uploads_df = create_small_table(
        spark, enumerate(csv_texts), "upload_id bigint, csv_text string"
    )
    assert [
        row.amount for row in ParsedUploads.parse(uploads_df).records().collect()
    ] == [1.0]
    validation_results = validate_uploads(uploads_df).orderBy("upload_id").collect()
    assert [tuple(row) for row in validation_results] == [
        (0, "ok", None, 1, 0),
        (1, "missing_columns", "BatchId,Value", 1, 0),
    ]


def test_keyed_table_upserts_are_idempotent_across_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], live="n > 0", full_every=3),
        {},
    )
    batches = [
        {"a": 1, None: 1},
        {"b": 2, None: 2},
        {"a": 0, "b": 3},
        {"c": 4, None: 0},
        {"a": 5},
    ]
    for batch_no, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_small_table(spark, batch.items(), "key string, n int"), batch_no
            )
        expected = {key: n for key, n in (expected | batch).items() if n}
        assert {
            key: row["n"] for key, row in collect_by_key(table.read(), "key").items()
        } == expected
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2, None: 2}


def test_keyed_table_ignores_failed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert not table.exists()
    table.upsert(spark.range(3), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3, 9).selectExpr(
                "if(id < 8, id, raise_error('stopped')) AS id"
            ),
            1,
        )
    assert table.read().count() == 3


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    outer_dir = Path(scratch_folder(spark))
    with scratch_scope():
        inner_dir = Path(scratch_folder(spark))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
