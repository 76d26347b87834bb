"""DuckDB SQL defining the expected results of the upload ingestion and saved-model scoring queries."""

from txrisk.queries.shared_sql import (
    BASE_RULES,
    DELIVERIES,
    HISTORY,
    KNOT_SCORE,
    labels,
    customer_measures_cte,
    probability,
    saved_woe,
)
from txrisk.schema import MODEL_FEATURES, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(\.\d+)?",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?",
}


def _safe_cast_sql(text_expr: str, sql_type: str) -> str:
    cast_expr = f"try_cast({text_expr} AS {sql_type})"
    if sql_type == "timestamp":
        cast_expr = f"try_cast({text_expr} || if(len({text_expr}) = 19, 'Z', '') AS TIMESTAMPTZ)"
    return f"if(regexp_full_match({text_expr}, '{_TYPE_PATTERNS[sql_type]}'), {cast_expr}, NULL)"


def _parse_failure_sql(*sql_types: str) -> str:
    column_names = [
        field.name for field in TRANSACTION_FIELDS if field.type in sql_types
    ]
    return " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in column_names
    )


_TYPED_FIELDS = ",\n           ".join(
    f"""nullif(fields[list_position(header, '{header}')], '') AS {name}_text,
           {_safe_cast_sql(f"{name}_text", sql_type)} AS {name}"""
    for name, sql_type, header in TRANSACTION_FIELDS
)

_UPLOADS = rf"""files AS (
    SELECT upload_id,
           [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM csv_uploads
),
lines AS (
    SELECT upload_id, record_no,
           if(regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN})+'),
              [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)], NULL) AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS record_no FROM files)
),
headers AS (
    SELECT upload_id, fields AS header,
           [name FOR name IN {sorted(field.header for field in TRANSACTION_FIELDS)}
            IF NOT list_contains(coalesce(fields, []), name)] AS absent
    FROM lines WHERE record_no = 0
),
typed AS (
    SELECT upload_id, record_no, {_TYPED_FIELDS},
           CASE WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
                WHEN {_parse_failure_sql("int", "bigint", "double")} THEN 'bad_number'
                WHEN {_parse_failure_sql("timestamp")} THEN 'bad_time' END AS error
    FROM lines JOIN headers USING (upload_id) WHERE record_no > 0 AND len(absent) = 0
),
records AS (
    SELECT upload_id, record_no,
           {", ".join(f"if(error IS NULL, {name}, NULL) AS {name}" for name in TRANSACTION_COLUMNS)}, error
    FROM typed
),
verdicts AS (
    SELECT upload_id,
           CASE WHEN lines IS NULL THEN 'no_file' WHEN len(lines) < 2 THEN 'empty'
                WHEN len(absent) > 0 THEN 'missing_columns' WHEN faults > 0 THEN 'bad_records'
                ELSE 'ok' END AS status,
           if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_names,
           greatest(len(lines) - 1, 0) AS record_count, coalesce(faults, 0) AS bad_count
    FROM files LEFT JOIN headers USING (upload_id)
    LEFT JOIN (SELECT upload_id, count(error) AS faults FROM records GROUP BY upload_id) USING (upload_id)
)"""

_TERMS = {
    term: saved_woe(term[:-4]) if term.endswith("_woe") else term
    for term in MODEL_FEATURES
}


def _build_scoring_sql(
    source: str, join_keys: str, columns: str, earlier_error: str = "NULL"
) -> str:
    """Build the trailing CTEs and final SELECT that score ``source`` using the customer ``measures`` CTE."""
    return f"""{BASE_RULES},
customers AS (SELECT *, {KNOT_SCORE} AS risk_score FROM measures),
scored AS (
    SELECT {columns}, {probability(_TERMS)} AS probability,
           coalesce({earlier_error}, CASE WHEN frequency IS NULL THEN 'unknown_customer'
                                          WHEN amount IS NULL OR recency IS NULL THEN 'missing_feature' END) AS fault
    FROM {source} LEFT JOIN customers USING ({join_keys})
)
SELECT {columns}, probability, (probability > 0.5)::INT AS prediction, fault AS error FROM scored"""


CSV_INGEST = f"WITH {_UPLOADS} SELECT * FROM records"

UPLOAD_VALIDATION = f"WITH {_UPLOADS} SELECT * FROM verdicts"

SCORED_DELIVERIES = f"""
WITH {HISTORY}, {DELIVERIES}, {customer_measures_cte("history")},
{_build_scoring_sql("deliveries", "customer_id", "delivery_id, transaction_id, customer_id")}
"""

UPLOADS_SCORED_WITHOUT_HISTORY = f"""
WITH {_UPLOADS},
accepted AS (SELECT records.* FROM records JOIN verdicts USING (upload_id) WHERE status = 'ok'),
{customer_measures_cte("accepted", by=["upload_id"])},
{_build_scoring_sql("accepted", "upload_id, customer_id", "upload_id, record_no, transaction_id")}
"""

UPLOADS_SCORED_WITH_HISTORY = f"""
WITH {_UPLOADS}, {HISTORY}, {customer_measures_cte("history")},
{_build_scoring_sql("records", "customer_id", "upload_id, record_no, transaction_id", earlier_error="error")}
"""

CSV_FILES_SCORED = f"""
WITH {_UPLOADS}, {HISTORY}, {customer_measures_cte("history")},
{_build_scoring_sql("records", "customer_id", "upload_id, record_no, transaction_id, customer_id", earlier_error="error")}
UNION ALL BY NAME
SELECT upload_id, 0 AS record_no, status AS error FROM verdicts WHERE status NOT IN ('ok', 'bad_records')
"""

BACKFILLED_SCORES = f"""
WITH {HISTORY}, {BASE_RULES},
described AS MATERIALIZED (
    SELECT *, (moment - max(moment) OVER past) // 86400000000 AS recency,
           if(moment IS NULL, NULL, nullif(count(moment) OVER past, 0)) AS frequency,
           if(frequency > 0, round(coalesce(sum(amount::DECIMAL(38, 9)) OVER past, 0)::DOUBLE, 6), NULL) AS monetary,
           if(frequency > 0, round(coalesce(stddev_samp(amount) OVER past, 0), 6), NULL) AS stability
    FROM (SELECT *, if(customer_id IS NULL, NULL, epoch_us(transaction_start_time)) AS moment FROM history)
    WINDOW past AS (PARTITION BY customer_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ranked AS (SELECT *, {KNOT_SCORE} AS risk_score FROM described),
scored AS (SELECT *, {probability(_TERMS)} AS probability FROM ranked)
SELECT transaction_id, customer_id, transaction_start_time, recency, frequency, monetary, stability, risk_score,
       probability, (probability > 0.5)::INT AS prediction,
       CASE WHEN frequency IS NULL THEN 'no_history' WHEN amount IS NULL THEN 'missing_feature' END AS error
FROM scored
"""

_MEAN_PROBABILITIES = f"""means AS (
    SELECT customer_id, round(avg(probability), 9) AS mean
    FROM (WITH {_build_scoring_sql("history", "customer_id", "customer_id")}) WHERE error IS NULL GROUP BY customer_id
)"""

SCORECARD_BACKTEST = f"""
WITH {HISTORY}, {customer_measures_cte("history")}, {labels("history")}, {_MEAN_PROBABILITIES},
tested AS MATERIALIZED (
    SELECT defaulted, unnest(['scorecard', 'risk_score']) AS score_name, unnest([mean, risk_score]) AS score,
           unnest([(mean > 0.5)::INT, risk_label]) AS predicted
    FROM means JOIN labels USING (customer_id) JOIN customer_outcomes USING (customer_id) WHERE defaulted IS NOT NULL
),
shares AS (
    SELECT *, sum(defaulted) OVER above / nullif(sum(defaulted) OVER every, 0) AS tpr,
           sum(1 - defaulted) OVER above / nullif(sum(1 - defaulted) OVER every, 0) AS fpr,
           sum(defaulted) OVER (PARTITION BY score_name, score) / nullif(sum(defaulted) OVER every, 0) AS tied
    FROM tested WINDOW every AS (PARTITION BY score_name), above AS (PARTITION BY score_name ORDER BY score DESC)
)
SELECT score_name, count(score) AS customer_count,
       count(*) FILTER (defaulted = 1 AND predicted = 1) AS tp, count(*) FILTER (defaulted = 0 AND predicted = 1) AS fp,
       count(*) FILTER (defaulted = 0 AND predicted = 0) AS tn, count(*) FILTER (defaulted = 1 AND predicted = 0) AS fn,
       avg((defaulted = predicted)::INT) AS accuracy, avg(tpr - tied / 2) FILTER (defaulted = 0) AS auc,
       max(abs(tpr - fpr)) AS ks
FROM (VALUES ('scorecard'), ('risk_score')) names(score_name) LEFT JOIN shares USING (score_name) GROUP BY score_name
"""

SCORECARD_CALIBRATION = f"""
WITH {HISTORY}, {customer_measures_cte("history")}, {_MEAN_PROBABILITIES}
SELECT least(floor(mean * 10), 9)::INT AS band_no, count(*) AS customer_count, sum(defaulted)::BIGINT AS default_count,
       avg(mean) AS predicted_rate, avg(defaulted) AS default_rate,
       (sum(defaulted) - sum(mean)) / nullif(sqrt(sum(mean * (1 - mean))), 0) AS z_score
FROM means JOIN customer_outcomes USING (customer_id) WHERE defaulted IS NOT NULL GROUP BY band_no
"""
