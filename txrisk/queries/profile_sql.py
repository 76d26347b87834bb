"""DuckDB reference SQL for the profiling queries."""

from txrisk.queries.shared_sql import EXACT_SUM, HISTORY, UTC_TIME
from txrisk.schema import PROFILED_CATEGORICALS, TRANSACTION_COLUMNS

_CELLS_CTES = f"""{HISTORY},
cells AS (
    SELECT transaction_id, customer_id, 'amount' AS column_name, amount AS value FROM history
    UNION ALL SELECT transaction_id, customer_id, 'txn_value', txn_value FROM history
    UNION ALL SELECT NULL, NULL, unnest(['amount', 'txn_value']), NULL
),
boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY column_name
)"""

TABLE_OVERVIEW = """
SELECT column_name, (row_number() OVER ())::INT AS column_no,
       CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM txn_history) AS row_count, (count(*) OVER ())::INT AS column_count
FROM (DESCRIBE txn_history)
"""

MISSING_VALUES = f"""
WITH {HISTORY}
SELECT column_name, missing_count, (sum(missing_count) OVER ())::BIGINT AS total_missing
FROM (SELECT count(*) - count(COLUMNS(*)) FROM history) UNPIVOT (missing_count FOR column_name IN (*))
"""

PREVIEW_ROWS = f"""
WITH {HISTORY}
SELECT (row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in TRANSACTION_COLUMNS)}))::INT
           AS row_no, *
FROM history QUALIFY row_no <= 5
"""

SUMMARY_STATS = f"""
WITH {_CELLS_CTES},
counted AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS occurrences FROM cells
)
SELECT column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value,
       first(value ORDER BY occurrences DESC, value) AS mode_value,
       stddev_samp(value) AS std_value, var_samp(value) AS variance_value, max_value - min_value AS value_range,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
       CASE WHEN value_count > 2 THEN if(value_range = 0, 0, skewness(value)) END AS skewness,
       CASE WHEN value_count > 3 THEN if(value_range = 0, 0, kurtosis(value)) END AS kurtosis
FROM counted GROUP BY column_name
"""

NUMERIC_HISTOGRAMS = f"""
WITH {_CELLS_CTES},
spans AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM cells WHERE value IS NOT NULL GROUP BY column_name
)
SELECT column_name, bin_no::INT AS bin_no, low + bin_no * (high - low) / 10 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 10 AS upper_edge, (lower_edge + upper_edge) / 2 AS centre,
       (SELECT count(value) FROM cells WHERE cells.column_name = every_bin.column_name
            AND least(floor(10 * (value - low) / (high - low)), 9) = bin_no) AS row_count
FROM (SELECT *, unnest(range(10)) AS bin_no FROM spans) every_bin
"""

BOX_STATS = f"""
WITH {_CELLS_CTES}
SELECT boxes.*,
       min(value) FILTER (value >= lower_fence) AS lower_whisker,
       max(value) FILTER (value <= upper_fence) AS upper_whisker,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS outlier_count
FROM boxes JOIN cells USING (column_name) GROUP BY ALL
"""

OUTLIER_ROWS = f"""
WITH {_CELLS_CTES}
SELECT transaction_id, customer_id, column_name, value AS outlier_value,
       if(value < lower_fence, 'low', 'high') AS side
FROM cells JOIN boxes USING (column_name) WHERE value < lower_fence OR value > upper_fence
"""

CATEGORY_COUNTS = f"""
SELECT column_name, level_name, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_name))::INT AS frequency_rank
FROM (SELECT COLUMNS({list(PROFILED_CATEGORICALS)})::VARCHAR FROM txn_history)
     UNPIVOT (level_name FOR column_name IN (*))
GROUP BY column_name, level_name
"""

CALENDAR_ACTIVITY = f"""
WITH {HISTORY}
SELECT time_unit, date_part(time_unit, {UTC_TIME})::INT AS unit_value, count(*) AS row_count,
       round({EXACT_SUM}, 2) AS total_amount, count(*) FILTER (fraud_result = 1) AS fraud_count
FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS time_unit FROM history)
WHERE transaction_start_time IS NOT NULL GROUP BY ALL
"""

PROFILE_REPORT = f"""
SELECT 'overview' AS section, column_name, 'rows' AS item, row_count::DOUBLE AS figure FROM ({TABLE_OVERVIEW})
UNION ALL SELECT 'overview', column_name, 'missing', missing_count FROM ({MISSING_VALUES})
UNION ALL
SELECT 'summary', column_name,
       unnest(['min', 'max', 'range', 'mean', 'median', 'mode', 'std', 'variance', 'iqr', 'skewness', 'kurtosis']),
       unnest([min_value, max_value, value_range, mean_value, median_value, mode_value, std_value,
               variance_value, iqr, skewness, kurtosis])
FROM ({SUMMARY_STATS})
UNION ALL SELECT 'histogram', column_name, bin_no::VARCHAR, row_count FROM ({NUMERIC_HISTOGRAMS})
UNION ALL SELECT 'outliers', column_name, 'rows', outlier_count FROM ({BOX_STATS})
UNION ALL SELECT 'levels', column_name, level_name, row_count FROM ({CATEGORY_COUNTS})
"""
