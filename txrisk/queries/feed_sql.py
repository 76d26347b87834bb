"""DuckDB reference SQL for the feed queries. For streaming queries, it gives the final result."""

from txrisk.queries.shared_sql import (
    BASE_RULES,
    DELIVERIES,
    EXACT_SUM,
    HISTORY,
    MERGED_HISTORY,
    UTC_TIME,
    bins,
    labels,
    customer_measures_cte,
)
from txrisk.schema import TRANSACTION_FEATURES, TRANSACTION_FIELDS

_STRING_COLUMNS = [field.name for field in TRANSACTION_FIELDS if field.type == "string"]

HISTORY_CSV_EXPORT = f"""
WITH {HISTORY} SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)}) FROM history
"""

HISTORY_UPSERT = f"WITH {MERGED_HISTORY} SELECT * FROM merged"

REFRESHED_MEASURES = f"WITH {MERGED_HISTORY}, {customer_measures_cte('merged')} SELECT * EXCLUDE (last_time) FROM measures"

RISK_LABEL_CHANGES = f"""
WITH {MERGED_HISTORY}, {labels("history", "earlier")}, {labels("merged", "later")}
SELECT customer_id,
       CASE WHEN earlier.risk_label IS NULL THEN 'new' WHEN later.risk_label IS NULL THEN 'gone'
            WHEN later.risk_label = 1 THEN 'worse' ELSE 'better' END AS change_kind,
       earlier.risk_score AS old_score, later.risk_score AS new_score,
       earlier.risk_label AS old_label, later.risk_label AS new_label
FROM earlier FULL JOIN later USING (customer_id) WHERE earlier.risk_label IS DISTINCT FROM later.risk_label
"""

DELIVERED_MEASURES = (
    f"WITH {DELIVERIES}, {customer_measures_cte('deliveries')} SELECT * FROM measures"
)

DAILY_PROFILE = f"""
WITH {DELIVERIES}
SELECT {UTC_TIME}::DATE AS transaction_date, count(*) AS row_count, count(*) - count(amount) AS missing_amounts,
       count(*) - count(customer_id) AS missing_customers, count(*) FILTER (fraud_result = 1) AS fraud_count,
       round({EXACT_SUM}, 2) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM deliveries WHERE transaction_start_time IS NOT NULL GROUP BY transaction_date
"""

DELIVERED_BIN_COUNTS = f"""
WITH {DELIVERIES}, {BASE_RULES}, {bins("deliveries", TRANSACTION_FEATURES)}
SELECT feature, bin_no, count_0 AS row_count, count_0 / (SELECT count(*) FROM deliveries) AS row_share FROM bins
"""

MERGED_HISTORY_WITH_MEASURES = f"""
WITH {MERGED_HISTORY}, {customer_measures_cte("merged")}
SELECT merged.*, recency, frequency, monetary, stability FROM merged LEFT JOIN measures USING (customer_id)
"""
