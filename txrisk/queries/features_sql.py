"""DuckDB reference SQL for the feature engineering queries."""

from txrisk.queries.shared_sql import CALENDAR_FEATURES, DELIVERIES, EXACT_SUM, HISTORY
from txrisk.schema import CATEGORICALS


def _rescale_sql(column: str, offset: str, scale: str) -> str:
    return f"if(min({column}) OVER () = max({column}) OVER (), {column} * 0, ({column} - {offset}) / ({scale}))"


def _min_max_sql(column: str) -> str:
    return _rescale_sql(
        column,
        f"min({column}) OVER ()",
        f"max({column}) OVER () - min({column}) OVER ()",
    )


def _z_score_sql(column: str) -> str:
    return _rescale_sql(
        column, f"avg({column}) OVER ()", f"stddev_pop({column}) OVER ()"
    )


_LEVELS_CTE = "levels AS ({})".format(
    "\n    UNION ALL ".join(
        f"""SELECT {position} AS feature_no, '{feature}' AS feature, {feature}::VARCHAR AS level_name,
           (row_number() OVER (ORDER BY {feature}) - 1)::INT AS level_no,
           if(level_no > 0, feature || '_' || level_name, NULL) AS indicator_name
    FROM (SELECT DISTINCT {feature} FROM txn_history WHERE {feature} IS NOT NULL)"""
        for position, feature in enumerate(CATEGORICALS, start=1)
    )
)
_ROW_LEVEL = (
    f"[{', '.join(f'{feature}::VARCHAR' for feature in CATEGORICALS)}][feature_no]"
)

CUSTOMER_AGGREGATES = f"""
WITH {HISTORY}
SELECT customer_id, round({EXACT_SUM}, 6) AS total_transaction_amount,
       total_transaction_amount / nullif(count(amount), 0) AS average_transaction_amount,
       count(*) AS transaction_count, round(coalesce(stddev_samp(amount), 0), 6) AS std_transaction_amount
FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MIN_MAX_SCALE = f"""
WITH {HISTORY}
SELECT transaction_id, amount, txn_value,
       {_min_max_sql("amount")} AS amount_scaled, {_min_max_sql("txn_value")} AS txn_value_scaled
FROM history
"""

STANDARDIZE_MEASURES = f"""
WITH {HISTORY}
SELECT transaction_id, amount, txn_value, {_z_score_sql("amount")} AS amount_z, {_z_score_sql("txn_value")} AS txn_value_z
FROM history
"""

ONE_HOT_LEVELS = f"WITH {_LEVELS_CTE} SELECT * EXCLUDE (feature_no) FROM levels"

ONE_HOT_NEW_ROWS = f"""
WITH {_LEVELS_CTE}, {DELIVERIES}
SELECT delivery_id, transaction_id,
       (SELECT coalesce(list(if(level_name = {_ROW_LEVEL}, 1, 0) ORDER BY feature_no, level_no), [])
        FROM levels WHERE level_no > 0) AS indicators,
       ({" + ".join(f"({feature} IS NOT NULL)::INT" for feature in CATEGORICALS)}
        - (SELECT count(*) FROM levels WHERE level_name = {_ROW_LEVEL}))::INT AS unseen_count
FROM deliveries
"""

TRANSACTION_FEATURE_TABLE = f"""
WITH {HISTORY}
SELECT * FROM (
    SELECT transaction_id, customer_id, {CALENDAR_FEATURES}, {_min_max_sql("amount")} AS amount_scaled FROM history
) JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id)
"""

PREPARED_PLAIN_EXPORT = f"""
WITH {HISTORY}
SELECT nullif(customer_id, '') AS customer_id, nullif(provider_id, '') AS provider_id,
       nullif(product_id, '') AS product_id, nullif(product_category, '') AS product_category,
       nullif(channel_id, '') AS channel_id, amount, transaction_start_time, pricing_strategy, fraud_result,
       {CALENDAR_FEATURES}
FROM history
"""

PREPARED_ENCODED_EXPORT = f"""
WITH {HISTORY}, {_LEVELS_CTE}
SELECT nullif(customer_id, '') AS customer_id, amount, transaction_start_time, fraud_result, {CALENDAR_FEATURES},
       (SELECT coalesce(string_agg(indicator_name, '|' ORDER BY feature_no), '')
        FROM levels WHERE level_name = {_ROW_LEVEL}) AS ones
FROM history
"""
