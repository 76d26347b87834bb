"""DuckDB reference SQL for the customer queries."""

from txrisk.queries.shared_sql import (
    HISTORY,
    KNOT_SCORE,
    STRATEGY_NAME,
    UTC_TIME,
    labels,
    customer_measures_cte,
)
from txrisk.schema import CATEGORICALS

_MEASURES_CTES = f"{HISTORY}, {customer_measures_cte('history')}"
_LABELS_CTES = f"{HISTORY}, {labels('history')}"
_LABELLED_COLUMNS = "recency, frequency, monetary, stability, risk_score, risk_label"


def _grid_cell_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"if({high} = {low}, 0, least(floor(10 * ({column} - {low}) / ({high} - {low})), 9))::INT AS {column}_cell"


CUSTOMER_RFMS = f"WITH {_MEASURES_CTES} SELECT * FROM measures"

RFMS_RANKS = f"""
WITH {_LABELS_CTES}
SELECT customer_id, recency_rank, frequency_rank, monetary_rank, stability_rank, risk_score FROM labels
"""

RFMS_GRID = f"""
WITH {_MEASURES_CTES}
SELECT recency_cell, frequency_cell, monetary_cell, count(*) AS customer_count, avg(stability) AS mean_stability
FROM (SELECT {_grid_cell_sql("recency")}, {_grid_cell_sql("frequency")}, {_grid_cell_sql("monetary")}, stability
      FROM measures WHERE recency IS NOT NULL)
GROUP BY ALL
"""

CUSTOMER_RISK_LABELS = (
    f"WITH {_LABELS_CTES} SELECT customer_id, {_LABELLED_COLUMNS} FROM labels"
)

RISK_LABELS_QUARTILE = f"""
WITH {HISTORY}, {labels("history", share=0.25)}
SELECT customer_id, risk_score, score_cut, risk_label FROM labels
"""

LABELLED_TRANSACTIONS = f"""
WITH {_LABELS_CTES}
SELECT transaction_id, customer_id, provider_id, product_id, product_category, channel_id, amount,
       {STRATEGY_NAME} AS pricing_strategy, fraud_result, {_LABELLED_COLUMNS}
FROM history JOIN labels USING (customer_id)
"""

TARGET_BALANCE = f"""
WITH {_LABELS_CTES}
SELECT risk_label, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_percent,
       (sum(count(*)) OVER (ORDER BY count(*) DESC, risk_label))::BIGINT AS cumulative_count,
       100 * cumulative_count / sum(count(*)) OVER () AS cumulative_percent
FROM history JOIN labels USING (customer_id) GROUP BY risk_label
"""

RISK_BY_LEVEL = f"""
WITH {_LABELS_CTES}
SELECT feature, level_name, count(*) AS row_count, sum(risk_label)::BIGINT AS high_risk_count,
       avg(risk_label) AS high_risk_rate
FROM (SELECT risk_label, COLUMNS({list(CATEGORICALS)})::VARCHAR FROM history JOIN labels USING (customer_id))
     UNPIVOT (level_name FOR feature IN ({", ".join(CATEGORICALS)}))
GROUP BY ALL
"""

PROXY_LABEL_VS_OUTCOME = f"""
WITH {_LABELS_CTES}
SELECT risk_label, defaulted, count(customer_id) AS customer_count,
       customer_count / nullif(sum(customer_count) OVER (PARTITION BY risk_label), 0) AS label_share
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (risk_label, defaulted)
LEFT JOIN (SELECT * FROM labels JOIN customer_outcomes USING (customer_id)) USING (risk_label, defaulted)
GROUP BY risk_label, defaulted
"""

MONTHLY_RISK_SNAPSHOTS = f"""
WITH {HISTORY},
months AS (SELECT DISTINCT date_trunc('month', {UTC_TIME})::DATE AS month_start FROM history),
snapshots AS (SELECT * FROM months JOIN history ON {UTC_TIME} < month_start + INTERVAL 1 MONTH),
{labels("snapshots", by=["month_start"])}
SELECT month_start, customer_id, {_LABELLED_COLUMNS} FROM labels
"""

SAVED_KNOT_SCORES = f"WITH {_MEASURES_CTES} SELECT * EXCLUDE (last_time), {KNOT_SCORE} AS risk_score FROM measures"
