"""DuckDB reference SQL for the binning and feature selection queries. Bin fitting cannot be expressed in plain SQL."""

from txrisk.queries.shared_sql import (
    BASE_RULES,
    DELIVERIES,
    WEIGHT_OF_EVIDENCE,
    HISTORY,
    OUTCOME_ROWS,
    STRATEGY_NAME,
    bin_no,
    bins,
    labels,
    saved_woe,
    value_bins_cte,
)
from txrisk.schema import CATEGORICALS, MEASURES, MODEL_FEATURES, TRANSACTION_FEATURES

_REVISED_RULES = """rules AS (
    SELECT * FROM bin_rules WHERE rule_set IN ('base', 'revised')
    QUALIFY rule_set = max(rule_set) OVER (PARTITION BY feature)
)"""
_WOE_COLUMNS = """
SELECT feature, bin_no, count_0, count_1, woe, bin_iv, sum(bin_iv) OVER (PARTITION BY feature) AS total_iv
FROM evidence"""
_TRAIN_ROWS = "(SELECT * FROM model_rows WHERE split_name = 'train')"

MERGE_BIN_RULES = f"""
WITH {_REVISED_RULES}
SELECT feature, rule_set, kind, cuts, level_groups,
       if(kind = 'numeric', len(cuts) + 1, len(level_groups))::INT AS bin_count
FROM rules
"""

CATEGORY_RULE_COVERAGE = f"""
WITH {BASE_RULES},
listed AS (
    SELECT feature, unnest(string_split(level_groups[position], '%,%')) AS level_name, position - 1 AS bin_no
    FROM (SELECT *, generate_subscripts(level_groups, 1) AS position FROM rules WHERE feature IN {CATEGORICALS})
),
used AS (
    SELECT feature, level_name, count(*) AS row_count
    FROM (SELECT * REPLACE ({STRATEGY_NAME} AS pricing_strategy) FROM txn_history)
         UNPIVOT (level_name FOR feature IN ({", ".join(CATEGORICALS)}))
    GROUP BY ALL
)
SELECT feature, level_name, coalesce(bin_no, -2)::INT AS bin_no, coalesce(row_count, 0) AS row_count
FROM listed FULL JOIN used USING (feature, level_name)
"""

BIN_ASSIGNMENT = f"""
WITH {HISTORY}, {BASE_RULES}
SELECT transaction_id, {", ".join(f"{bin_no(feature)} AS {feature}_bin" for feature in TRANSACTION_FEATURES)}
FROM history
"""

WOE_TABLE = f"""
WITH {OUTCOME_ROWS}, {BASE_RULES}, {bins("outcome_rows", TRANSACTION_FEATURES, "defaulted")}, {WEIGHT_OF_EVIDENCE}
{_WOE_COLUMNS}
"""

BIN_REPORT = f"""
WITH {OUTCOME_ROWS}, {_REVISED_RULES}, {bins("outcome_rows", [*TRANSACTION_FEATURES, "txn_value"], "defaulted")},
rated AS (
    SELECT feature, bin_no, count_0 + count_1 AS row_count,
           row_count / sum(row_count) OVER (PARTITION BY feature) AS row_share, count_1 / row_count AS default_rate
    FROM bins
),
trends AS (
    SELECT feature, list(default_rate ORDER BY bin_no) FILTER (bin_no >= 0) AS rates FROM rated GROUP BY feature
)
SELECT rated.*, CASE WHEN coalesce(list_unique(rates), 0) < 2 THEN 'flat'
                     WHEN rates = list_sort(rates) THEN 'increasing'
                     WHEN rates = list_reverse_sort(rates) THEN 'decreasing' ELSE 'mixed' END AS trend
FROM rated JOIN trends USING (feature)
"""

WOE_TRANSFORM = f"""
WITH {HISTORY}, {BASE_RULES}
SELECT transaction_id, amount, {saved_woe("amount")} AS amount_woe, {saved_woe("provider_id")} AS provider_id_woe,
       {saved_woe("product_id")} AS product_id_woe, {saved_woe("pricing_strategy")} AS pricing_strategy_woe
FROM history
"""

INFORMATION_VALUE = f"""
WITH {value_bins_cte(_TRAIN_ROWS, MODEL_FEATURES, "vd")}, {WEIGHT_OF_EVIDENCE}
SELECT feature, count(*) AS bin_count, sum(bin_iv) AS info_value FROM evidence GROUP BY feature
"""

PROXY_LABEL_WOE_TABLE = f"""
WITH {HISTORY}, {BASE_RULES}, {labels("history")},
labelled AS (SELECT * FROM history JOIN labels USING (customer_id)),
{bins("labelled", [*TRANSACTION_FEATURES, *MEASURES, "risk_score"], "risk_label")}, {WEIGHT_OF_EVIDENCE}
{_WOE_COLUMNS}
"""

IV_STRENGTH = f"""
SELECT feature, sum(bin_iv) AS info_value,
       (row_number() OVER (ORDER BY round(info_value, 9) DESC, feature))::INT AS iv_rank,
       CASE WHEN info_value < 0.02 THEN 'not useful' WHEN info_value < 0.1 THEN 'weak'
            WHEN info_value < 0.3 THEN 'medium' WHEN info_value < 0.5 THEN 'strong'
            ELSE 'very strong' END AS strength
FROM ({PROXY_LABEL_WOE_TABLE}) GROUP BY feature
"""

POPULATION_STABILITY = f"""
WITH {HISTORY}, {DELIVERIES}, {BASE_RULES},
everything AS (SELECT *, 0 AS delivered FROM history UNION ALL BY NAME SELECT *, 1 AS delivered FROM deliveries),
{bins("everything", TRANSACTION_FEATURES, "delivered")}, {WEIGHT_OF_EVIDENCE}
SELECT feature, count(*) AS bin_count, sum(bin_iv) AS stability_index FROM evidence GROUP BY feature
"""

SELECT_BY_IV = f"""
WITH kept AS (
    SELECT feature, list_position({list(MODEL_FEATURES)}, feature) AS position
    FROM ({INFORMATION_VALUE}) WHERE info_value >= 0.02
)
SELECT row_id, split_name,
       (SELECT coalesce(string_agg(feature, ',' ORDER BY position), '') FROM kept) AS features,
       list_select([if(isnan(value), NULL, value) FOR value IN [{", ".join(MODEL_FEATURES)}]],
                   (SELECT coalesce(list(position ORDER BY position), []) FROM kept)) AS feature_values,
       vd
FROM model_rows
"""

VARIABLE_FILTER = f"""
WITH {OUTCOME_ROWS},
{value_bins_cte("outcome_rows", ["currency_code", "country_code", "txn_value", *TRANSACTION_FEATURES], "defaulted")},
{WEIGHT_OF_EVIDENCE}
SELECT feature, sum(bin_iv) AS info_value,
       sum(if(missing, count_0 + count_1, 0)) / sum(count_0 + count_1) AS missing_rate,
       max(if(missing, 0, count_0 + count_1)) / sum(count_0 + count_1) AS top_share,
       info_value >= 0.02 AND missing_rate <= 0.95 AND top_share <= 0.95 AS kept
FROM evidence GROUP BY feature
"""
