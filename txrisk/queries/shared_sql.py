"""DuckDB common table expressions (CTEs) and SQL fragments shared by multiple queries."""

from collections.abc import Sequence

from txrisk.schema import MEASURES


def nan_as_null(column: str) -> str:
    """Build an expression that replaces NaN with null.

    Checks the value as a string because DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"if(typeof({column}) = 'DOUBLE' AND {column}::VARCHAR LIKE '%nan', NULL, {column})"


def clean_transactions_sql(table: str) -> str:
    """Build a subquery that replaces NaN amounts in a transaction table with null."""
    return f"(SELECT * REPLACE ({nan_as_null('amount')} AS amount) FROM {table})"


HISTORY = f"history AS {clean_transactions_sql('txn_history')}"
DELIVERIES = (
    f"deliveries AS (SELECT DISTINCT * FROM {clean_transactions_sql('txn_feed')})"
)

MERGED_HISTORY = f"""{HISTORY}, {DELIVERIES},
merged AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM history ANTI JOIN deliveries USING (transaction_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

OUTCOME_ROWS = f"""{HISTORY},
outcome_rows AS (SELECT * FROM history JOIN customer_outcomes USING (customer_id) WHERE defaulted IS NOT NULL)"""

UTC_TIME = "make_timestamp(epoch_us(transaction_start_time))"
CALENDAR_FEATURES = ", ".join(
    f"{unit}({UTC_TIME})::INT AS transaction_{unit}"
    for unit in ("hour", "day", "month", "year")
)
EXACT_SUM = "coalesce(sum(amount::DECIMAL(38, 9)), 0)::DOUBLE"
STRATEGY_NAME = "if(pricing_strategy IN (0, 1, 2, 4), 'strat', '') || pricing_strategy"


def customer_measures_cte(
    source: str, cte_name: str = "measures", by: Sequence[str] = ()
) -> str:
    """Build a CTE with each customer's latest transaction time and four measures per ``by`` group of ``source``."""
    group_keys = ", ".join([*by, "customer_id"])
    partition_clause = _partition_by_clause(by)
    return f"""{cte_name} AS (
    SELECT {group_keys},
           max(transaction_start_time) AS last_time,
           (max(max(epoch_us(transaction_start_time))) OVER ({partition_clause}) - epoch_us(last_time))
               // 86400000000 AS recency,
           count(transaction_id) AS frequency,
           round({EXACT_SUM}, 6) AS monetary,
           round(coalesce(stddev_samp(amount), 0), 6) AS stability
    FROM {source} GROUP BY {group_keys} QUALIFY customer_id IS NOT NULL
)"""


def labels(
    source: str, cte_name: str = "labels", by: Sequence[str] = (), share: float = 0.5
) -> str:
    """Build CTEs that compute customer measures, their ranks, the risk score, its threshold and the proxy label."""
    partition_clause = _partition_by_clause(by)
    rank_exprs = ",\n           ".join(
        f"""if({measure} IS NULL, NULL,
              rank() OVER ({partition_clause} ORDER BY {measure} {"ASC" if measure == "recency" else "DESC"} NULLS LAST)
              + (count(*) OVER ({_partition_by_clause([*by, measure])}) - 1) / 2) AS {measure}_rank"""
        for measure in MEASURES
    )
    return f"""{customer_measures_cte(source, f"{cte_name}_measures", by)},
{cte_name}_ranks AS (
    SELECT *, {rank_exprs},
           recency_rank + frequency_rank + monetary_rank + stability_rank AS risk_score
    FROM {cte_name}_measures
),
{cte_name} AS (
    SELECT *, quantile_cont(risk_score, {share}) OVER ({partition_clause}) AS score_cut,
           if(risk_score > score_cut, 1, 0) AS risk_label
    FROM {cte_name}_ranks
)"""


def knot_rank(measure: str) -> str:
    """Build a subquery that linearly interpolates a measure's rank between the saved knots."""
    return f"""(
    SELECT if(low IS NULL, high_rank, if(high IS NULL, low_rank,
              low_rank + ({measure} - low) * (high_rank - low_rank) / (high - low)))
    FROM (SELECT max(knot_value) FILTER (knot_value <= {measure}) AS low,
                 arg_max(knot_rank, knot_value) FILTER (knot_value <= {measure}) AS low_rank,
                 min(knot_value) FILTER (knot_value > {measure}) AS high,
                 arg_min(knot_rank, knot_value) FILTER (knot_value > {measure}) AS high_rank
          FROM saved_knots WHERE metric = '{measure}'))"""


KNOT_SCORE = f"if(recency IS NULL, NULL, {' + '.join(map(knot_rank, MEASURES))})"

BASE_RULES = "rules AS (SELECT * FROM bin_rules WHERE rule_set = 'base')"


def bin_no(feature: str) -> str:
    """Build a subquery that returns a feature's bin number using its rule in the ``rules`` CTE."""
    level_expr = (
        STRATEGY_NAME if feature == "pricing_strategy" else f"{feature}::VARCHAR"
    )
    return f"""(
    SELECT CASE WHEN {feature} IS NULL THEN -1
                WHEN kind = 'numeric' THEN len([cut FOR cut IN cuts IF cut <= try_cast({feature} AS DOUBLE)])
                ELSE coalesce(list_position(
                    [list_contains(string_split(levels, '%,%'), {level_expr}) FOR levels IN level_groups], true) - 1, -2)
           END::INT
    FROM rules WHERE feature = '{feature}')"""


def bins(source: str, features: Sequence[str], label: str = "0") -> str:
    """Build the ``bins`` CTE with row counts per label for each feature and bin."""
    binned_sql = "\n    UNION ALL ".join(
        f"SELECT '{feature}' AS feature, {bin_no(feature)} AS bin_no, {label} AS label FROM {source}"
        for feature in features
    )
    return f"""bins AS (
    SELECT feature, bin_no, count(*) FILTER (label = 0) AS count_0, count(*) FILTER (label = 1) AS count_1
    FROM ({binned_sql}) GROUP BY ALL
)"""


def value_bins_cte(source: str, features: Sequence[str], label: str) -> str:
    """Build the ``bins`` CTE with row counts per label for each feature and distinct value, treating NaN as null."""
    counts_sql = "\n    UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, value IS NULL AS missing,
           count(*) FILTER ({label} = 0) AS count_0, count(*) FILTER ({label} = 1) AS count_1
    FROM (SELECT {nan_as_null(feature)} AS value, {label} FROM {source}) GROUP BY value"""
        for feature in features
    )
    return f"bins AS ({counts_sql})"


# Weight of evidence (WoE) and information value (IV) for each row of `bins`.
WEIGHT_OF_EVIDENCE = """evidence AS (
    SELECT *, greatest(count_0, 0.9::DOUBLE) AS good, greatest(count_1, 0.9::DOUBLE) AS bad,
           good / sum(good) OVER (PARTITION BY feature) AS p, bad / sum(bad) OVER (PARTITION BY feature) AS q,
           ln(p / q) AS woe, (p - q) * woe AS bin_iv
    FROM bins
)"""


def saved_woe(feature: str) -> str:
    """Build an expression that bins a feature using ``rules`` and looks up its saved WoE, defaulting to 0."""
    return f"""coalesce((SELECT saved.woe FROM saved_woe saved
    WHERE saved.feature = '{feature}' AND saved.bin_no = {bin_no(feature)}), 0)"""


def probability(term_exprs: dict[str, str]) -> str:
    """Build the saved logistic model's probability expression from a mapping of term names to SQL expressions."""
    weighted_terms = [
        f"(SELECT weight FROM saved_weights WHERE term = '{term}') * {expr}"
        for term, expr in {"intercept": "1", **term_exprs}.items()
    ]
    return f"1 / (1 + exp(-({' + '.join(weighted_terms)})))"


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""
