"""DuckDB reference SQL for the evaluation queries."""

from txrisk.queries.shared_sql import nan_as_null

_GROUP_KEYS = "model_name, split_name"


def metrics_ctes(group_keys: str, source: str = "eval_scores") -> str:
    """Build the per-group ``curve`` (ROC) and ``figures`` (metrics) CTEs. AUC uses the rank sum of the positives."""
    return f"""scored AS (
    SELECT *, (probability > 0.5)::INT AS prediction,
           rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
               + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mean_rank
    FROM {source} WHERE vd IS NOT NULL AND {nan_as_null("probability")} IS NOT NULL
),
curve AS (
    SELECT DISTINCT {group_keys}, probability AS threshold,
           (sum(vd) OVER down)::BIGINT AS tp, (sum(1 - vd) OVER down)::BIGINT AS fp,
           nullif(sum(vd) OVER whole, 0) AS ones, nullif(sum(1 - vd) OVER whole, 0) AS zeros,
           tp / ones AS tpr, fp / zeros AS fpr, abs(tpr - fpr) AS gap
    FROM scored WINDOW whole AS (PARTITION BY {group_keys}), down AS (PARTITION BY {group_keys} ORDER BY probability DESC)
),
widest AS (
    SELECT row({group_keys}) AS grouping, max(gap) AS ks,
           first(threshold ORDER BY abs(tp * zeros - fp * ones) DESC, threshold DESC) FILTER (gap IS NOT NULL)
               AS ks_threshold
    FROM curve GROUP BY grouping
),
counts AS (
    SELECT {group_keys}, count(*) AS row_count, sum(vd)::BIGINT AS positives, row_count - positives AS negatives,
           sum(vd * prediction)::BIGINT AS tp, sum(prediction)::BIGINT - tp AS fp,
           negatives - fp AS tn, positives - tp AS fn, avg((vd = prediction)::INT) AS accuracy,
           (sum(vd * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM scored GROUP BY {group_keys}
),
figures AS (SELECT * FROM counts JOIN widest ON grouping IS NOT DISTINCT FROM row({group_keys}))"""


_METRICS_CTES = metrics_ctes(_GROUP_KEYS)

KS_ROC_CURVE = f"WITH {_METRICS_CTES} SELECT * EXCLUDE (ones, zeros) FROM curve"

SCORE_BANDS = f"""
WITH {_METRICS_CTES},
banded AS (
    SELECT *, (rank() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY probability DESC) - 1) * 10
                  // count(*) OVER (PARTITION BY {_GROUP_KEYS}) AS band_no
    FROM scored
),
bands AS (
    SELECT {_GROUP_KEYS}, band_no::INT AS band_no, min(probability) AS threshold, count(*) AS row_count,
           avg(vd) AS default_rate
    FROM banded GROUP BY ALL
)
SELECT bands.* RENAME (threshold AS lowest_score), tpr, fpr FROM bands JOIN curve USING ({_GROUP_KEYS}, threshold)
"""

KS_STATISTIC = f"WITH {_METRICS_CTES} SELECT {_GROUP_KEYS}, row_count, ks, ks_threshold FROM figures"

ROC_AUC = f"WITH {_METRICS_CTES} SELECT {_GROUP_KEYS}, positives, negatives, auc, 2 * auc - 1 AS gini FROM figures"

METRICS_BY_SEGMENT = f"""
WITH {metrics_ctes("model_name, product_category", "(FROM eval_scores WHERE split_name = 'test')")}
SELECT model_name, product_category, row_count, positives, accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score, auc, ks
FROM figures
"""

ACCURACY_AND_HARD_AUC = f"""
WITH {_METRICS_CTES}
SELECT {_GROUP_KEYS}, row_count, accuracy, (tp / nullif(positives, 0) + tn / nullif(negatives, 0)) / 2 AS hard_auc
FROM figures
"""

CONFUSION_MATRIX = f"""
WITH {_METRICS_CTES}
SELECT {_GROUP_KEYS}, unnest([0, 0, 1, 1]) AS vd, unnest([0, 1, 0, 1]) AS prediction, unnest([tn, fp, fn, tp]) AS row_count
FROM figures
"""

CLASSIFICATION_REPORT = f"""
WITH {_METRICS_CTES},
classes AS (
    SELECT {_GROUP_KEYS}, class_name, coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           support
    FROM (SELECT {_GROUP_KEYS}, unnest(['0', '1']) AS class_name, unnest([tn, tp]) AS hits,
                 unnest([tn + fn, tp + fp]) AS predicted, unnest([negatives, positives]) AS support FROM figures)
)
SELECT * FROM classes
UNION ALL
SELECT {_GROUP_KEYS}, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
UNION ALL
SELECT {_GROUP_KEYS}, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
"""
