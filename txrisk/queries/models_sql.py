"""DuckDB reference SQL for prediction and evaluation with the saved model weights."""

from txrisk.queries.evaluation_sql import metrics_ctes
from txrisk.queries.shared_sql import nan_as_null, probability
from txrisk.schema import MODEL_FEATURES

SAVED_MODEL_PREDICTIONS = f"""
SELECT *, (probability > 0.5)::INT AS prediction
FROM (SELECT row_id, {probability({name: nan_as_null(name) for name in MODEL_FEATURES})} AS probability
      FROM model_rows)
"""

SAVED_MODEL_EVALUATION = f"""
WITH predictions AS (SELECT * FROM ({SAVED_MODEL_PREDICTIONS}) JOIN model_rows USING (row_id)),
{metrics_ctes("split_name", "(SELECT split_name, vd, probability FROM predictions)")}
SELECT split_name, row_count, positives, tp, fp, tn, fn, accuracy,
       (tp / nullif(positives, 0) + tn / nullif(negatives, 0)) / 2 AS hard_auc, auc, ks
FROM figures
"""
