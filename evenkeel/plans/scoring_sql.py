"""DuckDB reference queries for the scoring jobs."""

from evenkeel.plans.shared_sql import (
    ACCURACY,
    HEAD_SCORES,
    MANIFEST_ROWS,
    HAS_MASKS,
    PRECISION_RECALL_F1,
    IN_TUNING,
    group_metrics_sql,
)

IMAGE_SCORES = f"SELECT *, 1 / (1 + exp(-logit)) AS probability, (logit > 0)::INT AS predicted FROM {HEAD_SCORES}"

_TEST_SCORES = f"""(
    SELECT *, unnest(if({IN_TUNING}, ['all', 'tuning'], ['all'])) AS population
    FROM {MANIFEST_ROWS} JOIN {HEAD_SCORES} USING (png_path)
    WHERE assigned_split = 'test' AND {HAS_MASKS} AND logit IS NOT NULL
)"""

SAVED_HEAD_METRICS = f"""
    SELECT model_name, population, n_cases, n_controls, mean_loss AS loss, {ACCURACY}, auc, {PRECISION_RECALL_F1}
    FROM {group_metrics_sql(_TEST_SCORES, "model_name, population")}
"""
