"""DuckDB SQL for the expected results of the image streams once all input has been processed."""

from evenkeel.plans.shared_sql import CONFUSION_COUNTS, HEAD_SCORES, POOL, POOL_STRATA

STRATUM_QUOTAS = f"SELECT *, least(n_cases, n_controls) AS quota, n_cases - quota AS shortfall FROM {POOL_STRATA}"

CONFUSION_BY_SPLIT = f"""
    SELECT model_name, assigned_split, {CONFUSION_COUNTS}
    FROM {HEAD_SCORES} JOIN {POOL} USING (png_path) WHERE logit IS NOT NULL GROUP BY ALL
"""
