"""DuckDB SQL reference queries for the matching reports."""

from evenkeel.plans.shared_sql import (
    CLASS_COUNTS,
    MANIFEST_LEVELS,
    POOL_LEVELS,
    POOL_STRATA,
    UNPIVOT_MATCHING_FEATURES,
    TRAINING_KEY,
)

MATCHED_POPULATION = f"""
    SELECT label, row_id, assigned_split, tissueden, view_position, race,
        if(label = 1, n_controls, n_cases) AS n_opposite
    FROM {POOL_LEVELS} JOIN {POOL_STRATA} USING (assigned_split, tissueden, view_position, race)
    WHERE n_opposite > 0
"""

BALANCE_REPORT = f"""
    SELECT *, floor(least(n_cases, n_controls) * ratio)::BIGINT AS quota,
        CASE WHEN n_controls = 0 THEN 'no_controls' WHEN quota = 0 THEN 'empty' WHEN quota > n_controls THEN 'short'
            ELSE 'ok' END AS status
    FROM (SELECT unnest([0.5, 1, 2, 9]::DOUBLE[]) AS ratio, * FROM {POOL_STRATA} WHERE n_cases > 0)
"""

BALANCE_MARGINALS = f"""
    SELECT *, n_cases / nullif(sum(n_cases) OVER whole, 0) AS case_share,
        n_controls / nullif(sum(n_controls) OVER whole, 0) AS control_share,
        n_matched / nullif(sum(n_matched) OVER whole, 0) AS matched_share
    FROM (
        SELECT assigned_split, feature, level, sum(n_cases)::BIGINT AS n_cases, sum(n_controls)::BIGINT AS n_controls,
            sum(least(n_cases, n_controls))::BIGINT AS n_matched
        FROM (SELECT *, {UNPIVOT_MATCHING_FEATURES} FROM {POOL_STRATA}) GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY assigned_split, feature)
"""

_ABS_SHARE_DIFF = "abs(n_cases / nullif(sum(n_cases) OVER whole, 0) - n_controls / nullif(sum(n_controls) OVER whole, 0))"

FEATURE_SET_TRADEOFF = f"""
    WITH strata AS (
        SELECT concat_ws(', ', if(tissueden IS NULL, NULL, 'tissueden'),
            if(view_position IS NULL, NULL, 'view_position'), if(ethnicity IS NULL, NULL, 'ethnicity'),
            if(race IS NULL, NULL, 'race')) AS features, {CLASS_COUNTS}
        FROM {MANIFEST_LEVELS} GROUP BY CUBE (tissueden, view_position, ethnicity, race)
    )
    SELECT features, count(*) FILTER (n_cases > 0) AS n_strata, count(*) FILTER (n_cases > n_controls) AS n_short,
        sum(least(n_cases, n_controls))::BIGINT AS n_matched,
        sum(if(n_controls = 0, n_cases, 0))::BIGINT AS n_orphan_cases, sum(gap) / 2 AS distance
    FROM (SELECT *, {_ABS_SHARE_DIFF} AS gap FROM strata WINDOW whole AS (PARTITION BY features))
    WHERE features != '' GROUP BY features
"""

TRAINING_BALANCE = f"""
    WITH strata AS (
        SELECT {TRAINING_KEY}, phase, tissueden, view_position, race, {CLASS_COUNTS}
        FROM (SELECT DISTINCT {TRAINING_KEY}, phase, label, row_id FROM predictions)
            JOIN {MANIFEST_LEVELS} USING (label, row_id)
        GROUP BY ALL
    )
    SELECT {TRAINING_KEY}, phase, balanced, sum(n_cases)::BIGINT AS n_cases, sum(n_controls)::BIGINT AS n_controls,
        sum(greatest(n_controls - n_cases, 0))::BIGINT AS n_excess, sum(gap) / 2 AS distance
    FROM (SELECT *, {_ABS_SHARE_DIFF} AS gap FROM strata WINDOW whole AS (PARTITION BY {TRAINING_KEY}, phase))
        LEFT JOIN experiments USING (model_name)
    GROUP BY ALL
"""
