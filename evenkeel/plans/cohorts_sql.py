"""DuckDB reference queries for the cohort jobs."""

from evenkeel.plans.shared_sql import (
    CLASS_COUNTS,
    UNPIVOT_ALL_FEATURES,
    MANIFEST_LEVELS,
    MANIFEST_ROWS,
    HAS_MASKS,
    POOL,
    UNPIVOT_MATCHING_FEATURES,
    IN_TUNING,
)

SPLIT_COUNTS = f"""
    SELECT label, assigned_split, count(*) AS n_images,
        (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, assigned_split))::INT AS place
    FROM {MANIFEST_ROWS} WHERE {IN_TUNING} AND {HAS_MASKS} AND assigned_split IS NOT NULL
    GROUP BY label, assigned_split
"""

POOL_SIZES = f"""
    SELECT *, if(assigned_split = 'test', NULL, floor(0.7::DOUBLE * n_cases)::BIGINT) AS n_draw,
        assigned_split = 'test' OR n_controls >= n_draw AS enough_controls,
        if(assigned_split = 'test', n_cases + n_controls, 2 * n_draw) AS set_size, (set_size + 23) // 24 AS n_batches
    FROM (
        SELECT assigned_split, {CLASS_COUNTS}
        FROM (SELECT unnest(['train', 'val', 'test']) AS assigned_split) LEFT JOIN {POOL} USING (assigned_split)
        GROUP BY ALL
    )
"""

COHORT_STATS = f"""
    WITH members AS (
        SELECT *, unnest(['both', if(label = 1, 'cases', 'controls')]) AS cohort
        FROM (SELECT *, 'all' AS subset FROM {MANIFEST_ROWS} UNION ALL SELECT *, assigned_split FROM {POOL})
    ), wanted AS (
        SELECT *, unnest(['all', 'train', 'val', 'test']) AS subset
        FROM (SELECT unnest(['cases', 'controls', 'both']) AS cohort)
    )
    SELECT cohort, subset, count(DISTINCT empi_anon) AS n_patients, count(DISTINCT acc_anon) AS n_exams,
        count(label) AS n_images
    FROM wanted LEFT JOIN members USING (cohort, subset) GROUP BY ALL
"""

EXACT_DISTINCT_COUNTS_BY_LEVEL = f"""
    SELECT label, feature, level, count(*) AS n_images, count(DISTINCT empi_anon) AS n_patients,
        count(DISTINCT acc_anon) AS n_exams
    FROM (SELECT *, {UNPIVOT_ALL_FEATURES} FROM {MANIFEST_LEVELS}) GROUP BY ALL
"""

POOL_DEMOGRAPHICS = f"""
    SELECT label, assigned_split, feature, level, count(*) AS n_images,
        count(*) / sum(count(*)) OVER (PARTITION BY label, assigned_split, feature) AS share,
        (row_number() OVER (PARTITION BY label, assigned_split, feature ORDER BY count(*) DESC, level))::INT AS place
    FROM (SELECT *, {UNPIVOT_MATCHING_FEATURES} FROM {POOL}) WHERE level IS NOT NULL
    GROUP BY label, assigned_split, feature, level
"""

FEATURE_LEVELS = f"""
    SELECT feature, level,
        (row_number() OVER (PARTITION BY feature ORDER BY min(row_id) FILTER (label = 1)) - 1)::INT AS level_num,
        {CLASS_COUNTS}
    FROM (SELECT *, {UNPIVOT_ALL_FEATURES} FROM {MANIFEST_LEVELS})
    GROUP BY feature, level HAVING max(label) = 1
"""

LEVEL_GRID = f"""
    WITH cases AS (SELECT * FROM {MANIFEST_LEVELS} WHERE label = 1),
    one AS (SELECT DISTINCT tissueden FROM cases),
    two AS (SELECT *, unnest((SELECT list(DISTINCT view_position) FROM cases)) AS view_position FROM one),
    three AS (SELECT *, unnest((SELECT list(DISTINCT ethnicity) FROM cases)) AS ethnicity FROM two),
    grid AS (SELECT *, unnest((SELECT list(DISTINCT race) FROM cases)) AS race FROM three)
    SELECT tissueden, view_position, ethnicity, race,
        printf($$tissueden == '%s' and view_position == '%s' and ethnicity == '%s' and race == '%s'$$,
            tissueden, view_position, ethnicity, race) AS slice_label,
        {CLASS_COUNTS}
    FROM grid LEFT JOIN {MANIFEST_LEVELS} USING (tissueden, view_position, ethnicity, race) GROUP BY ALL
"""

SLICE_ROWS = f"""
    SELECT slice_num, label, row_id, empi_anon, acc_anon, png_path
    FROM (
        SELECT *, unnest([1, 2, 3]) AS slice_num, unnest([
            tissueden = '3' AND view_position = 'CC' AND race = 'Black',
            race = 'Didn''t say',
            tissueden = 'nan' AND view_position = 'MLO'
        ]) AS is_member
        FROM {MANIFEST_LEVELS}
    )
    WHERE is_member
"""
