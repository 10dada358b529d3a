"""DuckDB SQL reference queries for the manifest jobs."""

from evenkeel.plans.shared_sql import (
    MASK_FACTORS,
    MANIFEST_ROWS,
    HAS_MASKS,
    MASK_PATHS,
    POOL,
    POOL_TARGETS,
    RELOCATED_PATH,
    IN_TUNING,
)
from evenkeel.sources.manifest_csv import NULL_VALUES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_COLUMNS = """png_path, empi_anon, acc_anon, tissueden, view_position, race, ethnicity, assigned_split,
    masked_factors, masked_png_paths, include_in_tuning"""

_ACCEPTED_LINES = f"""(
    WITH split_lines AS (
        SELECT *, starts_with(file_name, 'cases_')::INT AS label,
            regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1) AS quoted
        FROM manifest_lines
        WHERE regexp_matches(file_name, '^(cases|controls)_') AND line_text != ''
            AND NOT starts_with(line_text, 'png_path,') AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
    ), fields AS (
        SELECT *, list_transform(
            list_transform(quoted, lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)),
            lambda x: if(list_contains({list(NULL_VALUES)}, x), NULL, x)
        ) AS f,
        list_transform(f, lambda x: regexp_extract(x, '^(-?[0-9]+)([.]0)?$', 1)) AS digits
        FROM split_lines WHERE len(quoted) = 11 - label
    ), typed AS (
        SELECT *, f[1] AS png_path, try_cast(digits[2] AS BIGINT) AS empi_anon,
            try_cast(digits[3] AS BIGINT) AS acc_anon, try_cast(digits[4] AS INT) AS tissueden, f[5] AS view_position,
            f[6] AS race, f[7] AS ethnicity, f[8] AS assigned_split, f[9] AS masked_factors, f[10] AS masked_png_paths,
            try_cast(digits[11] AS INT) AS include_in_tuning
        FROM fields
    )
    SELECT * FROM typed
    WHERE (f[2] IS NULL) = (empi_anon IS NULL) AND (f[3] IS NULL) = (acc_anon IS NULL)
        AND (f[4] IS NULL) = (tissueden IS NULL) AND (f[11] IS NULL) = (include_in_tuning IS NULL)
)"""

TYPED_DELIVERIES = (
    f"SELECT file_name, line_no, label, {_COLUMNS} FROM {_ACCEPTED_LINES}"
)

CURRENT_MANIFEST = f"""
    SELECT label, {_COLUMNS}, file_name AS source_file
    FROM (SELECT * FROM {MANIFEST_ROWS} UNION ALL BY NAME SELECT * FROM {_ACCEPTED_LINES})
    WHERE png_path IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY label, png_path ORDER BY received_at DESC NULLS LAST, file_name DESC, line_no DESC, row_id DESC
    )
"""

PREPARED_POOLS = f"""
    SELECT label, row_id, empi_anon, acc_anon, tissueden, view_position, race, ethnicity, assigned_split,
        coalesce(target_path, 'CAUGHT_ERROR') AS target_path
    FROM {POOL_TARGETS}
"""

ATTRITION = f"""
    SELECT label,
        CASE WHEN NOT {IN_TUNING} THEN 'not_in_tuning'
            WHEN NOT ({HAS_MASKS}) THEN 'no_masks'
            WHEN coalesce(assigned_split, '') NOT IN ('train', 'val', 'test') THEN 'other_split'
            WHEN NOT list_contains({MASK_FACTORS}, '0.0') THEN 'factor_absent'
            WHEN list_position({MASK_FACTORS}, '0.0') > len({MASK_PATHS}) THEN 'path_missing'
            ELSE 'usable' END AS outcome,
        count(*) AS n_images, count(DISTINCT acc_anon) AS n_exams, count(DISTINCT empi_anon) AS n_patients
    FROM {MANIFEST_ROWS} GROUP BY ALL
"""

MASK_VARIANTS = f"""
    SELECT label, row_id, factor, place - 1 AS list_index, {RELOCATED_PATH} AS masked_path
    FROM (
        SELECT *, list_position({MASK_FACTORS}, factor) AS place, {MASK_PATHS}[place] AS path
        FROM (SELECT *, unnest(list_distinct({MASK_FACTORS})) AS factor FROM {MANIFEST_ROWS} WHERE {HAS_MASKS})
    )
    WHERE factor != ''
"""

MASK_COVERAGE = f"""
    SELECT mask_key, label, assigned_split, count(*) FILTER (place <= n_paths) AS n_resolved,
        count(*) FILTER (place IS NULL) AS n_absent, count(*) FILTER (place > n_paths) AS n_short
    FROM (
        SELECT *, list_position({MASK_FACTORS}, replace(mask_key, '_', '.')) AS place, len({MASK_PATHS}) AS n_paths
        FROM (SELECT *, unnest((SELECT list(DISTINCT mask_key) FROM experiments)) AS mask_key FROM {POOL})
    )
    GROUP BY ALL
"""
