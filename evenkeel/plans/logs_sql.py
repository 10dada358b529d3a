"""DuckDB SQL reference queries for the JSON-lines log jobs."""

from evenkeel.plans.shared_sql import (
    MANIFEST_ROWS,
    UNPIVOT_MATCHING_FEATURES,
    TRAINING_KEY,
)
from evenkeel.sources.json_logs import LOGGED_METRICS
from evenkeel.study import METRICS


def _json_number_sql(value: str) -> str:
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(({value})::VARCHAR AS DOUBLE), NULL)"


_PARSED_LINES = f"""(
    SELECT *, (doc ->> 'final') = 'true' AS is_final,
        list_transform(
            list_sort(json_keys(doc -> 'params')), lambda k: (k, {_json_number_sql("doc -> 'params' -> k")})
        ) AS params,
        {_json_number_sql("doc -> 'params' -> 'learning_rate'")} AS learning_rate,
        {_json_number_sql("doc -> 'params' -> 'dropout'")} AS dropout
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM tuning_log)
    WHERE json_type(doc -> 'final') = 'BOOLEAN' AND json_type(doc -> 'params') = 'OBJECT'
        AND len(list_filter(json_extract(doc, '$.params.*'), lambda v: {_json_number_sql("v")} IS NULL)) = 0
)"""

_SCORED_LINES = f"""(
    SELECT *, if(ends_with(metric, '_loss'), -1, 1) AS direction
    FROM (
        SELECT *, 'val_' || monitor_metric AS metric, {_json_number_sql("doc -> metric")} AS metric_value
        FROM {_PARSED_LINES} JOIN experiments USING (model_name) WHERE NOT is_final
    )
    WHERE isfinite(metric_value)
)"""

CANDIDATES = f"""(
    SELECT model_name, params, learning_rate, dropout, direction, min(line_no) AS first_line_no, count(*) AS n_lines,
        avg(metric_value) AS mean_value
    FROM (SELECT * FROM {_SCORED_LINES} QUALIFY line_no = min(line_no) OVER (PARTITION BY model_name, line_text))
    GROUP BY ALL
)"""

FINAL_METRICS = f"""
    SELECT {TRAINING_KEY}, metric, metric_value, bool_or(starts_with(metric, 'test_')) OVER training AS is_final,
        max(learning_rate) OVER training AS learning_rate
    FROM (
        SELECT DISTINCT * FROM epoch_metrics WHERE phase = 'test'
        QUALIFY epoch = max(epoch) OVER (PARTITION BY {TRAINING_KEY})
    )
    WINDOW training AS (PARTITION BY {TRAINING_KEY})
"""

_METRIC_COLUMNS = (
    _json_number_sql(f"doc -> if(is_final, 'test_{name}', 'val_{name}')")
    + f" AS {name}"
    for name in METRICS
)

TYPED_TUNING_LINES = f"""
    SELECT model_name, line_no, is_final, len(params)::INT AS n_params, learning_rate, dropout,
        {", ".join(_METRIC_COLUMNS)}
    FROM {_PARSED_LINES}
"""

NUMBERED_TRAININGS = f"""
    WITH once AS (
        SELECT * FROM {_PARSED_LINES}
        QUALIFY line_text IS DISTINCT FROM lag(line_text) OVER (PARTITION BY model_name ORDER BY line_no)
    ), flagged AS (
        SELECT *, coalesce(lag(is_final) OVER in_order OR lag(params) OVER in_order != params, true) AS opens_run
        FROM once WINDOW in_order AS (PARTITION BY model_name ORDER BY line_no)
    ), runs AS (
        SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY model_name ORDER BY line_no) AS run_num
        FROM flagged WHERE NOT is_final
    )
    SELECT model_name, line_no, run_num,
        row_number() OVER (PARTITION BY model_name, run_num ORDER BY line_no) - 1 AS boot_num, learning_rate
    FROM runs
"""

BEST_LOGGED_PARAMS = f"""
    SELECT model_name, line_no, metric, metric_value, learning_rate, dropout FROM {_SCORED_LINES}
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY direction * metric_value DESC, line_no) = 1
"""

BEST_CANDIDATES = f"""
    SELECT model_name, first_line_no, n_lines, mean_value, learning_rate, dropout,
        count(*) OVER (PARTITION BY model_name) AS n_candidates
    FROM {CANDIDATES}
    WINDOW best_first AS (PARTITION BY model_name ORDER BY round(direction * mean_value, 9) DESC, first_line_no)
    QUALIFY row_number() OVER best_first = 1
"""

BALANCING_COMPARISON_BY_METRIC = f"""
    SELECT model_type, test_tag, metric,
        count(*) FILTER (balanced) AS bal_n, avg(value) FILTER (balanced) AS bal_mean,
        stddev_samp(value) FILTER (balanced) AS bal_std,
        count(*) FILTER (NOT balanced) AS no_bal_n, avg(value) FILTER (NOT balanced) AS no_bal_mean,
        stddev_samp(value) FILTER (NOT balanced) AS no_bal_std
    FROM (
        SELECT *, {_json_number_sql("doc -> metric")} AS value
        FROM (SELECT *, unnest({LOGGED_METRICS}) AS metric FROM (SELECT DISTINCT model_name, doc FROM {_PARSED_LINES}))
    ) JOIN experiments USING (model_name)
    WHERE isfinite(value) GROUP BY ALL
"""

TRAINING_DEMOGRAPHICS = f"""
    SELECT {TRAINING_KEY}, if(label = 1, 'pos', 'neg') AS class_name, phase AS split_name, feature, level,
        count(*) AS n_images
    FROM (
        SELECT *, {UNPIVOT_MATCHING_FEATURES}
        FROM (SELECT DISTINCT {TRAINING_KEY}, phase, label, row_id FROM predictions) JOIN {MANIFEST_ROWS} USING (label, row_id)
    )
    WHERE level IS NOT NULL GROUP BY ALL
"""


def _unnest_json_sql(relation: str, key_alias: str) -> str:
    """Build SQL that unnests ``node`` into one row per JSON key. A non-object yields one row marked by a null node."""
    return f"""(
        SELECT * EXCLUDE (node), unnest(if(json_type(node) = 'OBJECT', json_keys(node), [NULL])) AS {key_alias},
            unnest(json_extract(node, '$.*')) AS node
        FROM {relation}
    )"""


_DEMOGRAPHICS_ROOTS = """(
    SELECT model_name, line_no, line_text, try_cast(doc -> 'run_num' AS BIGINT) AS run_num,
        try_cast(doc -> 'boot_num' AS BIGINT) AS boot_num, doc -> 'demographics' AS node
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM demographics_log)
    WHERE json_type(doc -> 'run_num') LIKE '%BIGINT' AND json_type(doc -> 'boot_num') LIKE '%BIGINT'
)"""

_LOGGED_COUNTS = f"""(
    SELECT *, try_cast(node AS BIGINT) AS n_images
    FROM {_unnest_json_sql(_unnest_json_sql(_unnest_json_sql(_unnest_json_sql(_DEMOGRAPHICS_ROOTS, "class_name"), "split_name"), "feature"), "level")}
    QUALIFY bool_and(coalesce(json_type(node) LIKE '%BIGINT', false)) OVER (PARTITION BY model_name, line_no)
)"""

LOGGED_DEMOGRAPHICS = f"""
    SELECT model_name, line_no, class_name, split_name, feature, level, run_num, boot_num, n_images
    FROM {_LOGGED_COUNTS}
"""

DEMOGRAPHIC_GAPS = f"""
    WITH levels AS (
        SELECT model_name, line_no, split_name, feature, level, sum(if(class_name = 'pos', n_images, 0)) AS pos,
            sum(if(class_name = 'neg', n_images, 0)) AS neg
        FROM (SELECT * FROM {_LOGGED_COUNTS} QUALIFY line_no = min(line_no) OVER (PARTITION BY model_name, line_text))
        GROUP BY ALL
    ), gaps AS (
        SELECT model_name, line_no, split_name, feature, sum(abs(pos / all_pos - neg / all_neg)) / 2 AS gap
        FROM (
            SELECT *, sum(pos) OVER whole AS all_pos, sum(neg) OVER whole AS all_neg
            FROM levels WINDOW whole AS (PARTITION BY model_name, line_no, split_name, feature)
        )
        WHERE all_pos > 0 AND all_neg > 0 GROUP BY ALL
    )
    SELECT model_name, split_name, feature, count(*) AS n_lines, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM gaps GROUP BY ALL
"""
