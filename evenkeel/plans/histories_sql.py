"""DuckDB reference queries for the epoch history jobs."""

from evenkeel.plans.shared_sql import TRAINING_KEY
from evenkeel.study import METRICS

MONITORED_VAL_METRICS = """(
    SELECT *, if(ends_with(metric, '_loss'), -metric_value, metric_value) AS merit
    FROM (SELECT DISTINCT * FROM epoch_metrics) JOIN experiments USING (model_name)
    WHERE metric = 'val_' || monitor_metric
)"""

CHECKPOINT_FLAGS = f"""
    SELECT *, last_value(if(saved, metric_value, NULL) IGNORE NULLS)
        OVER (PARTITION BY {TRAINING_KEY} ORDER BY epoch) AS best_so_far
    FROM (
        SELECT {TRAINING_KEY}, epoch, metric, metric_value,
            coalesce(comparable > coalesce(max(comparable) OVER earlier, '-inf'::DOUBLE), false) AS saved
        FROM (SELECT *, if(isnan(merit), NULL, merit) AS comparable FROM {MONITORED_VAL_METRICS} WHERE phase = 'val')
        WINDOW earlier AS (PARTITION BY {TRAINING_KEY} ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
"""

BEST_EPOCHS = f"""
    WITH best AS (
        SELECT {TRAINING_KEY}, epoch, 'train_' || monitor_metric AS metric, metric_value AS best_value,
            row_number() OVER (PARTITION BY {TRAINING_KEY} ORDER BY epoch DESC) - 1 AS epochs_after
        FROM {MONITORED_VAL_METRICS} WHERE phase = 'val'
        QUALIFY isfinite(merit) AND 1 = row_number() OVER (
            PARTITION BY {TRAINING_KEY} ORDER BY if(isfinite(merit), merit, NULL) DESC NULLS LAST, epoch
        )
    )
    SELECT {TRAINING_KEY}, epoch AS best_epoch, best_value, metric_value AS train_value, epochs_after
    FROM (SELECT DISTINCT {TRAINING_KEY} FROM {MONITORED_VAL_METRICS} WHERE phase = 'val')
        LEFT JOIN best USING ({TRAINING_KEY})
        LEFT JOIN (SELECT DISTINCT * FROM epoch_metrics WHERE phase = 'train') USING ({TRAINING_KEY}, epoch, metric)
"""

_TRAIN_VAL_COLUMNS = (
    f"named['{phase} {phase}_{name}'] AS {phase}_{name}"
    for phase in ("train", "val")
    for name in METRICS
)
_FINAL_METRIC_COLUMNS = (
    f"coalesce(named['test test_{name}'], named['test val_{name}']) closing_{name}"
    for name in METRICS
)

WIDE_HISTORY = f"""
    SELECT {TRAINING_KEY}, epoch, {", ".join([*_TRAIN_VAL_COLUMNS, *_FINAL_METRIC_COLUMNS])}
    FROM (
        SELECT {TRAINING_KEY}, epoch, map_from_entries(list((phase || ' ' || metric, metric_value))) AS named
        FROM (SELECT DISTINCT * FROM epoch_metrics) GROUP BY ALL
    )
"""

LEARNING_CURVES = """
    SELECT model_name, run_num, epoch, phase, metric, count(*) AS n_boots, avg(metric_value) AS mean_value,
        min(metric_value) AS min_value, max(metric_value) AS max_value
    FROM (SELECT DISTINCT * FROM epoch_metrics) WHERE phase != 'test' AND isfinite(metric_value) GROUP BY ALL
"""

RUN_SCORES = f"""
    SELECT *, if(score IS NULL, NULL,
        row_number() OVER (PARTITION BY model_name ORDER BY round(score, 9) DESC NULLS LAST, run_num)) AS place
    FROM (
        SELECT model_name, run_num, count(*) AS n_boots, count(*) >= max(n_bootstraps) AS is_complete,
            if(bool_and(coalesce(isfinite(merit), false)), avg(merit), NULL) AS score
        FROM (SELECT * FROM {MONITORED_VAL_METRICS} WHERE phase = 'test' QUALIFY epoch = max(epoch) OVER (PARTITION BY {TRAINING_KEY}))
        GROUP BY ALL
    )
"""

PENDING_TRAININGS = f"""
    WITH runs AS (
        SELECT model_name, run_num FROM epoch_metrics GROUP BY ALL HAVING NOT bool_or(starts_with(metric, 'test_'))
    )
    SELECT {TRAINING_KEY}, if(count(phase) = 0, 'not_started', 'stopped') AS status,
        coalesce(max(epoch) FILTER (phase = 'val') + 1, 0) AS resume_epoch, max(logged_at) AS last_logged_at
    FROM (SELECT *, unnest(range(n_bootstraps)) AS boot_num FROM runs JOIN experiments USING (model_name))
        LEFT JOIN epoch_metrics USING ({TRAINING_KEY})
    GROUP BY ALL HAVING count(*) FILTER (phase = 'test') = 0
"""
