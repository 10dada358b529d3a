"""DuckDB SQL for the expected results of the monitoring streams once all input has been processed."""

from evenkeel.plans.evaluation_sql import PHASE_METRICS
from evenkeel.plans.histories_sql import MONITORED_VAL_METRICS
from evenkeel.plans.logs_sql import CANDIDATES
from evenkeel.plans.shared_sql import VALID_OUTPUTS, TRAINING_KEY

CURRENT_PHASE_METRICS = f"SELECT * EXCLUDE (n_batches, auc) FROM ({PHASE_METRICS})"

HOURLY_PROGRESS = f"""
    SELECT model_name, phase, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, count(*) AS n_images,
        avg(row_loss) AS loss, avg(((logit > 0) = (label = 1))::INT) AS acc
    FROM {VALID_OUTPUTS} GROUP BY ALL
"""

BEST_CHECKPOINTS = f"""
    SELECT {TRAINING_KEY}, epoch AS best_epoch, metric, metric_value AS best_value, logged_at
    FROM {MONITORED_VAL_METRICS} WHERE phase = 'val' AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY {TRAINING_KEY} ORDER BY merit DESC, epoch) = 1
"""

CANDIDATE_SCORES = f"""
    SELECT model_name, first_line_no, n_lines, learning_rate, dropout, direction * mean_value AS score FROM {CANDIDATES}
"""
