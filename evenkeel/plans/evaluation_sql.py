"""DuckDB reference queries for the evaluation jobs."""

from evenkeel.plans.shared_sql import (
    ACCURACY,
    FINAL_OUTPUTS,
    CONFUSION_COUNTS,
    MANIFEST_LEVELS,
    MANIFEST_ROWS,
    VALID_OUTPUTS,
    PHASE_KEY,
    PRECISION_RECALL_F1,
    UNPIVOT_MATCHING_FEATURES,
    TRAINING_KEY,
    group_metrics_sql,
)

BATCH_METRICS = f"""
    SELECT {PHASE_KEY}, batch_num, count(*) AS n_images, avg(row_loss) AS loss, max(row_loss) AS max_loss, {CONFUSION_COUNTS}
    FROM {VALID_OUTPUTS} GROUP BY ALL
"""

PHASE_METRICS = f"""
    SELECT {PHASE_KEY}, n_cases + n_controls AS n_images, n_batches, loss, {ACCURACY}, auc, {PRECISION_RECALL_F1}
    FROM {group_metrics_sql(VALID_OUTPUTS, PHASE_KEY)}
        JOIN (SELECT {PHASE_KEY}, count(*) AS n_batches, avg(loss) AS loss FROM ({BATCH_METRICS}) GROUP BY ALL)
        USING ({PHASE_KEY})
"""

EXACT_PHASE_AUROC = f"SELECT {PHASE_KEY}, n_cases, n_controls, auc FROM {group_metrics_sql(VALID_OUTPUTS, PHASE_KEY)}"

RUNNING_METRICS = f"""
    SELECT {PHASE_KEY}, batch_num, (tp + fp + fn + tn)::BIGINT AS n_images, loss, {ACCURACY}, {PRECISION_RECALL_F1}
    FROM (
        SELECT {PHASE_KEY}, batch_num, avg(loss) OVER so_far AS loss, sum(tp) OVER so_far AS tp, sum(fp) OVER so_far AS fp,
            sum(fn) OVER so_far AS fn, sum(tn) OVER so_far AS tn
        FROM ({BATCH_METRICS}) WINDOW so_far AS (PARTITION BY {PHASE_KEY} ORDER BY batch_num)
    )
"""

_SNAPSHOT_OUTPUTS = f"""(
    SELECT {PHASE_KEY}, snapshots.batch_num, label, logit
    FROM snapshots JOIN {VALID_OUTPUTS} outputs USING ({PHASE_KEY}) WHERE outputs.batch_num <= snapshots.batch_num
)"""

PROGRESS_SNAPSHOTS = f"""
    WITH snapshots AS (
        SELECT * FROM (SELECT *, max(batch_num) OVER (PARTITION BY {PHASE_KEY}) + 1 AS size FROM ({RUNNING_METRICS}))
        WHERE if(phase = 'train', batch_num % greatest(size // 10, 1) = 0, batch_num = size - 1)
    )
    SELECT {PHASE_KEY}, batch_num, batch_num = max(batch_num) OVER (PARTITION BY {PHASE_KEY}) AS is_reported, n_images, loss,
        acc, auc
    FROM snapshots JOIN {group_metrics_sql(_SNAPSHOT_OUTPUTS, f"{PHASE_KEY}, batch_num")} USING ({PHASE_KEY}, batch_num)
"""

ROC_CURVE = f"""
    SELECT *, tp / nullif(max(tp) OVER whole, 0) AS tpr, fp / nullif(max(fp) OVER whole, 0) AS fpr
    FROM (
        SELECT DISTINCT {TRAINING_KEY}, if(logit = 0, 0::FLOAT, logit) AS threshold,
            (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp
        FROM {FINAL_OUTPUTS} WINDOW above AS (PARTITION BY {TRAINING_KEY} ORDER BY logit DESC)
    )
    WINDOW whole AS (PARTITION BY {TRAINING_KEY})
"""

_FINAL_OUTPUTS_WITH_MANIFEST = (
    f"(SELECT * FROM {FINAL_OUTPUTS} JOIN {MANIFEST_LEVELS} USING (label, row_id))"
)

SUBGROUP_METRICS = f"""
    SELECT model_name, feature, level, n_cases, n_controls, {ACCURACY}, auc, {PRECISION_RECALL_F1}
    FROM {group_metrics_sql(f"(SELECT *, {UNPIVOT_MATCHING_FEATURES} FROM {_FINAL_OUTPUTS_WITH_MANIFEST})", "model_name, feature, level")}
"""

BALANCING_COMPARISON_BY_RACE = f"""
    SELECT model_type, test_tag, race,
        count(*) FILTER (balanced) AS bal_trainings, avg(auc) FILTER (balanced) AS bal_auc,
        avg(fp / n_controls) FILTER (balanced) AS bal_fpr,
        count(*) FILTER (NOT balanced) AS no_bal_trainings, avg(auc) FILTER (NOT balanced) AS no_bal_auc,
        avg(fp / n_controls) FILTER (NOT balanced) AS no_bal_fpr
    FROM {group_metrics_sql(_FINAL_OUTPUTS_WITH_MANIFEST, f"{TRAINING_KEY}, race")} JOIN experiments USING (model_name)
    WHERE n_cases > 0 AND n_controls > 0 GROUP BY ALL
"""

METRICS_AT_PREVALENCE = f"""
    SELECT *, 0.1 * rec + 0.9 * (1 - fpr) AS acc, coalesce(0.1 * rec / nullif(0.1 * rec + 0.9 * fpr, 0), 0) AS prec,
        coalesce(2 * prec * rec / nullif(prec + rec, 0), 0) AS f1
    FROM (
        SELECT {TRAINING_KEY}, threshold_pct,
            avg(positive) FILTER (label = 1) AS rec, avg(positive) FILTER (label = 0) AS fpr
        FROM (
            SELECT *, (logit::DOUBLE > ln(threshold_pct / (100 - threshold_pct)))::INT AS positive
            FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM {FINAL_OUTPUTS})
        )
        GROUP BY ALL HAVING min(label) < max(label)
    )
"""

PREDICTION_LOG_AUDIT = f"""
    WITH counted AS (
        SELECT {TRAINING_KEY}, count(*) AS n_rows, sum(n_copies - 1)::BIGINT AS n_repeats,
            count(*) FILTER (logit IS NULL OR NOT isfinite(logit)) AS n_bad_logits,
            count(*) - count(listed.row_id) AS n_unmatched, bool_or(phase = 'test') AS has_closing
        FROM (SELECT *, count(*) AS n_copies FROM predictions GROUP BY ALL)
            LEFT JOIN {MANIFEST_ROWS} listed USING (label, row_id)
        GROUP BY ALL
    ), lost AS (
        SELECT {TRAINING_KEY}, sum(n_lost)::BIGINT AS n_lost_batches
        FROM (SELECT {PHASE_KEY}, max(batch_num) + 1 - count(DISTINCT batch_num) AS n_lost FROM predictions GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT {TRAINING_KEY}, n_rows, n_repeats, n_bad_logits, n_unmatched, n_lost_batches, has_closing
    FROM counted JOIN lost USING ({TRAINING_KEY})
"""
