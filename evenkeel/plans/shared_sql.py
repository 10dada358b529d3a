"""DuckDB SQL fragments shared by the reference queries. They favour readability over scalability."""

MANIFEST_ROWS = """(
    SELECT 1 AS label, * FROM case_manifest UNION ALL BY NAME SELECT 0 AS label, * FROM control_manifest
)"""

HAS_MASKS = "masked_factors IS NOT NULL AND masked_png_paths IS NOT NULL"
IN_TUNING = "(label = 1 OR coalesce(include_in_tuning, 0) = 1)"
POOL = f"(SELECT * FROM {MANIFEST_ROWS} WHERE {IN_TUNING} AND {HAS_MASKS} AND assigned_split IN ('train', 'val', 'test'))"

LEVEL_COLUMNS = """* REPLACE (
    coalesce(tissueden::VARCHAR, 'nan') AS tissueden, coalesce(view_position, 'nan') AS view_position,
    coalesce(ethnicity, 'nan') AS ethnicity, coalesce(race, 'nan') AS race
)"""
MANIFEST_LEVELS = f"(SELECT {LEVEL_COLUMNS} FROM {MANIFEST_ROWS})"
POOL_LEVELS = f"(SELECT {LEVEL_COLUMNS} FROM {POOL})"

UNPIVOT_MATCHING_FEATURES = """unnest(['tissueden', 'view_position', 'race']) AS feature,
    unnest([tissueden::VARCHAR, view_position, race]) AS level"""
UNPIVOT_ALL_FEATURES = """unnest(['tissueden', 'view_position', 'ethnicity', 'race']) AS feature,
    unnest([tissueden::VARCHAR, view_position, ethnicity, race]) AS level"""

CLASS_COUNTS = (
    "count(*) FILTER (label = 1) AS n_cases, count(*) FILTER (label = 0) AS n_controls"
)
POOL_STRATA = f"(SELECT assigned_split, tissueden, view_position, race, {CLASS_COUNTS} FROM {POOL_LEVELS} GROUP BY ALL)"

MASK_FACTORS = r"string_split(regexp_replace(masked_factors, '[\[\] ]', '', 'g'), ',')"
MASK_PATHS = "string_split(masked_png_paths, '$')"
RELOCATED_PATH = """CASE WHEN contains(path, '/data/images')
    THEN '/mnt/store/study' || substr(path, strpos(path, '/data/images')) ELSE path END"""
POOL_TARGETS = f"""(
    SELECT *, {RELOCATED_PATH} AS target_path FROM (SELECT *, {MASK_PATHS}[list_position({MASK_FACTORS}, '0.0')] AS path FROM {POOL})
)"""

TRAINING_KEY = "model_name, run_num, boot_num"
PHASE_KEY = f"{TRAINING_KEY}, epoch, phase"

ROW_LOSS = "greatest(logit::DOUBLE, 0) - logit::DOUBLE * label + ln(1 + exp(-abs(logit::DOUBLE)))"
VALID_OUTPUTS = f"(SELECT DISTINCT *, {ROW_LOSS} AS row_loss FROM predictions WHERE isfinite(logit))"
FINAL_OUTPUTS = f"(SELECT * FROM {VALID_OUTPUTS} WHERE phase = 'test')"

CONFUSION_COUNTS = """count(*) FILTER (label = 1 AND logit > 0) AS tp, count(*) FILTER (label = 0 AND logit > 0) AS fp,
    count(*) FILTER (label = 1 AND logit <= 0) AS fn, count(*) FILTER (label = 0 AND logit <= 0) AS tn"""
ACCURACY = "(tp + tn) / (tp + fp + fn + tn) AS acc"
PRECISION_RECALL_F1 = """coalesce(tp / nullif(tp + fp, 0), 0) AS prec, coalesce(tp / nullif(tp + fn, 0), 0) AS rec,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

HEAD_SCORES = """(
    SELECT head.model_name, png_path,
        CASE WHEN len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16
            THEN list_sum(list_transform(range(1, 17), lambda i: head.weights[i] * features[i]::DOUBLE)) + head.bias
        END AS logit
    FROM (SELECT *, unnest((SELECT list(model_heads) FROM model_heads)) AS head FROM image_features)
)"""


def group_metrics_sql(relation: str, group_cols: str) -> str:
    """Build a subquery for per-group class counts, confusion counts, mean loss and AUROC (from mid-ranks)."""
    window = f"OVER (PARTITION BY {group_cols} ORDER BY logit)"
    return f"""(
        SELECT *, (rank_sum - n_cases * (n_cases + 1) / 2) / nullif(n_cases * n_controls, 0) AS auc
        FROM (
            SELECT {group_cols}, {CLASS_COUNTS}, {CONFUSION_COUNTS}, avg({ROW_LOSS}) AS mean_loss, sum(mid_rank * label) AS rank_sum
            FROM (SELECT *, (rank() {window} + count(*) {window}) / 2 AS mid_rank FROM {relation})
            GROUP BY {group_cols}
        )
    )"""
