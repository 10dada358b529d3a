"""DuckDB reference queries for the image jobs that do not decode images."""

from evenkeel.plans.shared_sql import CLASS_COUNTS, POOL_TARGETS

_FOLDER = "/mnt/store/study/data/images/set_a/0_0/"

CLASS_FOLDER_SAMPLES = f"""
    SELECT file_path, parts[1] AS split_name, parts[2] AS class_name,
        (dense_rank() OVER (PARTITION BY parts[1] ORDER BY parts[2]) - 1)::INT AS label,
        octet_length(content) AS n_bytes
    FROM (SELECT *, string_split(substr(file_path, {len(_FOLDER) + 1}), '/') AS parts FROM image_files)
    WHERE starts_with(file_path, '{_FOLDER}') AND len(parts) >= 3 AND parts[1] IN ('train', 'val', 'test')
        AND parts[2] != '' AND regexp_matches(lower(parts[-1]), '[.](jpe?g|png|ppm|bmp|pgm|tiff?|webp)$')
"""

BROKEN_IMAGE_LINKS = f"""
    SELECT target_path AS file_path, 'missing' AS problem, {CLASS_COUNTS}
    FROM {POOL_TARGETS} ANTI JOIN image_files ON target_path = file_path
    WHERE target_path IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT file_path, 'unused', 0, 0
    FROM image_files ANTI JOIN {POOL_TARGETS} ON target_path = file_path
    WHERE starts_with(file_path, '{_FOLDER}')
"""
