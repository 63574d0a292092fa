"""DuckDB SQL reference queries for the jobs in `files`."""

from gridframe.plans.shared_sql import (
    FILE_CONTENT_EXPR,
    FILES_CTE,
    GRIDS_CTE,
    FILE_NAMES_CTE,
)

LOAD_GRIDS = f"""
WITH {FILES_CTE}
SELECT file_id, maze_id, status, if(status = 'OK', width, NULL) AS width,
    if(status = 'OK', height, NULL) AS height, if(status = 'OK', n_squares, NULL) AS n_squares
FROM files
"""

SCAN_GRID_HEADERS = f"""
WITH {FILES_CTE}
SELECT file_id, maze_id, file_name, n_bytes, if(whole, b[5], NULL)::INT AS format_version,
    if(whole, header_width, NULL) AS width, if(whole, header_height, NULL) AS height,
    header_status AS status
FROM (SELECT *, header_status IN ('OK', 'BAD_VERSION') AS whole FROM headers)
"""

SCAN_GRID_CELLS = f"""
WITH {FILES_CTE}
SELECT * FROM file_squares QUALIFY max(role) OVER (PARTITION BY file_id) <= 7
"""

HEADER_SIZE_AUDIT = f"""
WITH {FILES_CTE}
SELECT file_id, maze_id, declared::DECIMAL(20, 0) AS declared_squares, n_bytes - 13 AS stored_bytes,
    if(stored_bytes < declared, 'SHORT_BODY', 'TRAILING_BYTES') AS finding,
    status = 'OK' AS accepted
FROM files WHERE header_status = 'OK' AND stored_bytes != declared
"""

FILE_VERSION_CHANGES = f"""
WITH {FILES_CTE},
pairs AS (
    SELECT file_id, maze_id,
        lag(file_id) OVER (PARTITION BY maze_id ORDER BY modified_at, file_id) AS previous_file_id
    FROM files WHERE status = 'OK' QUALIFY previous_file_id IS NOT NULL
),
earlier AS (
    SELECT p.file_id, row_no, col_no, border, role
    FROM pairs p JOIN file_squares s ON p.previous_file_id = s.file_id
),
changes AS (
    SELECT file_id, count(*) FILTER (a.role IS NULL) AS n_added,
        count(*) FILTER (b.role IS NULL) AS n_removed,
        count(*) FILTER (a.border != b.border) AS n_border_changes,
        count(*) FILTER (a.role != b.role) AS n_role_changes
    FROM earlier a FULL JOIN file_squares b USING (file_id, row_no, col_no) GROUP BY file_id
)
SELECT * FROM pairs JOIN changes USING (file_id)
"""

RECONCILE_FILES_WITH_CELLS = f"""
WITH {FILES_CTE}, {GRIDS_CTE},
differences AS (
    SELECT file_id, count(*) FILTER (f.border != c.border OR f.role != c.role) AS n
    FROM file_squares f JOIN regular_squares c USING (maze_id, pos) GROUP BY file_id
)
SELECT maze_id, file_id,
    CASE WHEN file_id IS NULL THEN 'CELLS_ONLY' WHEN c.width IS NULL THEN 'FILE_ONLY'
         WHEN f.width != c.width OR f.height != c.height THEN 'RESIZED'
         WHEN n > 0 THEN 'CHANGED' ELSE 'SAME' END AS verdict,
    if(verdict IN ('CHANGED', 'SAME'), n, NULL) AS n_different
FROM newest f FULL JOIN (FROM valid WHERE is_regular) c USING (maze_id)
LEFT JOIN differences USING (file_id)
"""

ENCODE_GRIDS = f"""
WITH {GRIDS_CTE}
SELECT maze_id, {FILE_CONTENT_EXPR} AS content FROM valid_squares GROUP BY maze_id, width, height
"""

WRITE_GRIDS = f"""
SELECT maze_id, maze_id || '.maze' AS file_name, octet_length(content) AS n_bytes,
    sha256(content) AS sha256
FROM ({ENCODE_GRIDS})
"""

REPACK_MAZE_FILES = f"""
WITH {FILES_CTE},
repacked AS (
    SELECT file_id, {FILE_CONTENT_EXPR} AS new_content
    FROM file_squares JOIN loaded USING (file_id) GROUP BY file_id, width, height
)
SELECT file_id, maze_id, n_bytes AS old_bytes, octet_length(new_content) AS new_bytes,
    sha256(new_content) AS sha256, new_content != content AS changed
FROM files JOIN repacked USING (file_id) WHERE status = 'OK'
"""

UPSERT_MAZE_STORE = f"""
WITH {FILES_CTE}, {GRIDS_CTE},
store AS (
    SELECT maze_id, file_id, pos, border, role FROM file_squares SEMI JOIN newest USING (file_id)
    UNION ALL
    SELECT maze_id, NULL, pos, border, role FROM valid_squares ANTI JOIN newest USING (maze_id)
)
SELECT maze_id, file_id,
    CASE WHEN file_id IS NULL THEN 'KEPT'
         WHEN maze_id IN (SELECT maze_id FROM valid) THEN 'REPLACED' ELSE 'ADDED' END AS outcome,
    count(*) AS n_squares, sum((pos + 1) * (role * 16 + border))::BIGINT AS checksum
FROM store GROUP BY maze_id, file_id
"""

RESUME_FILE_INGEST = f"""
WITH {FILES_CTE}
SELECT make_timestamp(epoch_us(modified_at))::DATE AS drop_day, count(*) AS n_files,
    count(*) FILTER (status = 'OK') AS n_accepted, count(*) FILTER (status != 'OK') AS n_rejected,
    sum(if(status = 'OK', n_squares, 0))::BIGINT AS n_squares
FROM files GROUP BY drop_day
"""

EXPORT_NAMED_MAZES = f"""
WITH {FILE_NAMES_CTE},
orders AS (
    SELECT file_id, maze_id, file_name, modified_at, content,
        CASE WHEN content IS NULL THEN 'NO_VALID_MAZE'
             WHEN file_name NOT IN (FROM plain_names) OR file_name IN (FROM folders)
                OR file_name || '.svg' IN (FROM folders) THEN 'BAD_NAME' END AS fault
    FROM (SELECT DISTINCT * EXCLUDE (content) FROM maze_files)
    LEFT JOIN ({ENCODE_GRIDS}) USING (maze_id)
),
ranked AS (
    SELECT *, row_number() OVER rivals AS age FROM orders
    WINDOW rivals AS (PARTITION BY file_name, fault ORDER BY modified_at DESC, file_id DESC)
)
SELECT file_id, maze_id, file_name, coalesce(fault, if(age = 1, 'WRITTEN', 'SUPERSEDED')) AS status,
    if(status = 'WRITTEN', octet_length(content), NULL) AS n_bytes,
    if(status = 'WRITTEN', sha256(content), NULL) AS sha256
FROM ranked
"""

NEAR_DUPLICATE_MAZES = f"""
WITH RECURSIVE {FILES_CTE},
saves AS (
    SELECT file_id, any_value(files.maze_id) AS maze_id, width, height,
        string_agg(chr(role * 16 + border), '' ORDER BY pos) AS body
    FROM files JOIN file_squares USING (file_id) WHERE status = 'OK' GROUP BY file_id, width, height
),
near AS (
    SELECT a.file_id AS one, b.file_id AS other FROM saves a JOIN saves b USING (width, height)
    WHERE hamming(a.body, b.body) <= least(6, width * height // 10)
),
reach AS (
    SELECT file_id, file_id AS reached FROM saves
    UNION SELECT file_id, other FROM reach JOIN near ON reached = one
)
SELECT file_id, maze_id, width, height, group_id, count(*) OVER whole AS n_files,
    count(DISTINCT maze_id) OVER whole AS n_mazes
FROM saves JOIN (SELECT file_id, min(reached) AS group_id FROM reach GROUP BY ALL) USING (file_id)
WINDOW whole AS (PARTITION BY group_id)
"""
