"""The library's terms in DuckDB SQL, as common table expressions for the other `_sql` modules.

They state each definition row by row, as plainly as possible, and share no code with the jobs.
"""

SQUARES_CTE = """
squares AS (
    SELECT DISTINCT maze_id, pos, idx, row_no, col_no, border, coalesce(role, 0) AS role,
        coalesce(
            idx IS NOT NULL AND row_no IS NOT NULL AND col_no IS NOT NULL
            AND border BETWEEN 0 AND 15 AND coalesce(role, 0) BETWEEN 0 AND 7,
            false) AS well_formed
    FROM maze_cells
)"""

GRIDS_CTE = f"""{SQUARES_CTE},
sizes AS (
    SELECT maze_id, count(*) AS n_squares,
        max(col_no)::HUGEINT + 1 AS width, max(row_no)::HUGEINT + 1 AS height,
        CASE WHEN width > 0 AND height > 0 THEN width * height ELSE 0 END AS area
    FROM squares GROUP BY maze_id
),
misplaced AS (
    SELECT maze_id, pos,
        CASE WHEN row_no IS DISTINCT FROM pos // width THEN 'WRONG_ROW'
             WHEN col_no IS DISTINCT FROM pos % width THEN 'WRONG_COLUMN' END AS fault
    FROM squares JOIN sizes USING (maze_id)
    WHERE pos >= 0 AND pos < area AND fault IS NOT NULL
),
grids AS (
    SELECT maze_id, n_squares, width, height, area,
        CASE WHEN NOT bool_and(well_formed) THEN 'BAD_RECORD'
             WHEN bool_or(idx != pos OR pos < 0 OR pos >= n_squares) THEN 'WRONG_INDEX'
             WHEN count(fault) > 0 THEN first(fault ORDER BY pos) FILTER (fault IS NOT NULL)
             WHEN n_squares < area THEN 'MISSING_CELL'
             WHEN count(*) FILTER (role = 3) != 1 THEN 'ENTRANCE_COUNT'
             WHEN count(*) FILTER (role = 4) != 1 THEN 'EXIT_COUNT'
             ELSE 'OK' END AS status
    FROM squares JOIN sizes USING (maze_id) LEFT JOIN misplaced USING (maze_id, pos)
    GROUP BY maze_id, n_squares, width, height, area
),
valid AS (
    SELECT maze_id, n_squares, TRY_CAST(width AS BIGINT) AS width,
        TRY_CAST(height AS BIGINT) AS height, n_squares = area AS is_regular
    FROM grids WHERE status = 'OK' AND area > 0
),
valid_squares AS (SELECT * FROM squares JOIN valid USING (maze_id)),
regular_squares AS (SELECT * FROM valid_squares WHERE is_regular)"""

SIDES_CTE = """
sides (side, wall, facing_wall, down, across) AS (
    VALUES ('TOP', 1, 2, -1, 0), ('BOTTOM', 2, 1, 1, 0),
        ('LEFT', 4, 8, 0, -1), ('RIGHT', 8, 4, 0, 1)
)"""

PASSAGES_CTE = f"""{GRIDS_CTE}, {SIDES_CTE},
outlooks AS (
    SELECT *, row_no + down AS next_row, col_no + across AS next_col FROM regular_squares, sides
),
neighbours AS (
    SELECT a.maze_id, a.pos, a.role, a.side, b.pos AS next_pos, b.role AS next_role,
        a.border & a.wall != 0 AS walled, b.border & a.facing_wall != 0 AS walled_beyond
    FROM outlooks a LEFT JOIN regular_squares b
        ON a.maze_id = b.maze_id AND a.next_row = b.row_no AND a.next_col = b.col_no
),
passages AS (SELECT * FROM neighbours WHERE NOT walled AND NOT walled_beyond)"""

FILES_CTE = """
file_bytes AS (
    SELECT *, octet_length(content) AS n_bytes,
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(content), '..')] AS b
    FROM (SELECT DISTINCT * FROM maze_files)
),
headers AS (
    SELECT *,
        CASE WHEN b[1:4] != [77, 65, 90, 69] THEN 'BAD_MAGIC'
             WHEN n_bytes < 13 THEN 'SHORT_HEADER'
             WHEN b[5] != 1 THEN 'BAD_VERSION' ELSE 'OK' END AS header_status,
        b[6] + (b[7] << 8) + (b[8] << 16) + (b[9] << 24) AS header_width,
        b[10] + (b[11] << 8) + (b[12] << 16) + (b[13] << 24) AS header_height,
        header_width::HUGEINT * header_height AS declared
    FROM file_bytes
),
file_squares AS (
    SELECT file_id, maze_id, pos, pos // header_width AS row_no, pos % header_width AS col_no,
        (byte % 16)::INT AS border, (byte // 16)::INT AS role
    FROM (
        SELECT file_id, maze_id, header_width, declared,
            unnest(b) AS byte, generate_subscripts(b, 1) - 14 AS pos
        FROM headers WHERE header_status = 'OK')
    WHERE pos >= 0 AND pos < declared
),
loaded AS (
    SELECT file_id, count(*) AS n_squares, max(col_no) + 1 AS width, max(row_no) + 1 AS height,
        CASE WHEN max(role) > 7 THEN 'BAD_ROLE'
             WHEN n_squares < width * height THEN 'MISSING_CELL'
             WHEN count(*) FILTER (role = 3) != 1 THEN 'ENTRANCE_COUNT'
             WHEN count(*) FILTER (role = 4) != 1 THEN 'EXIT_COUNT' ELSE 'OK' END AS body_status
    FROM file_squares GROUP BY file_id
),
files AS (
    SELECT * EXCLUDE (b),
        if(header_status = 'OK', coalesce(body_status, 'EMPTY'), header_status) AS status
    FROM headers LEFT JOIN loaded USING (file_id)
),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY maze_id) AS n_saves FROM files WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY maze_id ORDER BY modified_at DESC, file_id DESC) = 1
)"""

# Aggregate over a maze's squares, grouped by its width and height.
FILE_CONTENT_EXPR = """
unhex(
    '4D415A4501'
    || printf('%02X%02X%02X%02X', width & 255, (width >> 8) & 255, (width >> 16) & 255, width >> 24)
    || printf(
        '%02X%02X%02X%02X', height & 255, (height >> 8) & 255, (height >> 16) & 255, height >> 24)
    || string_agg(printf('%02X', role * 16 + border), '' ORDER BY pos))"""

PATHS_CTE = """
steps AS (
    SELECT *, lag(step) OVER along AS previous_step,
        row_no::HUGEINT - lag(row_no) OVER along AS down,
        col_no::HUGEINT - lag(col_no) OVER along AS across,
        coalesce(down = 0 OR across = 0, false) AS aligned
    FROM (SELECT DISTINCT * REPLACE (coalesce(role, 0) AS role) FROM waypoints)
    WINDOW along AS (PARTITION BY maze_id, path_id ORDER BY step)
),
paths AS (
    SELECT maze_id, path_id, count(*) AS n_waypoints,
        first(role ORDER BY step) AS first_role, last(role ORDER BY step) AS last_role,
        min(step) FILTER (previous_step IS NOT NULL AND NOT aligned) AS jump_step,
        CASE WHEN first_role != 3 THEN 'BAD_START' WHEN last_role != 4 THEN 'BAD_END'
             WHEN jump_step IS NOT NULL THEN 'NOT_ALIGNED' ELSE 'OK' END AS status,
        CASE status WHEN 'BAD_START' THEN min(step) WHEN 'BAD_END' THEN max(step)
             ELSE jump_step END AS bad_step,
        bool_and(row_no IS NOT NULL AND col_no IS NOT NULL) AS located,
        last(epoch_us(visited_at) ORDER BY step) - first(epoch_us(visited_at) ORDER BY step)
            AS duration_us
    FROM steps GROUP BY maze_id, path_id
),
accepted_steps AS (
    SELECT * FROM steps JOIN paths USING (maze_id, path_id) WHERE status = 'OK' AND located
)"""

MATCHED_WAYPOINTS_CTE = f"""{SQUARES_CTE}, {PATHS_CTE},
matched AS (
    SELECT w.maze_id, w.path_id, w.step,
        CASE WHEN w.maze_id NOT IN (SELECT maze_id FROM squares) THEN 'UNKNOWN_MAZE'
             WHEN s.pos IS NULL THEN 'NO_SUCH_SQUARE'
             WHEN NOT coalesce(w.row_no = s.row_no AND w.col_no = s.col_no, false)
                THEN 'WRONG_PLACE'
             WHEN NOT coalesce(w.border = s.border, false) THEN 'WRONG_BORDER'
             WHEN w.role != s.role THEN 'WRONG_ROLE' END AS reason
    FROM steps w LEFT JOIN squares s ON w.maze_id = s.maze_id AND w.idx = s.pos
)"""

# Recursive. The fewest moves from each maze's entrance (door 3) and exit (door 4).
DISTANCES_CTE = f"""{PASSAGES_CTE},
distances (maze_id, door, pos, distance) USING KEY (maze_id, door, pos) AS (
    SELECT maze_id, role, pos, 0::BIGINT FROM regular_squares WHERE role IN (3, 4)
    UNION ALL
    SELECT DISTINCT p.maze_id, d.door, p.next_pos, d.distance + 1
    FROM distances d JOIN passages p USING (maze_id, pos)
    ANTI JOIN recurring.distances seen
        ON seen.maze_id = p.maze_id AND seen.door = d.door AND seen.pos = p.next_pos
),
from_entrance AS (
    SELECT * FROM regular_squares LEFT JOIN (FROM distances WHERE door = 3) USING (maze_id, pos)
),
best AS (SELECT maze_id, distance AS best_moves FROM from_entrance WHERE role = 4)"""

# The names that are plain paths, and the folders that any name has on its way.
FILE_NAMES_CTE = r"""
name_parts AS (SELECT DISTINCT file_name, string_split(file_name, '/') AS parts FROM maze_files),
plain_names AS (
    SELECT file_name FROM name_parts
    WHERE strlen(file_name) <= 1000 AND NOT regexp_matches(file_name, '[\x00-\x1f\x7f:\\]')
        AND len([1 FOR part IN parts IF part IN ('', '.', '..') OR strlen(part) > 200]) = 0
),
folders AS (
    SELECT unnest([array_to_string(parts[:n], '/') FOR n IN range(1, len(parts))]) FROM name_parts
)"""
