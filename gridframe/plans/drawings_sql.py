"""DuckDB SQL reference queries for the jobs in `drawings`."""

from gridframe.plans.shared_sql import (
    FILES_CTE,
    GRIDS_CTE,
    PATHS_CTE,
    SIDES_CTE,
    SQUARES_CTE,
)

DRAW_REQUESTED_GRIDS = f"""
WITH {GRIDS_CTE},
walls AS (
    SELECT maze_id, width AS maze_width, height AS maze_height, sum(bit_count(border)) AS n_walls
    FROM valid_squares GROUP BY ALL
),
orders AS (
    SELECT DISTINCT request_id, maze_id, n_walls, coalesce(square_size, 50) AS size,
        coalesce(width, maze_width) AS n_cols, coalesce(height, maze_height) AS n_rows,
        CASE WHEN n_walls IS NULL THEN 'NO_VALID_MAZE'
             WHEN least(width, height, square_size, grid_line_width) <= 0
                OR NOT isfinite(grid_line_width) THEN 'BAD_SETTING' ELSE 'OK' END AS status
    FROM draw_requests LEFT JOIN walls USING (maze_id)
)
SELECT request_id, maze_id, status,
    if(status = 'OK', n_cols * size, NULL) AS canvas_width,
    if(status = 'OK', n_rows * size, NULL) AS canvas_height,
    if(status = 'OK', n_cols + n_rows + 2, NULL) AS n_grid_lines,
    (n_grid_lines + n_walls + 4)::BIGINT AS n_elements
FROM orders
"""

DRAW_MAZE_FILES = f"""
WITH {FILES_CTE},
walls AS (SELECT file_id, sum(bit_count(border))::BIGINT AS n_walls FROM file_squares GROUP BY ALL)
SELECT maze_id, file_id, 50 * width AS canvas_width, 50 * height AS canvas_height, n_walls,
    width + height + 2 + n_walls + 4 AS n_elements
FROM newest JOIN walls USING (file_id)
"""

GRID_LINES = f"""
WITH {GRIDS_CTE},
lines AS (
    SELECT maze_id, r AS seq, 0 AS x1, 50 * r AS y1, 50 * width AS x2, 50 * r AS y2
    FROM (SELECT *, unnest(range(height + 1)) AS r FROM valid)
    UNION ALL
    SELECT maze_id, height + 1 + c, 50 * c, 0, 50 * c, 50 * height
    FROM (SELECT *, unnest(range(width + 1)) AS c FROM valid)
)
SELECT *, 'gray' AS stroke, 0.5::DOUBLE AS stroke_width FROM lines
"""

WALL_SEGMENTS = f"""
WITH {SQUARES_CTE}, {SIDES_CTE},
placed AS (
    SELECT *, TRY(50 * col_no) AS x, TRY(50 * row_no) AS y FROM squares WHERE well_formed
)
SELECT maze_id, pos, side,
    TRY(x + if(side = 'RIGHT', 50, 0)) AS x1, TRY(y + if(side = 'BOTTOM', 50, 0)) AS y1,
    TRY(x + if(side = 'LEFT', 0, 50)) AS x2, TRY(y + if(side = 'TOP', 0, 50)) AS y2,
    'black' AS stroke, 2::DOUBLE AS stroke_width
FROM placed JOIN sides ON border & wall != 0
"""

ROLE_MARKERS = f"""
WITH {SQUARES_CTE}
SELECT maze_id, pos, TRY(50 * col_no) AS x, TRY(50 * row_no) AS y, 50 AS box_size,
    0.3::DOUBLE AS opacity, if(role = 3, 'green', 'red') AS fill, if(role = 3, 'E', 'X') AS label,
    x + 25::DOUBLE AS label_x, y + 50 / 1.5::DOUBLE AS label_y
FROM squares WHERE well_formed AND role IN (3, 4)
"""

MERGED_WALL_RUNS = f"""
WITH {GRIDS_CTE},
units AS (
    SELECT DISTINCT maze_id, x1, y1, x2, y2, y1 = y2 AS flat, if(flat, y1, x1) AS line
    FROM ({WALL_SEGMENTS}) SEMI JOIN regular_squares USING (maze_id)
),
runs AS (
    SELECT *,
        x1 + y1 - 50 * row_number() OVER (PARTITION BY maze_id, flat, line ORDER BY x1, y1) AS run
    FROM units
)
SELECT maze_id, min(x1) AS x1, min(y1) AS y1, max(x2) AS x2, max(y2) AS y2, count(*) AS n_sides
FROM runs GROUP BY maze_id, flat, line, run
"""

SOLUTION_POLYLINES = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id, count(*) AS n_points,
    string_agg((50::HUGEINT * col_no + 25) || ',' || (50::HUGEINT * row_no + 25), ' ' ORDER BY step)
        AS points
FROM accepted_steps GROUP BY maze_id, path_id
"""
