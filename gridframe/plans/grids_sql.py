"""DuckDB SQL reference queries for the jobs in `grids`."""

from gridframe.plans.shared_sql import GRIDS_CTE, PASSAGES_CTE, SQUARES_CTE

GRID_SUMMARY = f"""
WITH {GRIDS_CTE}
SELECT maze_id, width, height,
    min(pos) FILTER (role = 3) AS entrance_pos, min(pos) FILTER (role = 4) AS exit_pos,
    count(*) AS n_squares,
    count(*) FILTER (border IN (5, 6, 9, 10)) AS n_corners,
    count(*) FILTER (bit_count(border) = 3) AS n_dead_ends,
    count(*) FILTER (bit_count(border) < 2) AS n_intersections,
    count(*) FILTER (border IN (3, 12, 15)) AS n_other
FROM valid_squares GROUP BY maze_id, width, height
"""

VALIDATE_GRIDS = f"""
WITH {GRIDS_CTE}
SELECT maze_id, coalesce(n_squares, 0) AS n_squares, coalesce(status, 'EMPTY') AS status
FROM grids FULL JOIN mazes USING (maze_id)
"""

ACCEPTED_SQUARES = f"""
WITH {GRIDS_CTE}
SELECT squares.* EXCLUDE (well_formed) FROM squares JOIN grids USING (maze_id) WHERE status = 'OK'
"""

CONFORM_CELLS = f"""
WITH {SQUARES_CTE}
SELECT maze_id, row_number() OVER (PARTITION BY maze_id ORDER BY s.pos) - 1 AS pos,
    s.pos AS source_pos, idx, row_no, col_no, border, role
FROM squares s QUALIFY well_formed
"""

REINDEX_GRIDS = f"""
WITH {GRIDS_CTE},
placed AS (
    SELECT *, row_no * width + col_no AS place FROM squares JOIN sizes USING (maze_id)
),
recoverable AS (
    SELECT maze_id FROM placed GROUP BY maze_id, area
    HAVING bool_and(well_formed AND row_no >= 0 AND col_no >= 0)
        AND count(*) = area AND count(DISTINCT place) = area
        AND count(*) FILTER (role = 3) = 1 AND count(*) FILTER (role = 4) = 1
        AND bool_or(pos != place OR idx != place)
)
SELECT maze_id, place::BIGINT AS pos, p.pos AS old_pos, idx AS old_idx, row_no, col_no, border, role
FROM placed p JOIN recoverable USING (maze_id)
"""

CHECK_INDICES = f"""
WITH {SQUARES_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY maze_id ORDER BY pos) - 1 AS place,
        pos != place OR idx IS DISTINCT FROM place AS wrong
    FROM squares
)
SELECT maze_id, count(*) FILTER (wrong) AS n_wrong, min(pos) FILTER (wrong) AS first_wrong_pos,
    if(n_wrong = 0, 'OK', 'WRONG_INDEX') AS status
FROM ranked GROUP BY maze_id
"""

CHECK_COORDINATES = f"""
WITH {GRIDS_CTE},
expected AS (SELECT maze_id, unnest(range(least(area, n_squares + 1)::BIGINT)) AS pos FROM sizes),
faults AS (
    SELECT maze_id, pos, 'MISSING_CELL' AS fault
    FROM expected ANTI JOIN squares USING (maze_id, pos)
    UNION ALL SELECT * FROM misplaced
)
SELECT maze_id, min(pos) AS bad_pos, coalesce(arg_min(fault, pos), 'OK') AS status
FROM sizes LEFT JOIN faults USING (maze_id) GROUP BY maze_id
"""

CHECK_ENTRANCE_EXIT = f"""
WITH {SQUARES_CTE}
SELECT maze_id, count(*) FILTER (role = 3) AS n_entrances, count(*) FILTER (role = 4) AS n_exits,
    if(n_entrances = 1, 'OK', 'ENTRANCE_COUNT') AS entrance_status,
    if(n_exits = 1, 'OK', 'EXIT_COUNT') AS exit_status
FROM squares GROUP BY maze_id
"""

GRID_DIMENSIONS = f"""
WITH {GRIDS_CTE}
SELECT maze_id, TRY_CAST(width AS BIGINT) AS width, TRY_CAST(height AS BIGINT) AS height, n_squares
FROM sizes
"""

GRID_ENDPOINTS = f"""
WITH {SQUARES_CTE},
firsts AS (
    SELECT * FROM squares QUALIFY row_number() OVER (PARTITION BY maze_id, role ORDER BY pos) = 1
)
SELECT maze_id, e.pos AS entrance_pos, e.row_no AS entrance_row, e.col_no AS entrance_col,
    x.pos AS exit_pos, x.row_no AS exit_row, x.col_no AS exit_col
FROM (SELECT DISTINCT maze_id FROM squares)
LEFT JOIN (FROM firsts WHERE role = 3) e USING (maze_id)
LEFT JOIN (FROM firsts WHERE role = 4) x USING (maze_id)
"""

ORDERED_SQUARES = f"""
WITH {SQUARES_CTE}
SELECT maze_id, list(struct_pack(pos, idx, row_no, col_no, border, role) ORDER BY pos) AS squares
FROM squares GROUP BY maze_id
"""

LOOKUP_CELLS = f"""
WITH {GRIDS_CTE},
wanted AS (
    SELECT DISTINCT probe_id, maze_id, if(i < 0, i::HUGEINT + n_squares, i) AS place
    FROM probes LEFT JOIN sizes USING (maze_id) WHERE path_id IS NULL
)
SELECT probe_id, pos IS NOT NULL AS found, pos, idx, row_no, col_no, border, role
FROM wanted w LEFT JOIN (FROM squares WHERE pos >= 0) s ON w.maze_id = s.maze_id AND place = pos
"""


def _build_squares_query(condition: str) -> str:
    return f"WITH {SQUARES_CTE} SELECT * EXCLUDE (well_formed) FROM squares WHERE {condition}"


CORNER_CELLS = _build_squares_query("border IN (1 + 4, 1 + 8, 2 + 4, 2 + 8)")
DEAD_END_CELLS = _build_squares_query(
    "border BETWEEN 0 AND 15 AND bit_count(border) = 3"
)
INTERSECTION_CELLS = _build_squares_query(
    "border BETWEEN 0 AND 15 AND bit_count(border) < 2"
)

ROLE_CLASS_CENSUS = f"""
WITH {SQUARES_CTE},
kinds AS (
    SELECT maze_id,
        ['NONE', 'FIRE', 'BUSH', 'ENTRANCE', 'EXIT', 'EXTERIOR', 'REWARD', 'WALL'][role + 1]
            AS name,
        CASE WHEN border IN (5, 6, 9, 10) THEN 'corner' WHEN bit_count(border) = 3 THEN 'dead_end'
             WHEN bit_count(border) < 2 THEN 'intersection' ELSE 'other' END AS class
    FROM squares WHERE well_formed
)
SELECT coalesce(name, 'ALL') AS role_name, coalesce(class, 'ALL') AS square_class,
    count(*) AS n_squares, count(DISTINCT maze_id) AS n_mazes
FROM kinds GROUP BY CUBE (name, class)
"""

ONE_SIDED_WALLS = f"""
WITH {PASSAGES_CTE}
SELECT maze_id, pos, side, next_pos AS neighbour_pos
FROM neighbours WHERE walled AND NOT walled_beyond
"""

REPAIR_ONE_SIDED_WALLS = f"""
WITH {PASSAGES_CTE},
mended AS (
    SELECT maze_id, pos, sum(if(walled OR walled_beyond, wall, 0))::INT AS walls
    FROM neighbours JOIN sides USING (side) GROUP BY maze_id, pos
)
SELECT maze_id, pos, idx, row_no, col_no, walls AS border, role, s.border AS old_border,
    walls != s.border AS changed
FROM regular_squares s JOIN mended USING (maze_id, pos)
"""

PERIMETER_GAPS = f"""
WITH {PASSAGES_CTE}
SELECT maze_id, pos, side, role IN (3, 4) AS is_door
FROM neighbours
WHERE role != 5 AND NOT walled AND (next_pos IS NULL OR (next_role = 5 AND NOT walled_beyond))
"""

# Represent each maze as the coordinates of its square centres and walls, in half-square units.
CONGRUENT_MAZES = f"""
WITH {PASSAGES_CTE},
points AS (
    SELECT maze_id, 2 * row_no + 1 - height AS y, 2 * col_no + 1 - width AS x, role AS mark
    FROM regular_squares
    UNION ALL
    SELECT maze_id, 2 * row_no + 1 - height + down / 2, 2 * col_no + 1 - width + across / 2, -1
    FROM outlooks WHERE border & wall != 0
),
turned AS (
    SELECT maze_id, sy, sx, swap,
        list_sort(list([if(swap, sx * x, sy * y), if(swap, sy * y, sx * x), mark])) AS layout
    FROM points, (VALUES (1), (-1)) a(sy), (VALUES (1), (-1)) b(sx),
        (VALUES (true), (false)) c(swap)
    GROUP BY maze_id, sy, sx, swap
),
forms AS (
    SELECT maze_id, min(layout) FILTER (sy = 1 AND sx = 1 AND NOT swap) AS upright,
        min(layout) AS shape
    FROM turned GROUP BY maze_id
)
SELECT maze_id, min(maze_id) OVER (PARTITION BY upright) AS identical_to,
    min(maze_id) OVER (PARTITION BY shape) AS congruent_to,
    count(*) OVER (PARTITION BY shape) AS n_congruent
FROM forms
"""
