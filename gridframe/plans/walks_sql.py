"""DuckDB reference queries for the results of the `walks` jobs."""

from gridframe.plans.shared_sql import (
    DISTANCES_CTE,
    FILES_CTE,
    MATCHED_WAYPOINTS_CTE,
    PASSAGES_CTE,
    PATHS_CTE,
)

_WALKS = f"""{PATHS_CTE},
traced_steps AS (
    SELECT w.* FROM accepted_steps w
    LEFT JOIN regular_squares s USING (maze_id, idx, row_no, col_no, border, role)
    QUALIFY bool_and(s.pos IS NOT NULL) OVER (PARTITION BY w.maze_id, w.path_id)
),
places AS (
    SELECT maze_id, path_id, step, n_waypoints, duration_us,
        row_number() OVER (PARTITION BY maze_id, path_id ORDER BY step, short DESC) - 1 AS seq,
        row_no - short * coalesce(sign(down), 0) AS row_no,
        col_no - short * coalesce(sign(across), 0) AS col_no
    FROM (
        SELECT *, unnest(range(coalesce(abs(down) + abs(across), 1)::BIGINT)) AS short
        FROM traced_steps)
),
walks AS (
    SELECT *, lag(pos) OVER (PARTITION BY maze_id, path_id ORDER BY seq) AS previous_pos
    FROM places JOIN regular_squares USING (maze_id, row_no, col_no)
),
traced AS (
    SELECT w.maze_id, path_id, max(seq) AS n_moves,
        count(*) FILTER (seq > 0 AND p.pos IS NULL) AS n_crossings,
        min(step) FILTER (seq > 0 AND p.pos IS NULL) AS first_crossing_step,
        n_crossings = 0 AS walkable, n_waypoints, duration_us
    FROM walks w LEFT JOIN passages p
        ON w.maze_id = p.maze_id AND w.previous_pos = p.pos AND w.pos = p.next_pos
    GROUP BY w.maze_id, path_id, n_waypoints, duration_us
)"""

FOREIGN_WAYPOINTS = (
    f"WITH {MATCHED_WAYPOINTS_CTE} SELECT * FROM matched WHERE reason IS NOT NULL"
)

EXPAND_PATH_WALKS = f"""
WITH {PASSAGES_CTE}, {_WALKS} SELECT maze_id, path_id, seq, step, pos, row_no, col_no FROM walks
"""

PATH_WALL_CROSSINGS = f"""
WITH {PASSAGES_CTE}, {_WALKS} SELECT * EXCLUDE (n_waypoints, duration_us) FROM traced
"""

PATH_ROLE_ENCOUNTERS = f"""
WITH {PASSAGES_CTE}, {_WALKS},
offered AS (SELECT maze_id, count(*) FILTER (role = 6) AS n FROM regular_squares GROUP BY maze_id)
SELECT maze_id, path_id,
    count(DISTINCT pos) FILTER (role = 1) AS n_fires,
    count(DISTINCT pos) FILTER (role = 2) AS n_bushes,
    count(DISTINCT pos) FILTER (role = 6) AS n_rewards,
    count(DISTINCT pos) FILTER (bit_count(border) = 3) AS n_dead_ends,
    n - n_rewards AS n_rewards_missed
FROM walks JOIN offered USING (maze_id) GROUP BY maze_id, path_id, n
"""

BEST_SOLUTIONS = f"""
WITH {PASSAGES_CTE}, {_WALKS}
SELECT maze_id,
    row_number() OVER (PARTITION BY maze_id ORDER BY n_moves, n_waypoints, path_id)::INT AS place,
    path_id, n_moves, n_waypoints
FROM traced WHERE walkable QUALIFY place <= 3
"""

SQUARE_TRAFFIC = f"""
WITH {PASSAGES_CTE}, {_WALKS},
solved AS (SELECT maze_id, count(*) AS n_walkable FROM traced WHERE walkable GROUP BY maze_id),
visits AS (
    SELECT maze_id, path_id, pos FROM walks JOIN traced USING (maze_id, path_id) WHERE walkable
)
SELECT maze_id, pos, row_no, col_no, count(path_id) AS n_visits,
    count(DISTINCT path_id) AS n_paths, n_paths / n_walkable AS path_share
FROM regular_squares JOIN solved USING (maze_id) LEFT JOIN visits USING (maze_id, pos)
GROUP BY maze_id, pos, row_no, col_no, n_walkable
"""

PATH_OPTIMALITY = f"""
WITH RECURSIVE {DISTANCES_CTE}, {_WALKS}
SELECT maze_id, path_id, n_moves, best_moves, n_moves - best_moves AS excess_moves,
    excess_moves = 0 AS optimal
FROM traced JOIN best USING (maze_id) WHERE walkable
"""

MEDIAN_SOLVING_TIMES = f"""
WITH {PASSAGES_CTE}, {_WALKS}
SELECT maze_id, median(duration_us / 1e6) FILTER (walkable AND duration_us > 0) AS observed_seconds
FROM valid LEFT JOIN traced USING (maze_id) WHERE is_regular GROUP BY maze_id
"""

CHECK_PATHS_AGAINST_SAVES = f"""
WITH {FILES_CTE}, {PATHS_CTE},
attempts AS (
    SELECT p.maze_id, p.path_id,
        last(file_id ORDER BY modified_at, file_id) FILTER (modified_at <= visited_at)
            AS then_file_id,
        last(file_id ORDER BY modified_at, file_id) AS now_file_id
    FROM paths p JOIN steps s USING (maze_id, path_id)
    LEFT JOIN files f ON f.maze_id = p.maze_id AND f.status = 'OK'
    WHERE p.status = 'OK' AND s.previous_step IS NULL GROUP BY p.maze_id, p.path_id
),
trials AS (
    FROM (
        SELECT DISTINCT maze_id, path_id, unnest([then_file_id, now_file_id]) AS file_id
        FROM attempts)
    JOIN steps USING (maze_id, path_id)
),
blocked AS (
    SELECT file_id, path_id FROM trials t JOIN file_squares s USING (file_id),
        (SELECT least(t.row_no, t.row_no - down) AS top,
            greatest(t.row_no, t.row_no - down) AS bottom,
            least(t.col_no, t.col_no - across) AS west,
            greatest(t.col_no, t.col_no - across) AS east)
    WHERE s.row_no BETWEEN top AND bottom AND s.col_no BETWEEN west AND east
        AND s.border & (if(s.row_no > top, 1, 0) + if(s.row_no < bottom, 2, 0)
            + if(s.col_no > west, 4, 0) + if(s.col_no < east, 8, 0)) != 0
),
verdicts AS (
    SELECT file_id, path_id,
        count(s.pos) = count(*) AND first(s.role ORDER BY step) = 3
            AND last(s.role ORDER BY step) = 4
            AND (file_id, path_id) NOT IN (FROM blocked) AS solves
    FROM trials LEFT JOIN file_squares s USING (file_id, row_no, col_no) GROUP BY file_id, path_id
)
SELECT a.*, earlier.solves AS solved_then, latest.solves AS solves_now
FROM attempts a
LEFT JOIN verdicts earlier ON earlier.file_id = then_file_id AND earlier.path_id = a.path_id
LEFT JOIN verdicts latest ON latest.file_id = now_file_id AND latest.path_id = a.path_id
"""
