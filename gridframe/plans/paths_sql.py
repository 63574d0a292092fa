"""DuckDB SQL reference queries for the jobs in `paths`."""

from gridframe.plans.shared_sql import PATHS_CTE

VALIDATE_PATHS = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id, coalesce(status, 'EMPTY') AS status, bad_step
FROM paths FULL JOIN (SELECT DISTINCT * FROM solutions) USING (maze_id, path_id)
"""

CHECK_PATH_ENDPOINTS = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id, first_role, last_role, if(status = 'NOT_ALIGNED', 'OK', status) AS status
FROM paths
"""

CHECK_PATH_STEPS = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id, step, previous_step, aligned FROM steps WHERE previous_step IS NOT NULL
"""

PATH_LENGTHS = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id, coalesce(n_waypoints, 0) AS n_waypoints
FROM paths FULL JOIN (SELECT DISTINCT * FROM solutions) USING (maze_id, path_id)
"""

ORDERED_WAYPOINTS = f"""
WITH {PATHS_CTE}
SELECT maze_id, path_id,
    list(struct_pack(step, idx, row_no, col_no, border, role) ORDER BY step) AS squares
FROM steps GROUP BY maze_id, path_id
"""

LOOKUP_PATH_STEPS = f"""
WITH {PATHS_CTE},
wanted AS (
    SELECT DISTINCT probe_id, maze_id, path_id, if(i < 0, i::HUGEINT + n_waypoints, i) AS place
    FROM probes LEFT JOIN paths USING (maze_id, path_id) WHERE path_id IS NOT NULL
)
SELECT probe_id, step IS NOT NULL AS found, step, idx, row_no, col_no, border, role
FROM wanted w LEFT JOIN (FROM steps WHERE step >= 0) s
    ON w.maze_id = s.maze_id AND w.path_id = s.path_id AND place = step
"""

PATH_TRAVEL_STATS = f"""
WITH {PATHS_CTE},
bends AS (
    SELECT maze_id, path_id, step,
        sign(down) * lag(sign(down)) OVER along + sign(across) * lag(sign(across)) OVER along
            AS cosine
    FROM accepted_steps WHERE down != 0 OR across != 0
    WINDOW along AS (PARTITION BY maze_id, path_id ORDER BY step)
)
SELECT maze_id, path_id, TRY_CAST(sum(abs(down) + abs(across)) AS BIGINT) AS distance,
    count(*) FILTER (down = 0 AND across = 0) AS n_pauses, count(*) FILTER (cosine = 0) AS n_turns,
    count(*) FILTER (cosine = -1) AS n_reversals, duration_us
FROM accepted_steps LEFT JOIN bends USING (maze_id, path_id, step)
GROUP BY maze_id, path_id, duration_us
"""

SIMPLIFY_PATHS = f"""
WITH {PATHS_CTE},
kept AS (
    SELECT *, 2 * sign(down) + sign(across) AS way
    FROM accepted_steps WHERE previous_step IS NULL OR way != 0
    QUALIFY coalesce(way != lead(way) OVER (PARTITION BY maze_id, path_id ORDER BY step), true)
)
SELECT maze_id, path_id,
    row_number() OVER (PARTITION BY maze_id, path_id ORDER BY step) - 1 AS new_step,
    step, row_no, col_no
FROM kept
"""

EXACT_DISTINCT_ROUTES = f"""
WITH {PATHS_CTE},
routes AS (
    SELECT maze_id, string_agg(concat(row_no, ',', col_no), ' ' ORDER BY step) AS route
    FROM steps GROUP BY maze_id, path_id
)
SELECT maze_id, count(*) AS n_paths, count(DISTINCT route) AS n_routes FROM routes GROUP BY maze_id
"""

PATH_LENGTHS_BY_STATUS = f"""
WITH {PATHS_CTE}
SELECT status, list(n_waypoints ORDER BY n_waypoints) AS lengths FROM paths GROUP BY ALL
"""
