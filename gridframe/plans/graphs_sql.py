"""DuckDB SQL reference queries for the jobs in `graphs` that can be expressed in SQL."""

from gridframe.plans.shared_sql import DISTANCES_CTE, PASSAGES_CTE

SOLVE_MAZES = f"""
WITH RECURSIVE {DISTANCES_CTE}
SELECT maze_id, best_moves IS NOT NULL AS solvable, best_moves AS n_moves,
    count(distance) AS n_reachable
FROM from_entrance JOIN best USING (maze_id) GROUP BY maze_id, best_moves
"""

ENTRANCE_DISTANCES = (
    f"WITH RECURSIVE {DISTANCES_CTE} SELECT maze_id, pos, distance FROM from_entrance"
)

REWARD_DETOURS = f"""
WITH RECURSIVE {DISTANCES_CTE}
SELECT maze_id, pos, there.distance + onward.distance AS via_moves,
    via_moves - best_moves AS extra_moves
FROM from_entrance there JOIN best USING (maze_id)
LEFT JOIN (FROM distances WHERE door = 4) onward USING (maze_id, pos)
WHERE role = 6
"""

JUNCTION_GRAPH = f"""
WITH RECURSIVE {PASSAGES_CTE},
exits AS (
    SELECT *, role IN (3, 4) OR count(*) OVER (PARTITION BY maze_id, pos) != 2 AS is_node
    FROM passages
),
trails AS (
    SELECT maze_id, pos AS from_pos, side, pos AS came_from, next_pos AS to_pos,
        1::BIGINT AS n_moves
    FROM exits WHERE is_node
    UNION ALL
    SELECT t.maze_id, from_pos, t.side, to_pos, next_pos, n_moves + 1
    FROM trails t JOIN exits e ON t.maze_id = e.maze_id AND to_pos = e.pos
    WHERE NOT is_node AND next_pos != came_from
)
SELECT t.maze_id, from_pos, t.side, to_pos, n_moves
FROM trails t SEMI JOIN (FROM exits WHERE is_node) e ON t.maze_id = e.maze_id AND to_pos = e.pos
"""
