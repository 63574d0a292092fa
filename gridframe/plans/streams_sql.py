"""DuckDB reference queries for the results of the `streams` jobs once all input is processed."""

from gridframe.plans.shared_sql import (
    FILES_CTE,
    GRIDS_CTE,
    MATCHED_WAYPOINTS_CTE,
    PATHS_CTE,
)

STREAM_LOAD_GRIDS = f"""
WITH {FILES_CTE}
SELECT status, count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes,
    sum(if(status = 'OK', n_squares, 0))::BIGINT AS n_squares
FROM files GROUP BY status
"""

STREAM_CURRENT_MAZES = f"""
WITH {FILES_CTE} SELECT maze_id, file_id, modified_at, width, height, n_saves FROM newest
"""

STREAM_VALIDATE_GRIDS = f"WITH {GRIDS_CTE} SELECT maze_id, n_squares, status FROM grids"

STREAM_VALIDATE_PATHS = (
    f"WITH {PATHS_CTE} SELECT maze_id, path_id, n_waypoints, status FROM paths"
)

STREAM_FOREIGN_WAYPOINTS = f"""
WITH {MATCHED_WAYPOINTS_CTE}
SELECT maze_id, count(*) AS n_waypoints, count(reason) AS n_foreign,
    count(DISTINCT path_id) FILTER (reason IS NOT NULL) AS n_foreign_paths
FROM matched GROUP BY maze_id
"""

STREAM_HOURLY_ACTIVITY = """
SELECT maze_id, to_timestamp(floor(epoch(visited_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_waypoints, count(DISTINCT path_id) AS n_paths,
    count(*) FILTER (role = 3) AS n_at_entrance, count(*) FILTER (role = 4) AS n_at_exit
FROM (SELECT DISTINCT * FROM waypoints) WHERE visited_at IS NOT NULL GROUP BY maze_id, hour_start
"""
