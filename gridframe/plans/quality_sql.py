"""DuckDB SQL reference query for the job in `quality`."""

from gridframe.plans.files_sql import LOAD_GRIDS
from gridframe.plans.grids_sql import VALIDATE_GRIDS
from gridframe.plans.paths_sql import VALIDATE_PATHS

CORPUS_QUALITY_REPORT = f"""
WITH things AS (
    SELECT 'file' AS kind, status FROM ({LOAD_GRIDS})
    UNION ALL SELECT 'maze', status FROM ({VALIDATE_GRIDS})
    UNION ALL SELECT 'path', status FROM ({VALIDATE_PATHS})
)
SELECT kind, status, count(*) AS n, n / sum(n) OVER (PARTITION BY kind) AS share
FROM things GROUP BY kind, status
"""
