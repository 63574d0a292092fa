"""Check that approximate aggregation jobs stay within their documented error bounds."""

import pytest

from gridframe.plans import paths, paths_sql
from tests.support.tables import collect_sorted_rows, run_sql

SCENARIOS = [("sample_tables", 100_000), ("odd_tables", 16), ("empty_tables", 16)]


@pytest.mark.parametrize(("tables", "max_group_rows"), SCENARIOS)
def test_length_quantile_rank_error_is_within_half_percent(
    request, limited, tables, max_group_rows
):
    tables = request.getfixturevalue(tables)
    lengths_by_status = dict(
        collect_sorted_rows(run_sql(paths_sql.PATH_LENGTHS_BY_STATUS, tables))
    )

    estimates = collect_sorted_rows(
        paths.approx_path_length_quantiles(limited(max_group_rows), tables)
    )

    assert [row[:2] for row in estimates] == [
        (status, pct) for status in lengths_by_status for pct in (50, 90, 99)
    ]
    for status, pct, n_paths, estimate in estimates:
        lengths = lengths_by_status[status]
        assert n_paths == len(lengths) and estimate in lengths
        assert 100 * sum(length < estimate for length in lengths) / n_paths <= pct + 0.5
        assert (
            100 * sum(length <= estimate for length in lengths) / n_paths >= pct - 0.5
        )


@pytest.mark.parametrize(("tables", "max_group_rows"), SCENARIOS)
def test_route_fingerprints_do_not_collide(request, limited, tables, max_group_rows):
    tables = request.getfixturevalue(tables)
    estimates_df = paths.approx_distinct_routes(limited(max_group_rows), tables)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        run_sql(paths_sql.EXACT_DISTINCT_ROUTES, tables)
    )
