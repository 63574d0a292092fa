"""Test that the maze models outperform simple baselines on held-out mazes."""

from random import Random

import numpy as np
import pytest

from gridframe.plans import models
from gridframe.plans.walks_sql import MEDIAN_SOLVING_TIMES
from tests.support.brute_force import find_shortest_route
from tests.support.mazes import SMALL_MAZE, random_maze
from tests.support.tables import (
    assert_same_rows,
    at_hour,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

SAMPLE_MAZES = [random_maze(Random(seed), 5, 4) for seed in range(12)]
SAMPLE_CELLS = [
    cell for maze_id, maze in enumerate(SAMPLE_MAZES) for cell in maze.cells(maze_id)
]


@pytest.fixture(scope="module")
def built_tables(tmp_path_factory):
    """Write mazes in three styles, with solving times of about one minute per move.

    The data includes unnormalised labels, nulls, duplicates and invalid rows.
    """
    rng = Random(0)
    openness_by_style = {"winding": 0, "looped": 0.1, "open": 0.6}
    maze_records = [{"maze_id": -1, "style": "open"}]
    cells = SMALL_MAZE.cells(-1)[1:]
    waypoints = []
    for maze_id, style in enumerate(list(openness_by_style) * 50):
        maze = random_maze(
            rng, rng.randint(5, 12), rng.randint(5, 12), openness_by_style[style]
        )
        label = rng.choice([style, style, f" {style.upper()} ", None])
        path = maze.waypoints(maze_id, 0, find_shortest_route(maze))
        path[0]["visited_at"] = rng.choice([at_hour(0)] * 8 + [at_hour(99), None])
        path[-1]["visited_at"] = at_hour(len(path) * rng.uniform(0.8, 1.2) / 60)
        maze_records.append({"maze_id": maze_id, "style": label})
        cells += maze.cells(maze_id)
        waypoints += path + path[:2]
    return write_tables(
        tmp_path_factory.mktemp("styles"),
        mazes=maze_records,
        maze_cells=cells + cells[::11],
        waypoints=waypoints,
    )


@pytest.fixture(params=["built_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_clustering_converges_with_low_within_cluster_variance(spark, tables):
    mazes_pdf = (
        models.maze_shape_clusters(spark, tables).toPandas().set_index("maze_id")
    )
    features = mazes_pdf.drop(columns="cluster_id").values
    centroids = mazes_pdf.groupby("cluster_id").mean()
    squared_distances = ((features[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == mazes_pdf.cluster_id).mean() >= 0.98
    within_cluster_sse = squared_distances[
        np.arange(len(mazes_pdf)), mazes_pdf.cluster_id
    ].sum()
    assert within_cluster_sse <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()


def test_clustering_converges_on_large_similar_mazes(spark, tmp_path):
    rng = Random(0)
    cells = [
        cell
        for maze_id in range(200)
        for cell in random_maze(rng, 50, 50).cells(maze_id)
    ]
    clusters_df = models.maze_shape_clusters(
        spark, write_tables(tmp_path, maze_cells=cells)
    )

    mazes_pdf = clusters_df.toPandas().set_index("maze_id")
    features = mazes_pdf.drop(columns="cluster_id").values
    centroids = mazes_pdf.groupby("cluster_id").mean()
    nearest_cluster_ids = (
        ((features[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == mazes_pdf.cluster_id).mean() >= 0.98


def test_identical_features_are_assigned_to_same_cluster(spark, tmp_path):
    tables = write_tables(
        tmp_path, maze_cells=SMALL_MAZE.cells(1) + SMALL_MAZE.turned().cells(2)
    )
    clusters_df = models.maze_shape_clusters(spark, tables)
    assert (
        collect_sorted_rows(clusters_df.drop("maze_id"))
        == [(6 / 12, 1 / 12, 2 / 12, 0)] * 2
    )


def test_style_classifier_halves_majority_class_baseline_error(spark, tables):
    mazes_pdf = models.maze_style_classifier(spark, tables).toPandas()
    labelled_pdf = mazes_pdf.dropna(subset="label")

    assert set(mazes_pdf.predicted_style) <= set(labelled_pdf.label)
    baseline_error = 1 - labelled_pdf.label.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted_style != labelled_pdf.label
    ).mean() <= baseline_error / 2


def test_style_classifier_has_no_target_leakage(spark, tmp_path):
    styles = ["  Winding ", " ", "", None]
    maze_records = [
        {"maze_id": maze_id, "style": style} for maze_id, style in enumerate(styles)
    ]
    tables = write_tables(tmp_path, maze_cells=SAMPLE_CELLS, mazes=maze_records)

    labelled_row, *unlabelled_rows = collect_sorted_rows(
        models.maze_style_classifier(spark, tables)
    )

    assert labelled_row == (0, "winding", None)
    assert {row[1:] for row in unlabelled_rows} == {(None, None), (None, "winding")}


def test_style_classifier_predicts_another_label_when_labels_are_unique(
    spark, tmp_path
):
    maze_records = [
        {"maze_id": maze_id, "style": f"style {maze_id}"} for maze_id in range(12)
    ]
    tables = write_tables(tmp_path, maze_cells=SAMPLE_CELLS, mazes=maze_records)

    predictions = dict(
        collect_sorted_rows(models.maze_style_classifier(spark, tables).drop("maze_id"))
    )

    assert len(predictions) == 12
    assert all(
        label != prediction and prediction in predictions
        for label, prediction in predictions.items()
    )


def test_style_classifier_handles_many_rare_labels(spark, tmp_path):
    duplicate_maze_cells = [
        cell for maze_id in range(100, 300) for cell in SMALL_MAZE.cells(maze_id)
    ]
    maze_records = [{"maze_id": n, "style": f"copy {n % 100}"} for n in range(100, 300)]
    maze_records += [
        {"maze_id": maze_id, "style": f"style {maze_id}"} for maze_id in range(12)
    ]
    tables = write_tables(
        tmp_path, maze_cells=SAMPLE_CELLS + duplicate_maze_cells, mazes=maze_records
    )

    predictions = collect_sorted_rows(
        models.maze_style_classifier(spark, tables), "predicted_style"
    )

    assert len(predictions) == 212 and (None,) not in predictions


def test_difficulty_model_beats_global_median_baseline(spark, tables):
    predictions_df = models.maze_difficulty_model(spark, tables)
    medians = run_sql(MEDIAN_SOLVING_TIMES, tables)
    assert_same_rows(
        collect_sorted_rows(predictions_df, "maze_id", "observed_seconds"),
        collect_sorted_rows(medians),
    )

    mazes_pdf = predictions_df.toPandas().set_index("maze_id")
    log_times = np.log(mazes_pdf.dropna())
    assert (mazes_pdf.predicted_seconds > 0).all()
    baseline_mae = (
        (log_times.observed_seconds - log_times.observed_seconds.median()).abs().mean()
    )
    assert (
        log_times.observed_seconds - log_times.predicted_seconds
    ).abs().mean() <= 0.85 * baseline_mae


def test_medians_match_sql_with_edge_case_times_and_hot_keys(limited, odd_tables):
    predictions_df = models.maze_difficulty_model(limited(250), odd_tables)
    medians = run_sql(MEDIAN_SOLVING_TIMES, odd_tables)
    assert_same_rows(
        collect_sorted_rows(predictions_df, "maze_id", "observed_seconds"),
        collect_sorted_rows(medians),
    )


def test_difficulty_model_has_no_target_leakage(spark, tmp_path):
    path = SAMPLE_MAZES[0].waypoints(0, 0, find_shortest_route(SAMPLE_MAZES[0]))
    path[0]["visited_at"], path[-1]["visited_at"] = at_hour(0), at_hour(1)
    tables = write_tables(tmp_path, maze_cells=SAMPLE_CELLS, waypoints=path)

    solved_row, *unsolved_rows = collect_sorted_rows(
        models.maze_difficulty_model(spark, tables)
    )

    assert solved_row == (0, 3600, None)
    assert {prediction and round(prediction) for *_, prediction in unsolved_rows} == {
        None,
        3600,
    }


@pytest.mark.parametrize(
    "job",
    [
        models.maze_shape_clusters,
        models.maze_style_classifier,
        models.maze_difficulty_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0
