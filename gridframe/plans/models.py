"""Jobs that train models on heart exams and maze layouts, and score every row."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators.layouts import Layouts, regular_layouts
from gridframe.operators.learning import cross_fitting, heart_models, maze_models
from gridframe.operators.tiles import build_tiles
from gridframe.operators.walks import Walks
from gridframe.runtime import resolve_output_folder
from gridframe.sources.tables import read_table, write_tables


def _read_layouts(spark: SparkSession, tables_dir: str) -> Layouts:
    return regular_layouts(read_table(spark, tables_dir, "maze_cells"))


def heart_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled exams and predict each complete exam's positive-outcome probability."""
    return heart_models.predict_risk_scores(
        read_table(spark, tables_dir, "heart_exams")
    )


def heart_model_comparison(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a linear and a tree-based outcome classifier by five-fold cross-validation.

    Writes accuracy and ROC AUC per model and fold to the `metrics` table.
    """
    predictions_df = heart_models.compare_models(
        read_table(spark, tables_dir, "heart_exams")
    )
    metrics_df = cross_fitting.binary_metrics(predictions_df, ["model", "fold"])
    write_tables(resolve_output_folder(spark, output_dir), metrics=metrics_df)
    return predictions_df


def maze_shape_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign mazes to five clusters by their share of corners, dead ends and intersections."""
    return maze_models.cluster_by_shape(
        _read_layouts(spark, tables_dir).strips, n_clusters=5
    )


def maze_style_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on curated style labels to classify unlabelled mazes and detect likely mislabels."""
    mazes_df = read_table(spark, tables_dir, "mazes")
    return maze_models.predict_styles(_read_layouts(spark, tables_dir).strips, mazes_df)


def maze_difficulty_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each maze's solving time with a model trained on the mazes that people solved."""
    tiles = build_tiles(_read_layouts(spark, tables_dir))
    walks = Walks(read_table(spark, tables_dir, "waypoints"), tiles)
    return maze_models.predict_solving_times(walks)
