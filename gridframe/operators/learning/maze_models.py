"""Shape clustering, style classification and difficulty regression on regular maze layouts."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, ln, xxhash64

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.functions.squares import (
    IS_EXIT,
    SQUARE_CLASSES,
    Role,
    Side,
    has_wall,
    is_class,
)
from gridframe.operators.graph.routes import entrance_distances
from gridframe.operators.groups import GroupWindows
from gridframe.operators.layouts import unpack_strips
from gridframe.operators.learning.cross_fitting import (
    fit_to_convergence,
    cross_predict,
    materialize_sorted,
    with_features,
)
from gridframe.operators.medians import median, with_median_weight
from gridframe.operators.walks import Walks
from gridframe.runtime import materialize, run_concurrently

N_FOLDS = 3

# Identical layouts hash to the same fold, which prevents label leakage between duplicates.
_FOLD_ID = f"int(pmod(bit_xor(xxhash64(pos, border, role)), {N_FOLDS}))"


def _share(condition: str) -> str:
    return f"count_if({condition}) / count(*)"


def _border_imbalance(border_a: int, border_b: int) -> str:
    """Return SQL for the absolute difference between the proportions of two border values."""
    return f"abs({_share(f'border = {border_a}')} - {_share(f'border = {border_b}')})"


def _mean_over_walkable(value: str, condition: str = "true") -> str:
    """Return SQL for the mean over walkable squares that match `condition`, or 0 if none do."""
    is_included = f"role NOT IN ({Role.EXTERIOR}, {Role.WALL}) AND {condition}"
    return f"coalesce(avg(if({is_included}, int({value}), NULL)), 0)"


_CLASS_SHARES = {
    f"{name}_share": _share(is_class(name))
    for name in ("corner", "dead_end", "intersection")
}

_BOTTOM_WALL_RATE = _mean_over_walkable(has_wall(Side.BOTTOM), "row_no < height - 1")
_RIGHT_WALL_RATE = _mean_over_walkable(has_wall(Side.RIGHT), "col_no < width - 1")

# In a maze with a diagonal bias, nearly every square has exactly one opening towards some corner.
_SINGLE_CORNER_WALL_RATES = [
    _mean_over_walkable(f"bit_count(border & {corner}) = 1")
    for corner in SQUARE_CLASSES["corner"]
]

# All of these features are rotation-invariant.
_STYLE_FEATURES = _CLASS_SHARES | {
    "size": "ln(count(*))",
    "wall_density": _mean_over_walkable("bit_count(border)"),
    "straight_share": _share("border IN (3, 12)"),
    "wall_free_share": _share("border = 0"),
    "straight_grain": f"abs({_BOTTOM_WALL_RATE} - {_RIGHT_WALL_RATE})",
    "diagonal_grain": f"greatest({sql_list(_SINGLE_CORNER_WALL_RATES)})",
    "straight_imbalance": _border_imbalance(3, 12),
    "corner_imbalance": f"{_border_imbalance(5, 10)} + {_border_imbalance(6, 9)}",
    "dead_end_imbalance": f"{_border_imbalance(7, 11)} + {_border_imbalance(13, 14)}",
}

# For an unsolvable maze, the route length falls back to the maximum distance from the entrance.
_DIFFICULTY_FEATURES = _CLASS_SHARES | {
    "size": "ln(count(*))",
    "reach": "ln(count(distance))",
    "route_length": f"ln(1 + coalesce(min(if({IS_EXIT}, distance, NULL)), max(distance)))",
    "fire_share": _share(f"role = {Role.FIRE}"),
    "bush_share": _share(f"role = {Role.BUSH}"),
}


def cluster_by_shape(
    strips: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster mazes with k-means on their proportions of corners, dead ends and intersections.

    Mazes with identical proportions form one weighted point. Each of the `n_init` runs iterates on
    the exact proportions until no centre moves by 0.001 of their overall standard deviation, and
    the model with the lowest training cost is used.
    """
    columns = list(_CLASS_SHARES)
    mazes = materialize(
        unpack_strips(strips).groupBy("maze_id").agg(*aliased_columns(**_CLASS_SHARES))
    )
    variance = " + ".join(f"var_pop({name})" for name in columns)
    stddev, *means = mazes.selectExpr(
        f"sqrt({variance})", *map("avg({})".format, columns)
    ).first()
    if not stddev:
        return mazes.selectExpr("*", "0 AS cluster_id")

    # Scale all three features by the same factor to preserve relative distances.
    scaled = [
        f"({name} - {mean}D) / {stddev}D"
        for name, mean in zip(columns, means, strict=True)
    ]
    points = materialize_sorted(
        with_features(mazes.groupBy(columns).count(), scaled), *columns
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=n_clusters, weightCol="count", tol=1e-3, solver="row", seed=seed
        )
        return fit_to_convergence(k_means.setPredictionCol("cluster_id"), points)

    models = run_concurrently(strips.sparkSession, fit, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(with_features(mazes, scaled)).drop("features")


def predict_styles(
    strips: DataFrame, register: DataFrame, max_fit_rows: int = 50_000
) -> DataFrame:
    """Return each maze's normalised `label` from the register and its layout's predicted style.

    The model for each fold is trained on at most `max_fit_rows` labelled mazes from the other
    folds, sampled by a hash of their ids, and can predict every label in that sample.
    """
    features_df = (
        unpack_strips(strips)
        .groupBy("maze_id")
        .agg(*aliased_columns(fold=_FOLD_ID, **_STYLE_FEATURES))
    )
    labels_df = register.selectExpr(
        "maze_id", "nullif(lower(trim(style)), '') AS style"
    )
    mazes = materialize(
        with_features(features_df, list(_STYLE_FEATURES))
        .join(labels_df, "maze_id", "left")
        .select("maze_id", "fold", "style", "features")
    )

    def predict_fold(fold: int) -> DataFrame:
        labelled = mazes.filter(f"fold != {fold} AND style IS NOT NULL")
        sample = materialize(labelled.orderBy(xxhash64("maze_id")).limit(max_fit_rows))
        style_names = sorted(
            row.style for row in sample.select("style").distinct().collect()
        )
        styles = lit(style_names).cast("array<string>")
        held_out = mazes.filter(f"fold = {fold}")
        if len(style_names) < 2:
            held_out = held_out.withColumn("prediction", lit(0))
        else:
            softmax = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-3)
            indexed = sample.withColumn(
                "label", array_position(styles, col("style")) - 1
            )
            held_out = fit_to_convergence(softmax, indexed).transform(held_out)
        prediction = get(styles, col("prediction").cast("int")).alias("predicted_style")
        return materialize(
            held_out.select("maze_id", col("style").alias("label"), prediction)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(strips.sparkSession, predict_fold, range(N_FOLDS)),
    )


def predict_solving_times(walks: Walks) -> DataFrame:
    """Return each maze's median time over its walkable paths and its layout's predicted time.

    The model is a ridge regression on the log-transformed time.
    """

    def add_median_weights(histogram: DataFrame, windows: GroupWindows) -> DataFrame:
        return with_median_weight(histogram, windows, "seconds", "count")

    time_counts = (
        walks.walkable().filter("seconds > 0").groupBy("maze_id", "seconds").count()
    )
    observed = (
        walks.busy_mazes.per_group(materialize(time_counts), add_median_weights)
        .groupBy("maze_id")
        .agg(*aliased_columns(observed_seconds=median("seconds")))
    )
    features_df = (
        entrance_distances(walks.tiles)
        .groupBy("maze_id")
        .agg(*aliased_columns(fold=_FOLD_ID, **_DIFFICULTY_FEATURES))
    )
    mazes = materialize_sorted(
        with_features(features_df, list(_DIFFICULTY_FEATURES))
        .join(observed, "maze_id", "left")
        .select("maze_id", "fold", "features", "observed_seconds")
        .withColumn("label", ln("observed_seconds")),
        "maze_id",
    )
    # A model trained on very few mazes can extrapolate far enough for exp to overflow or underflow.
    clipped = "sign(predicted) * least(abs(predicted), 700)"
    ridge = LinearRegression(regParam=0.02, solver="normal")
    return cross_predict(mazes, ridge, N_FOLDS).selectExpr(
        "maze_id", "observed_seconds", f"exp({clipped}) AS predicted_seconds"
    )
