"""Jobs that load and profile the heart exam records and fit linear regressions to them."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import exams
from gridframe.operators.learning import descent, regression
from gridframe.runtime import materialize, resolve_output_folder
from gridframe.sources.folders import read_numbered_files, unpack_to_folder
from gridframe.sources.tables import read_table, write_tables

_RESPONSE = "max_heart_rate"
_PREDICTORS = {
    "w_age": "age",
    "w_pressure": "blood_pressure",
    "w_cholesterol": "cholesterol",
}


def _read_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heart_exams")


def _read_complete_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exams.distinct_exams(_read_exams(spark, tables_dir), exams.IS_COMPLETE)


def load_heart_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV files into typed rows and quarantine invalid lines.

    The uploads are first unpacked into the `inbox` folder. Writes the `exams` and `quarantine`
    tables, and returns one row per data line with its status.
    """
    folder = resolve_output_folder(spark, output_dir)
    uploads = read_table(spark, tables_dir, "heart_files")
    unpack_to_folder(uploads, f"{folder}/inbox", "upload_id", ".csv")
    upload_ids = uploads.select("upload_id").distinct()
    csv_files = read_numbered_files(upload_ids, f"{folder}/inbox", "upload_id", ".csv")

    lines = materialize(exams.parse_uploads(csv_files))
    write_tables(
        folder,
        exams=lines.filter("status = 'OK'").drop("line", "status"),
        quarantine=lines.filter("status != 'OK'").select(
            "upload_id", "line_no", "line", "status"
        ),
    )
    return lines.drop("line")


def heart_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each exam column: null and distinct counts, min, max, mean, stddev and median."""
    return exams.profile(_read_exams(spark, tables_dir))


def heart_rates_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the positive outcome rate and odds ratio for each level of each risk factor."""
    return exams.rates_by_risk_factor(_read_exams(spark, tables_dir))


def heart_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations between the exam columns, including the outcome."""
    return exams.correlations(_read_exams(spark, tables_dir))


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress maximum heart rate on age, blood pressure and cholesterol, with standard errors."""
    complete_exams = _read_complete_exams(spark, tables_dir)
    fit = regression.fit_least_squares(
        complete_exams, list(_PREDICTORS.values()), _RESPONSE
    )
    return fit.withColumnRenamed("n", "n_exams")


def weighted_line_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress maximum heart rate on age per sex and chest pain type, weighting outcomes equally."""
    group_cols = ["sex", "cp_type"]
    non_null_exams = _read_exams(spark, tables_dir).dropna(
        subset=[*group_cols, "age", _RESPONSE]
    )
    labelled_exams = exams.distinct_exams(non_null_exams, exams.IS_LABELLED)
    fits = regression.fit_stratum_weighted_lines(
        labelled_exams, group_cols, "target", "age", _RESPONSE
    )
    return fits.withColumnRenamed("n", "n_exams")


def gradient_descent_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace batch gradient descent of heart rate on age at constant and decaying learning rates."""
    non_null_exams = _read_exams(spark, tables_dir).dropna(subset=["age", _RESPONSE])
    return descent.scheduled_descent(
        exams.distinct_exams(non_null_exams), "age", _RESPONSE
    )


def line_search_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace steepest descent with exact line search on the heart rate regression."""
    return descent.steepest_descent(
        _read_complete_exams(spark, tables_dir), _PREDICTORS, _RESPONSE
    )


def minibatch_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the heart rate regression by stochastic gradient descent on batches of 100 exams."""
    complete_exams = _read_complete_exams(spark, tables_dir)
    fit = descent.minibatch_descent(
        complete_exams, "exam_id", _PREDICTORS, _RESPONSE, batch_size=100
    )
    return fit.withColumnRenamed("n", "n_exams")
