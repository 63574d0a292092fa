"""Heart examination records: column definitions, CSV parsing and descriptive statistics."""

from itertools import combinations

from pyspark.sql import DataFrame

from gridframe.functions.sql import (
    first_failed_check,
    floor_to,
    sql_list,
    aliased_columns,
)
from gridframe.operators.groups import GroupWindows, HotKeys
from gridframe.operators.medians import median, with_median_weight
from gridframe.runtime import materialize, create_local_dataframe

MEASURES = [
    "age",
    "sex",
    "cp_type",
    "blood_pressure",
    "cholesterol",
    "blood_sugar",
    "ecg",
    "max_heart_rate",
    "exercise_angina",
    "family_history",
]
COLUMNS = [*MEASURES, "target"]

# Header line of uploaded files. The misspellings match the source data.
CSV_HEADER = (
    "Age,Sex,CP_Type,BloodPressure,Cholestrol,BloodSugar,ECG,MaxHeartRate,ExerciseAngia,"
    "FamilyHistory,Target"
)

# Maximum valid code for each categorical column. All codes start at 0.
HIGHEST_CODES = {
    "sex": 1,
    "cp_type": 3,
    "blood_sugar": 1,
    "ecg": 2,
    "exercise_angina": 1,
    "family_history": 5,
    "target": 1,
}

# In these columns, a non-positive value indicates a missing measurement.
_POSITIVE_MEASURES = ["blood_pressure", "cholesterol"]

IS_LABELLED = "target IN (0, 1)"
IS_COMPLETE = " AND ".join(
    f"{name} > 0" if name in _POSITIVE_MEASURES else f"{name} IS NOT NULL"
    for name in MEASURES
)


def distinct_exams(exams: DataFrame, condition: str = "true") -> DataFrame:
    """Filter exams by `condition` and deduplicate on `exam_id`."""
    return exams.filter(condition).dropDuplicates(["exam_id"])


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each data line of CSV `content` into its number, text, `status` and typed values."""
    lines = uploads.selectExpr(
        "upload_id",
        r"posexplode(split(regexp_replace(content, r'\A\x{feff}', ''), r'\r?\n')) AS (index, line)",
    ).filter(f"trim(line) != '' AND line != '{CSV_HEADER}'")
    casts = {
        name: f"try_cast(get(fields, {i}) AS int)" for i, name in enumerate(COLUMNS)
    }
    # Up to nine space-padded digits. Possessive quantifiers prevent backtracking on long fields.
    field_pattern = " *+[0-9]{0,9}+ *+"
    status = first_failed_check(
        FIELD_COUNT=f"size(fields) != {len(COLUMNS)}",
        BAD_NUMBER=rf"line NOT RLIKE r'\A{field_pattern}(,{field_pattern})*\z'",
        BAD_CODE=" OR ".join(
            f"{casts[name]} > {max_code}" for name, max_code in HIGHEST_CODES.items()
        ),
    )
    values = {
        name: f"if(status = 'OK', {cast_expr}, NULL)"
        for name, cast_expr in casts.items()
    }
    parsed_cols = aliased_columns(
        line_no="index + 1L", fields="split(line, ',')", status=status, **values
    )
    # Rebalance to distribute the lines of a large upload across tasks.
    return (
        lines.hint("rebalance").select("upload_id", *parsed_cols, "line").drop("fields")
    )


def profile(exams: DataFrame) -> DataFrame:
    """Compute null and distinct counts, min, max, mean, stddev and exact median per column."""
    unpivoted = distinct_exams(exams).unpivot([], COLUMNS, "column_name", "value")
    # Add zero-count rows so every column is reported even for empty input.
    zero_counts = create_local_dataframe(
        exams.sparkSession,
        [(name, None, 0) for name in COLUMNS],
        "column_name string, value int, count bigint",
    )
    histogram = materialize(
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts)
        .selectExpr("*", "if(value IS NULL, 0, count) AS n")
    )

    def with_mean_and_median_weight(df: DataFrame, windows: GroupWindows) -> DataFrame:
        weighted = with_median_weight(df, windows, "value", "n")
        summed = windows.with_totals(
            weighted, total="sum(double(value) * n)", n_values="sum(n)"
        )
        return summed.selectExpr("*", "try_divide(total, n_values) AS mean")

    statistics = aliased_columns(
        n_values="sum(n)",
        n_null="sum(count - n)",
        n_distinct="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="max(mean)",
        std_dev="sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))",
        median_value=median("value"),
    )
    enriched = HotKeys.of(histogram, ["column_name"]).per_group(
        histogram, with_mean_and_median_weight
    )
    return enriched.groupBy("column_name").agg(*statistics)


def rates_by_risk_factor(exams: DataFrame) -> DataFrame:
    """Compute the positive outcome rate and odds ratio for each level of each risk factor."""
    factors = [name for name in HIGHEST_CODES if name != "target"]
    age_decade = f"try_cast({floor_to('bigint(age)', 10)} AS int) AS age_decade"
    level_counts = materialize(
        distinct_exams(exams, IS_LABELLED)
        .selectExpr("target", *factors, age_decade)
        .unpivot("target", [*factors, "age_decade"], "factor", "factor_level")
        .filter("factor_level IS NOT NULL")
        .groupBy("factor", "factor_level")
        .agg(
            *aliased_columns(
                n_positive="count_if(target = 1)", n_negative="count_if(target = 0)"
            )
        )
    )
    totals = {"all_positive": "sum(n_positive)", "all_negative": "sum(n_negative)"}
    return (
        HotKeys.of(level_counts, ["factor"])
        .with_totals(level_counts, **totals)
        .selectExpr(
            "factor",
            "factor_level",
            "n_positive + n_negative AS n_exams",
            "n_positive",
            "n_positive / n_exams AS positive_rate",
            """try_divide(
                double(n_positive) * (all_negative - n_negative),
                double(n_negative) * (all_positive - n_positive)) AS odds_ratio""",
        )
    )


def correlations(exams: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using exams that have both values."""

    def nullify_missing(name: str) -> str:
        return f"if({name} > 0, {name}, NULL)" if name in _POSITIVE_MEASURES else name

    names = sorted(COLUMNS)
    pairs = list(combinations(range(len(names)), 2))
    measures_array = f"array({sql_list(map(nullify_missing, names))}) AS measures"
    # Add a null row so every pair is reported even for empty input.
    null_row = create_local_dataframe(
        exams.sparkSession, [(None,)], "measures array<int>"
    )
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    names_array = f"array({sql_list(map(repr, names))})"
    return (
        distinct_exams(exams)
        .selectExpr(measures_array)
        .unionByName(null_row)
        .selectExpr(
            "*",
            f"inline(array({sql_list(f'struct{pair}' for pair in pairs)})) AS (a, b)",
        )
        .selectExpr(
            "a",
            "b",
            "if(measures[b] IS NULL, NULL, measures[a]) AS x",
            "if(measures[a] IS NULL, NULL, measures[b]) AS y",
        )
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                n_exams="count(x)", correlation=f"if({has_variance}, {pearson}, NULL)"
            )
        )
        .selectExpr(
            f"{names_array}[a] AS column_a",
            f"{names_array}[b] AS column_b",
            "n_exams",
            "correlation",
        )
    )
