"""DuckDB SQL reference queries for the jobs in `exams` that can be expressed in SQL."""

_READINGS_CTE = """
exams AS (SELECT DISTINCT * FROM heart_exams),
readings AS (
    SELECT * FROM exams UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (exam_id))))
),
names AS (
    SELECT unnest([
        'age', 'sex', 'cp_type', 'blood_pressure', 'cholesterol', 'blood_sugar', 'ecg',
        'max_heart_rate', 'exercise_angina', 'family_history', 'target']) AS name
)"""

LOAD_HEART_FILES = r"""
WITH uploads AS (
    SELECT DISTINCT upload_id,
        regexp_split_to_array(if(content[1] = chr(65279), content[2:], content), '\r?\n') AS lines
    FROM heart_files
),
lines AS (
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM uploads
),
checked AS (
    SELECT upload_id, line_no,
        [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        [TRY_CAST(field AS INT) FOR field IN fields] AS n,
        CASE WHEN len(fields) != 11 THEN 'FIELD_COUNT'
             WHEN len([f FOR f IN fields IF NOT regexp_full_match(f, '[0-9]{0,9}')]) > 0
                THEN 'BAD_NUMBER'
             WHEN greatest(n[2], n[6], n[9], n[11]) > 1 OR n[7] > 2 OR n[3] > 3 OR n[10] > 5
                THEN 'BAD_CODE'
             ELSE 'OK' END AS status,
        if(status = 'OK', n, NULL) AS v
    FROM lines
    WHERE trim(line, ' ') != '' AND line != 'Age,Sex,CP_Type,BloodPressure,Cholestrol,BloodSugar,'
        || 'ECG,MaxHeartRate,ExerciseAngia,FamilyHistory,Target'
)
SELECT upload_id, line_no, status, v[1] AS age, v[2] AS sex, v[3] AS cp_type,
    v[4] AS blood_pressure, v[5] AS cholesterol, v[6] AS blood_sugar, v[7] AS ecg,
    v[8] AS max_heart_rate, v[9] AS exercise_angina, v[10] AS family_history, v[11] AS target
FROM checked
"""

HEART_PROFILE = f"""
WITH {_READINGS_CTE}
SELECT name AS column_name, count(value) AS n_values, count(exam_id) - n_values AS n_null,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_dev, median(value::DOUBLE) AS median_value
FROM names LEFT JOIN readings USING (name) GROUP BY name
"""

HEART_RATES_BY_FACTOR = f"""
WITH {_READINGS_CTE},
levels AS (
    SELECT if(name = 'age', 'age_decade', name) AS factor,
        if(name = 'age', floor(value / 10) * 10, value)::INT AS factor_level,
        count(*) FILTER (target = 1) AS yes, count(*) FILTER (target = 0) AS no
    FROM readings JOIN exams USING (exam_id)
    WHERE target IN (0, 1) AND value IS NOT NULL AND name IN (
        'age', 'sex', 'cp_type', 'blood_sugar', 'ecg', 'exercise_angina', 'family_history')
    GROUP BY factor, factor_level
)
SELECT factor, factor_level, yes + no AS n_exams, yes AS n_positive, yes / n_exams AS positive_rate,
    yes * (sum(no) OVER factors - no) / nullif(no * (sum(yes) OVER factors - yes), 0) AS odds_ratio
FROM levels WINDOW factors AS (PARTITION BY factor)
"""

HEART_CORRELATIONS = f"""
WITH {_READINGS_CTE},
measured AS (
    SELECT * FROM readings
    WHERE value > 0 OR (value IS NOT NULL AND name NOT IN ('blood_pressure', 'cholesterol'))
),
together AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
    FROM measured a JOIN measured b USING (exam_id)
),
pairs (column_a, column_b) AS (SELECT a.name, b.name FROM names a JOIN names b ON a.name < b.name)
SELECT column_a, column_b, count(x) AS n_exams,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs LEFT JOIN together USING (column_a, column_b) GROUP BY column_a, column_b
"""

WEIGHTED_LINE_FIT = """
WITH weighted AS (
    SELECT sex, cp_type, age::DOUBLE AS x, max_heart_rate::DOUBLE AS y,
        1 / count(*) OVER (PARTITION BY sex, cp_type, target) AS w
    FROM (SELECT DISTINCT * FROM heart_exams)
    WHERE target IN (0, 1) AND sex IS NOT NULL AND cp_type IS NOT NULL AND x + y IS NOT NULL
),
centres AS (
    SELECT sex, cp_type, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my
    FROM weighted GROUP BY sex, cp_type
),
lines AS (
    SELECT sex, cp_type, count(*) AS n_exams,
        if(min(x) < max(x), sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) ** 2), NULL) AS slope,
        my - slope * mx AS intercept
    FROM weighted JOIN centres USING (sex, cp_type) GROUP BY sex, cp_type, mx, my
)
SELECT lines.*, sum(w * (y - slope * x - intercept) ** 2) / sum(w) AS weighted_mse
FROM lines JOIN weighted USING (sex, cp_type) GROUP BY ALL
"""
