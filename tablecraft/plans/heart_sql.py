"""DuckDB SQL equivalents of the heart exam jobs."""

from tablecraft.plans.statistics_sql import (
    BOX_STATS_SQL,
    unpivot_finite_sql,
    nan_to_null_sql,
)

_CODED_COLUMNS = "painloc painexer fbs prop nitr pro diuretic exang slope"
_VALUE_COLUMNS = """
    age sex painloc painexer cp trestbps chol smoke fbs prop nitr pro diuretic thaldur thalach
    exang oldpeak slope target
"""

EXAMS_WITHOUT_NAN = nan_to_null_sql(
    "heart_exams", "trestbps chol thaldur thalach oldpeak"
)

MEASURED_EXAMS = """
SELECT * FROM heart_exams WHERE trestbps IS DISTINCT FROM 0 AND chol IS DISTINCT FROM 0
"""

BOX_PLOT_STATS = f"""
WITH cells AS ({unpivot_finite_sql("heart_exams", " ".join(_VALUE_COLUMNS.split()[:15]))})
SELECT name AS column_name, * EXCLUDE (name, mean) FROM ({BOX_STATS_SQL})
"""

MISSING_VALUE_COUNTS = f"""
WITH exams AS ({EXAMS_WITHOUT_NAN}), cells AS ({unpivot_finite_sql("exams", "exam_id" + _VALUE_COLUMNS)})
SELECT name AS column_name, count(*) - count(value) AS n_missing, count(*) AS n_rows,
       (SELECT count(*) FROM exams WHERE COLUMNS(*) IS NOT NULL) AS n_complete
FROM cells
GROUP BY name
"""

READINGS_BY_AGE = f"""
WITH exams AS ({MEASURED_EXAMS}),
points AS (
    SELECT * FROM ({unpivot_finite_sql("exams", "trestbps chol", "age")})
    WHERE age IS NOT NULL AND value IS NOT NULL
)
SELECT name AS measure, age, value AS reading, count(*) AS n, pearson_r
FROM points
JOIN (SELECT name, nullif(corr(age, value), 'NaN') AS pearson_r FROM points GROUP BY name)
USING (name)
GROUP BY ALL
"""

NUMBERED_EXAMS = """
SELECT exam_id, row_number() OVER (ORDER BY exam_id) - 1 AS row_id FROM heart_exams
"""

POPULATION_RATES = """
SELECT exam_id,
       CASE WHEN age >= 75 THEN 0.029 WHEN age >= 65 THEN 0.087 WHEN age >= 55 THEN 0.149
            WHEN age >= 45 THEN 0.138 WHEN age >= 25 THEN 0.109 WHEN age >= 18 THEN 0.073
            WHEN age >= 15 THEN 0.016 END::DOUBLE AS age_rate,
       CASE sex
           WHEN 0 THEN CASE WHEN age >= 65 THEN 0.083 WHEN age >= 45 THEN 0.149
                            WHEN age >= 25 THEN 0.126 WHEN age >= 18 THEN 0.053 END
           WHEN 1 THEN CASE WHEN age >= 65 THEN 0.108 WHEN age >= 45 THEN 0.193
                            WHEN age >= 25 THEN 0.163 WHEN age >= 18 THEN 0.069 END
       END::DOUBLE AS sex_age_rate
FROM heart_exams
"""

ESTIMATED_SMOKING = f"""
SELECT exam_id, if(smoke IN (0, 1), smoke, age_rate) AS smoking_src1,
       if(smoke IN (0, 1), smoke, sex_age_rate) AS smoke_src2
FROM heart_exams JOIN ({POPULATION_RATES}) USING (exam_id)
"""

ESTIMATE_BY_SEX_AND_AGE = f"SELECT exam_id, smoke_src2 FROM ({ESTIMATED_SMOKING})"


def _mode_sql(column: str) -> str:
    return (
        f"(SELECT {column} FROM heart_exams WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


def _rounded_mean_sql(column: str) -> str:
    return f"round_even(avg({column}) * 10, 0) / 10"


def _fill_by_skew_sql(column: str) -> str:
    is_skewed = f"abs(nullif(skewness({column}), 'NaN')) >= 0.5"
    return f"(SELECT if({is_skewed}, median({column}), {_rounded_mean_sql(column)}) FROM clipped)"


CLEANED_EXAMS = f"""
WITH clipped AS (
    SELECT * REPLACE (
        if(trestbps < 100, 100, trestbps) AS trestbps,
        CASE WHEN oldpeak < 0 THEN 0 WHEN oldpeak > 4 THEN 4 ELSE oldpeak END AS oldpeak
    )
    FROM ({EXAMS_WITHOUT_NAN})
)
SELECT exam_id, age, sex,
       coalesce(painloc, {_mode_sql("painloc")}) AS painloc,
       coalesce(painexer, {_mode_sql("painexer")}) AS painexer,
       cp,
       coalesce(trestbps, {_fill_by_skew_sql("trestbps")}) AS trestbps,
       if(fbs <= 1, fbs, {_mode_sql("fbs")}) AS fbs,
       if(prop <= 1, prop, {_mode_sql("prop")}) AS prop,
       if(nitr <= 1, nitr, {_mode_sql("nitr")}) AS nitr,
       if(pro <= 1, pro, {_mode_sql("pro")}) AS pro,
       if(diuretic <= 1, diuretic, {_mode_sql("diuretic")}) AS diuretic,
       coalesce(thaldur, (SELECT {_rounded_mean_sql("thaldur")} FROM clipped)) AS thaldur,
       coalesce(thalach, (SELECT {_rounded_mean_sql("thalach")} FROM clipped)) AS thalach,
       coalesce(exang, {_mode_sql("exang")}) AS exang,
       coalesce(oldpeak, {_fill_by_skew_sql("oldpeak")}) AS oldpeak,
       coalesce(slope, {_mode_sql("slope")}) AS slope,
       target, smoking_src1, smoke_src2
FROM clipped JOIN ({ESTIMATED_SMOKING}) USING (exam_id)
"""

MERGED_FEATURES = f"""
SELECT *, age::BIGINT * age AS age_squared, sqrt(trestbps) AS trestbps_sqrt FROM ({CLEANED_EXAMS})
"""

LEADING_EXAMS = "SELECT * EXCLUDE (chol) FROM heart_exams ORDER BY exam_id LIMIT 899"

CODES_FILLED_WITH_MAXIMA = f"""
SELECT exam_id,
       {", ".join(f"coalesce({name}, max({name}) OVER ()) AS {name}" for name in _CODED_COLUMNS.split())}
FROM heart_exams
"""

DENSE_EXAMS_FILLED_WITH_ZERO = f"""
SELECT exam_id, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _VALUE_COLUMNS.split())}, n_filled
FROM (
    SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _VALUE_COLUMNS.split())} AS n_filled
    FROM ({EXAMS_WITHOUT_NAN})
)
WHERE n_filled < 10
"""

SYMPTOM_REPORT = f"""
WITH guesses AS (
    SELECT name AS predictor, value::INT AS guess, target
    FROM ({unpivot_finite_sql("heart_exams", "exang painexer fbs", "target")})
    WHERE value IS NOT NULL AND target IS NOT NULL
),
classes AS (SELECT DISTINCT predictor, unnest([guess, target]) AS class FROM guesses),
shares AS (
    SELECT predictor, class,
           coalesce(avg((guess = target)::INT) FILTER (guess = class), 0) AS p,
           coalesce(avg((guess = target)::INT) FILTER (target = class), 0) AS r,
           count(*) FILTER (target = class) AS support, avg((guess = target)::INT) AS accuracy
    FROM classes JOIN guesses USING (predictor)
    GROUP BY ALL
),
scores AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM shares)
SELECT predictor, class::VARCHAR AS class_label, p AS precision_score, r AS recall_score,
       f AS f1_score, support, accuracy
FROM scores
UNION ALL
SELECT predictor, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy)
FROM scores GROUP BY predictor
UNION ALL
SELECT predictor, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM scores GROUP BY predictor
"""

MEASURE_ROC_AREAS = f"""
WITH cells AS (
    {unpivot_finite_sql("heart_exams", "age trestbps chol thaldur thalach oldpeak", "target")}
),
ranked AS (
    SELECT name, target,
           rank() OVER (PARTITION BY name ORDER BY value)
               + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mid_rank
    FROM cells
    WHERE target IN (0, 1) AND value IS NOT NULL
)
SELECT name AS score_column, count(*) FILTER (target = 1) AS n_positive,
       count(*) FILTER (target = 0) AS n_negative,
       (avg(mid_rank) FILTER (target = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY name
"""
