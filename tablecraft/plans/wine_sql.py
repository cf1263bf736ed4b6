"""DuckDB SQL equivalents of the wine sample jobs."""

from itertools import combinations

from tablecraft.plans.statistics_sql import (
    SUMMARY_STATS_SQL,
    unpivot_finite_sql,
    nan_to_null_sql,
)

_MEASURE_COLUMNS = """
    fixed_acidity volatile_acidity citric_acid residual_sugar chlorides free_sulfur_dioxide
    total_sulfur_dioxide density ph sulphates alcohol
"""
_PAIRS = list(combinations(_MEASURE_COLUMNS.split(), 2))
_PASS_TEMPLATE = """
left_{next} AS (
    SELECT * FROM left_{last}
    QUALIFY coalesce(stddev_samp({name}) OVER (), 0) = 0
        OR abs({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER () - 3 < 0.01
)"""
_PASS_CTES = [
    _PASS_TEMPLATE.format(next=i + 1, last=i, name=name)
    for i, name in enumerate(_MEASURE_COLUMNS.split())
]

SAMPLES_WITHOUT_NAN = nan_to_null_sql("wine_samples", _MEASURE_COLUMNS)

CLEAN_SAMPLES = f"""
WITH left_0 AS (SELECT * FROM ({SAMPLES_WITHOUT_NAN}) WHERE COLUMNS(*) IS NOT NULL),
{",".join(_PASS_CTES)}
SELECT *, (dense_rank() OVER (ORDER BY color) - 1)::INT AS color_encoded,
       (dense_rank() OVER (ORDER BY district) - 1)::INT AS district_encoded
FROM left_{len(_PASS_CTES)}
"""

CLEAN_SUMMARY = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_SAMPLES}),
cells AS ({unpivot_finite_sql("cleaned", _MEASURE_COLUMNS + "quality color_encoded district_encoded")})
{SUMMARY_STATS_SQL}
"""

PREPARED_TABLE_SHAPES = f"""
SELECT unnest(['wine_raw', 'wine_clean', 'wine_test', 'wine_train', 'wine_scaler',
               'wine_model_input']) AS table_name,
       unnest([(SELECT count(*) FROM wine_samples), n, n_test, n - n_test, 13, n - n_test])
           AS n_rows,
       unnest([15, 17, 15, 15, 5, 93]) AS n_columns
FROM (SELECT count(*) AS n, (count(*) + 4) // 5 AS n_test FROM ({CLEAN_SAMPLES}))
"""

MEASURE_RANGES = f"""
SELECT name AS column_name, min(value) AS data_min, max(value) AS data_max,
       if(data_min = data_max, 1, 1 / (data_max - data_min)) AS scale,
       -data_min * scale AS scale_offset
FROM ({unpivot_finite_sql("wine_samples", _MEASURE_COLUMNS)})
GROUP BY name
"""

SCALED_AND_RESTORED = f"""
WITH cells AS ({unpivot_finite_sql("wine_samples", _MEASURE_COLUMNS, "sample_id, color")})
SELECT sample_id, name AS column_name, (value - lo) / if(lo = hi, 1, hi - lo) AS scaled,
       if(lo IS NULL, NULL, value) AS restored
FROM cells
LEFT JOIN (
    SELECT name, min(value) AS lo, max(value) AS hi FROM cells WHERE color = 'white' GROUP BY name
) USING (name)
"""

PAIRWISE_PRODUCTS = f"""
SELECT sample_id, {", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in _PAIRS)}
FROM ({SAMPLES_WITHOUT_NAN})
"""

PAIRWISE_MAXIMA = f"""
SELECT sample_id, {", ".join(f"greatest({a}, {b}) AS max_{a}_{b}" for a, b in _PAIRS)}
FROM ({SAMPLES_WITHOUT_NAN})
"""
