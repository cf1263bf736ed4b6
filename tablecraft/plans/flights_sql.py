"""DuckDB SQL equivalents of the flight queries."""

from itertools import combinations

from tablecraft.plans.statistics_sql import BOX_STATS_SQL, unpivot_finite_sql

_NUMERIC_COLUMNS = """
    flight_year flight_month day_of_month day_of_week flight_number crs_dep_time dep_time dep_delay
    taxi_out taxi_in crs_arr_time arr_delay cancelled diverted crs_elapsed_time actual_elapsed_time
    air_time flights distance carrier_delay weather_delay nas_delay security_delay
    late_aircraft_delay
"""
_MEASURE_COLUMNS = """
    dep_delay arr_delay taxi_out taxi_in crs_elapsed_time actual_elapsed_time air_time distance
""".split()
_OUTLIER_COLUMNS = [name for name in _MEASURE_COLUMNS if "elapsed" not in name]

CANCELLATION_COUNTS = """
count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
100 * n_cancelled / n_flights AS cancelled_pct
"""

TRIP_HISTOGRAMS = f"""
WITH cells AS (
    SELECT * FROM ({unpivot_finite_sql("flight_legs", "air_time distance")}) WHERE value IS NOT NULL
),
ranges AS (
    SELECT name, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS lo, max(value) + pad AS hi
    FROM cells GROUP BY name
),
counts AS (
    SELECT name, least(floor((value - lo) * 20 / (hi - lo)), 19) AS bin, count(*) AS n
    FROM cells JOIN ranges USING (name) GROUP BY ALL
)
SELECT name AS measure, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN counts USING (name, bin)
"""

TRIP_DENSITY = """
WITH points AS (
    SELECT air_time AS x, distance AS y, min(x) OVER () AS x_lo, max(x) OVER () AS x_hi,
           min(y) OVER () AS y_lo, max(y) OVER () AS y_hi, nullif(corr(x, y) OVER (), 'NaN') AS r
    FROM flight_legs
    WHERE isfinite(air_time) AND isfinite(distance)
)
SELECT if(x_lo = x_hi, 10, least(floor((x - x_lo) * 20 / (x_hi - x_lo)), 19))::INT AS air_time_bin,
       if(y_lo = y_hi, 10, least(floor((y - y_lo) * 20 / (y_hi - y_lo)), 19))::INT AS distance_bin,
       count(*) AS n, max(r) AS pearson_r
FROM points
GROUP BY ALL
"""

COLUMN_PROFILE = f"""
WITH cells AS ({unpivot_finite_sql("flight_legs", _NUMERIC_COLUMNS)}),
modes AS (
    SELECT name, value AS mode_value FROM cells WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT name AS column_name, count(value) AS n, count(*) - n AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value,
       median(value) AS median, max(mode_value) AS mode_value,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END
           AS skewness
FROM cells LEFT JOIN modes USING (name)
GROUP BY name
"""

TEXT_VALUE_RANKS = """
SELECT column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS frequency_rank
FROM (
    UNPIVOT (
        SELECT reporting_airline, tail_number, origin, dest, cancellation_code FROM flight_legs
    )
    ON COLUMNS(*) INTO NAME column_name VALUE category
)
GROUP BY column_name, category
"""

BUSIEST_ROUTES = """
SELECT origin, dest, count(*) AS n
FROM flight_legs
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL
ORDER BY n DESC, origin, dest
LIMIT 20
"""

MEASURE_CORRELATIONS = "\nUNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, "
    f"nullif(corr({a}, {b}), 'NaN') AS pearson_r "
    f"FROM flight_legs WHERE isfinite({a}) AND isfinite({b})"
    for a, b in combinations(_MEASURE_COLUMNS, 2)
)

DELAYS_BY_ORIGIN = f"""
WITH cells AS (
    SELECT origin AS name, if(isfinite(arr_delay), arr_delay, NULL) AS value FROM flight_legs
)
SELECT origin, n_flights, cancelled_pct, n, mean AS mean_delay, q1, median, q3, whisker_low,
       whisker_high, outliers_low + outliers_high AS n_outliers
FROM (SELECT origin, {CANCELLATION_COUNTS} FROM flight_legs GROUP BY origin)
JOIN ({BOX_STATS_SQL}) ON origin = name
"""

_PASS_TEMPLATE = """
measured_{no} AS MATERIALIZED (
    SELECT count(*) AS rows_in, avg({name}) AS mean, stddev_samp({name}) AS stddev FROM left_{last}
),
left_{no} AS MATERIALIZED (
    SELECT left_{last}.* FROM left_{last}, measured_{no}
    WHERE coalesce(stddev, 0) = 0 OR abs({name} - mean) / stddev - 3 < 0.01
)"""
_PASS_REPORT_TEMPLATE = """
SELECT {no} AS pass_no, '{name}' AS column_name, *, (SELECT count(*) FROM left_{no}) AS rows_out
FROM measured_{no}
"""
_PASS_PARAMS = [
    {"no": index + 1, "last": index, "name": name}
    for index, name in enumerate(_OUTLIER_COLUMNS)
]

OUTLIER_PASSES = f"""
WITH left_0 AS (
    SELECT * FROM (SELECT {", ".join(_OUTLIER_COLUMNS)} FROM flight_legs) WHERE isfinite(COLUMNS(*))
),
{",".join(_PASS_TEMPLATE.format(**params) for params in _PASS_PARAMS)}
{"UNION ALL".join(_PASS_REPORT_TEMPLATE.format(**params) for params in _PASS_PARAMS)}
"""

DELAY_CAUSES = """
SELECT reporting_airline, cause, count(*) AS n_flights, count(counted) AS n_affected,
       coalesce(sum(counted), 0) AS delay_minutes,
       100 * delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY reporting_airline), 0)
           AS share_pct
FROM (
    SELECT *, if(isfinite(minutes) AND minutes > 0, minutes, NULL) AS counted
    FROM flight_legs UNPIVOT INCLUDE NULLS (minutes FOR cause IN (
        carrier_delay AS carrier, weather_delay AS weather, nas_delay AS nas,
        security_delay AS security, late_aircraft_delay AS late_aircraft))
)
GROUP BY reporting_airline, cause
"""
