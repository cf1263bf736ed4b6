"""DuckDB SQL fragments for statistics shared by several jobs.

The statistics queries read a relation named ``cells`` with the columns ``name`` and ``value``.
"""

SUMMARY_STATS_SQL = """
SELECT name AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells
GROUP BY name
"""

BOX_STATS_SQL = """
SELECT name, count(value) AS n, avg(value) AS mean, q1, median, q3,
       least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
       count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM cells
JOIN (
    SELECT name, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY name
) USING (name)
GROUP BY name, q1, median, q3
"""


def nan_to_null_sql(relation: str, columns: str) -> str:
    """Build a query that casts the space-separated columns to double and replaces NaN with null."""
    # DuckDB constant-folds isnan to false for a Parquet column whose statistics exclude NaN.
    template = "if({0}::VARCHAR LIKE '%nan', NULL, {0}::DOUBLE) AS {0}"
    expressions = map(template.format, columns.split())
    return f"SELECT * REPLACE ({', '.join(expressions)}) FROM {relation}"


def unpivot_finite_sql(relation: str, columns: str, id_columns: str = "") -> str:
    """Build SQL to unpivot space-separated columns to ``(name, value)``, nulling non-finite values."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS name, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS value, "
        f"{id_columns} FROM {relation}"
        for name in columns.split()
    )
