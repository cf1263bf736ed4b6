"""DuckDB reference queries for the census jobs."""

from itertools import combinations_with_replacement

from tablecraft.plans.statistics_sql import SUMMARY_STATS_SQL, unpivot_finite_sql

_COLUMNS = """
    age workclass fnlwgt education education_num marital_status occupation relationship race sex
    capital_gain capital_loss hours_per_week native_country income
""".split()
_NUMERIC_COLUMNS = (
    "age fnlwgt education_num capital_gain capital_loss hours_per_week".split()
)
_PRODUCTS = {
    f"{a}_x_{b}": f"{a}::BIGINT * {b}"
    for a, b in combinations_with_replacement(_NUMERIC_COLUMNS, 2)
}


def _field_sql(position: int, name: str) -> str:
    trimmed_sql = f"trim(nullif(fields[{position}], ''), ' ')"
    if name in _NUMERIC_COLUMNS:
        return rf"try_cast(regexp_extract({trimmed_sql}, '^([+-]?\d+)(\.\d+)?$', 1) AS INT) AS {name}"
    return f"{trimmed_sql} AS {name}"


RECORDS = f"""
SELECT {", ".join(_field_sql(position, name) for position, name in enumerate(_COLUMNS, start=1))}
FROM (
    SELECT string_split(raw_line, ',') AS fields FROM census_lines WHERE trim(raw_line, ' ') <> ''
)
"""

COMPLETE_RECORDS = f"SELECT * FROM ({RECORDS}) WHERE COLUMNS(*) IS NOT NULL"

PREPARED_RECORDS = f"""
SELECT {", ".join(_COLUMNS)},
       {", ".join(f"{product} AS {name}" for name, product in _PRODUCTS.items())},
       marital_status_statistics, male::DOUBLE AS male, female::DOUBLE AS female
FROM ({COMPLETE_RECORDS})
FULL JOIN (
    VALUES ('Never-married', 47.35, 41.81), ('Married-AF-spouse', 67.54, 68.33),
           ('Widowed', 3.58, 11.61), ('Divorced', 10.82, 15.09)
) AS population (marital_status_statistics, male, female)
ON marital_status = marital_status_statistics
"""

MISSING_VALUE_COUNTS = f"""
WITH records AS ({RECORDS})
SELECT column_name, n_missing, (SELECT count(*) FROM records) AS n_rows,
       (SELECT count(*) FROM ({COMPLETE_RECORDS})) AS n_complete
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM records)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
"""

CAPITAL_GAIN_BY_STATUS = f"""
SELECT marital_status, count(*) AS n, avg(capital_gain) AS average_capital_gain
FROM ({COMPLETE_RECORDS})
GROUP BY marital_status
"""

DIVORCED_RECORDS = (
    f"SELECT * FROM ({COMPLETE_RECORDS}) WHERE marital_status = 'Divorced'"
)

MIDDLE_AGE_SUMMARY = f"""
WITH people AS MATERIALIZED (SELECT * FROM ({PREPARED_RECORDS}) WHERE age BETWEEN 30 AND 50),
cells AS ({unpivot_finite_sql("people", " ".join([*_NUMERIC_COLUMNS, *_PRODUCTS, "male", "female"]))})
{SUMMARY_STATS_SQL}
"""
