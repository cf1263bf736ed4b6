"""DuckDB SQL equivalents of the passenger jobs."""

from itertools import combinations, combinations_with_replacement

from tablecraft.plans.statistics_sql import nan_to_null_sql

_NUMERIC_COLUMNS = "pclass age sib_sp parch fare".split()
_CATEGORICAL_COLUMNS = "sex ticket cabin embarked".split()

_PASSENGERS_WITHOUT_NAN = nan_to_null_sql("passengers", " ".join(_NUMERIC_COLUMNS))
_CODE_JOINS = "".join(f"""
    LEFT JOIN (
        SELECT {name}, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS {name}_code
        FROM passengers WHERE survived IN (0, 1) AND {name} IS NOT NULL GROUP BY {name}
    ) USING ({name})""" for name in _CATEGORICAL_COLUMNS)
_INDEX_TEMPLATE = """
    coalesce({0}_code, (SELECT count(DISTINCT {0}) FROM passengers WHERE survived IN (0, 1)))
        AS {0}_index"""
_MEAN_OR_ZERO_FILL_TEMPLATE = (
    "coalesce({0}, avg({0}) FILTER (survived IN (0, 1)) OVER (), 0) AS {0}"
)
_MEAN_FILL_TEMPLATE = (
    "coalesce({0}, avg({0}) FILTER (survived IN (0, 1)) OVER ()) AS {0}"
)
_MODE_FILL_TEMPLATE = """
    coalesce({0}, (
        SELECT {0} FROM passengers WHERE survived IN (0, 1) AND {0} IS NOT NULL
        GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1
    )) AS {0}"""
_SQUARES_AND_PRODUCTS = [
    f"{a} * {b} AS {a}_x_{b}"
    for a, b in combinations_with_replacement(_NUMERIC_COLUMNS, 2)
]

TEXT_CARDINALITIES = "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct, "
    f"count(*) - count({name}) AS n_null FROM passengers"
    for name in ["full_name", *_CATEGORICAL_COLUMNS]
)

CATEGORY_INDEXES = f"""
SELECT passenger_id, {",".join(map(_INDEX_TEMPLATE.format, _CATEGORICAL_COLUMNS))}
FROM passengers {_CODE_JOINS}
"""

FEATURE_VECTORS = f"""
WITH filled AS (
    SELECT * REPLACE ({", ".join(map(_MEAN_OR_ZERO_FILL_TEMPLATE.format, _NUMERIC_COLUMNS))})
    FROM ({_PASSENGERS_WITHOUT_NAN})
)
SELECT passenger_id,
       [{", ".join(f"{a} * {b}" for a, b in combinations(_NUMERIC_COLUMNS, 2))}, {", ".join(_NUMERIC_COLUMNS)},
        {", ".join(f"coalesce({name}_code, 0)" for name in _CATEGORICAL_COLUMNS)}] AS features
FROM filled {_CODE_JOINS}
"""

IMPUTED_PASSENGERS = f"""
SELECT * REPLACE (
    {", ".join(map(_MEAN_FILL_TEMPLATE.format, _NUMERIC_COLUMNS))},
    {",".join(map(_MODE_FILL_TEMPLATE.format, _CATEGORICAL_COLUMNS))}
)
FROM ({_PASSENGERS_WITHOUT_NAN})
"""

NUMERIC_PRODUCTS = f"""
SELECT passenger_id, {", ".join(_SQUARES_AND_PRODUCTS)}
FROM ({_PASSENGERS_WITHOUT_NAN})
"""
