"""Small synthetic tables with a known signal and dirty data. All people and values are fictional."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NUM_ROWS = 1500


def write_all_tables(output_dir: Path) -> None:
    """Write the four input tables for the randomised and ML jobs."""
    builders = {
        "heart_exams": ("exam_id", _generate_exams),
        "wine_samples": ("sample_id", _generate_wine_samples),
        "passengers": ("passenger_id", _generate_passengers),
        "flight_legs": (None, _generate_flights),
    }
    generator = np.random.default_rng(7)
    for name, (id_column, build) in builders.items():
        pq.write_table(
            _inject_dirty_data(generator, build(generator), id_column),
            output_dir / f"{name}.parquet",
        )


def _inject_dirty_data(
    generator, columns: dict[str, np.ndarray], id_column: str | None
) -> pa.Table:
    """Add nulls, NaNs, an all-null row, duplicate rows and sparse IDs that exceed 32 bits."""
    arrays = {}
    for name, values in columns.items():
        if values.dtype.kind == "f":
            values = np.where(
                generator.random(NUM_ROWS) < 0.005, np.nan, values.round(2)
            )
        elif values.dtype.kind in "bi":
            values = values.astype("int32")
        arrays[name] = pa.array(
            values, mask=np.r_[True, generator.random(NUM_ROWS - 1) < 0.01]
        )
    table = pa.table(arrays).take([*range(NUM_ROWS), *range(50)])
    return (
        table.add_column(0, id_column, [np.arange(len(table)) ** 4])
        if id_column
        else table
    )


def _generate_exams(generator):
    has_disease = generator.random(NUM_ROWS) < 0.5
    flag_columns = "sex painloc painexer smoke fbs prop nitr pro diuretic exang".split()
    return {
        "age": generator.normal(50 + 8 * has_disease, 11).astype(int),
        **{
            name: generator.choice([0, 1, 9], NUM_ROWS, p=[0.55, 0.44, 0.01])
            for name in flag_columns
        },
        "cp": generator.integers(1, 5, NUM_ROWS),
        "trestbps": generator.normal(135, 15, NUM_ROWS)
        * (generator.random(NUM_ROWS) > 0.01),
        "chol": generator.normal(240, 40, NUM_ROWS),
        "thaldur": generator.normal(9, 3, NUM_ROWS),
        "thalach": generator.normal(155 - 35 * has_disease, 18),
        "oldpeak": generator.exponential(0.5 + has_disease) - 0.2,
        "slope": generator.integers(1, 4, NUM_ROWS),
        "target": has_disease,
    }


def _generate_wine_samples(generator):
    alcohol, acidity = generator.normal(size=(2, NUM_ROWS))
    latent_quality = alcohol - acidity / 2 + generator.normal(0, 0.35, NUM_ROWS)
    return {
        "volatile_acidity": 0.5 + acidity / 10,
        "residual_sugar": generator.lognormal(1, 1, NUM_ROWS),
        "ph": generator.normal(3.2, 0.15, NUM_ROWS)
        * generator.choice([1, 10], NUM_ROWS, p=[0.99, 0.01]),
        "alcohol": 10.5 + alcohol,
        "color": generator.choice(["red", "white", "White", " red"], NUM_ROWS),
        "district": generator.choice(["North", 'South, "Old"', ""], NUM_ROWS),
        "quality": np.clip(6 + latent_quality * 0.8, 4, 8).round().astype(int),
    }


def _generate_passengers(generator):
    is_female = generator.random(NUM_ROWS) < 0.4
    pclass = generator.integers(1, 4, NUM_ROWS)
    tickets = generator.integers(0, 900, NUM_ROWS) * (
        generator.random(NUM_ROWS) > 1 / 3
    )
    return {
        "survived": generator.logistic(3 * is_female - pclass + 1) > 0,
        "pclass": pclass,
        "full_name": np.array(
            [f'Person, "No. {number}"' for number in range(NUM_ROWS)]
        ),
        "sex": np.where(is_female, "female", "male"),
        "age": generator.uniform(1, 80, NUM_ROWS),
        "ticket": np.char.add("T ", tickets.astype(str)),
    }


def _generate_flights(generator):
    return {
        "day_of_week": generator.integers(1, 8, NUM_ROWS),
        "origin": generator.choice(["HUB", "HUB", "hub", ""], NUM_ROWS),
        "arr_delay": np.r_[generator.exponential(20, NUM_ROWS - 1), np.inf],
    }
