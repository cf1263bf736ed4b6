"""Tests for jobs that read a directory of files. The malformed input lines are synthetic."""

import ast
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tablecraft import cli
from tablecraft.plans import census, flights, orders, words
from tablecraft.sources.files import read_csv
from tests.comparison import assert_rows

EXAMS_CSV = """\
exam_id,chol,age,sex,painloc,painexer,cp,trestbps,smoke,fbs,prop,nitr,pro,diuretic,\
thaldur,thalach,exang,oldpeak,slope,target
1,200,63.0,1,,,4,0,,0,9,0,0,0,1.0,100,1,-1,2,1
2,,17,0,1,,3,120,9,22,9,0,0,0,1.5,NaN,0,0,1,0
3,210,,1,0,,,141,1,,0,0,0,0,,103,,0,,
4,0,80,2,1,,1,NaN,,0,,0,0,0,,,,10,,1
5,220,30,0,1,,1,120,0,1,,0,0,0,,,,,,0
"""

ORDER_WRITES_CSV = """\
write_id,load_date,customer_id,order_id,order_date,total_amount,product_category,quantity
2,2024-01-01,C1,O7,2024-03-01,5.00,Toys,1
1,2024-01-02,C1,O7,2024-03-02,9.00,Pets,9
3,2024-01-02,C1,O10,2024-03-03,,"",
4,2024-01-02,c1,O7,2024-03-05,-1.25,Toys,2
5,2024-01-02,"",O8,2024-03-01,1.00,Toys,1
6,2024-01-02,C1,,2024-03-01,1.00,Toys,1
"""

CENSUS_ROW_TEMPLATE = (
    "39, Gov, 100000, School, 13, {}, Clerk, Own, A, Male, 10, 0, 40.75, ?, <=50K"
)


@pytest.fixture
def flight_csv(files):
    lines = [
        f"{i % 7 + 1},{int(i % 70 == 0)},{i % 300},{i % 300 * 8}, 0{i}"
        for i in range(2100)
    ]
    header = "day_of_week,cancelled,air_time,distance,tail"
    sparse_line = ",1,,,"
    return files({"f.csv": "\n".join([header, *lines, sparse_line])})


def test_weekday_report_is_sorted_by_weekday(spark, flight_csv):
    expected = [(1, 300, 30, 10.0)] + [(day, 300, 0, 0.0) for day in range(2, 8)]
    assert flights.run_weekday_report(spark, flight_csv).collect() == expected


def test_exploration_outputs_use_same_sample(spark, flight_csv, tmp_path):
    report = flights.run_sampled_exploration(
        spark, flight_csv, str(tmp_path), size=700
    ).toPandas()
    assert list(report.day_of_week) == list(range(1, 8))
    assert set(report.sample_size) == {700}
    assert report.n_flights.between(60, 140).all()
    for output_name, num_measures in (("histograms", 2), ("density", 1)):
        counts = spark.read.parquet(str(tmp_path / output_name)).toPandas().n
        assert counts.sum() == num_measures * report.n_flights.sum()


def test_sample_export_writes_same_unmodified_rows_to_both_outputs(
    spark, flight_csv, tmp_path
):
    rows = flights.run_sample_export(
        spark, flight_csv, str(tmp_path), share=0.1
    ).collect()
    assert 150 < len(set(rows)) == len(rows) < 270
    assert set(rows) <= set(read_csv(spark, flight_csv).collect())
    assert_rows(read_csv(spark, str(tmp_path / "sample.csv")), rows)
    with pytest.raises(AnalysisException):
        flights.run_sample_export(spark, flight_csv, str(tmp_path))


def test_parts_only_export_skips_single_file_output(spark, flight_csv, tmp_path):
    flights.run_sample_export(spark, flight_csv, str(tmp_path / "out"), parts_only=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["parts"]


def test_census_reader_nulls_malformed_fields_independently(spark, files):
    lines = [
        "",
        "   ",
        "forty,,3000000000,  ,-7.9,\tx ",
        CENSUS_ROW_TEMPLATE.format("Widowed") + ", x, y",
    ]
    short_row, full_row = census.read_census_folder(
        spark, files({"a.csv": "\n".join(lines)})
    ).collect()
    assert short_row == (None, None, None, "", -7, "\tx", *[None] * 9)
    assert (full_row.hours_per_week, full_row.native_country, full_row.income) == (
        40,
        "?",
        "<=50K",
    )


def test_census_join_keeps_unmatched_statuses_from_both_sides(spark, files, tmp_path):
    lines = [
        CENSUS_ROW_TEMPLATE.format(status)
        for status in ("Widowed", "Widowed", "divorced")
    ] + ["1,x"]
    prepared_df = census.run_preparation(
        spark, files({"a.csv": "\r\n".join(lines)}), str(tmp_path)
    )
    expected = [("Widowed", 10**10, 3.58)] * 2 + [("divorced", 10**10, None)]
    expected += [(None, None, male_rate) for male_rate in (47.35, 67.54, 10.82)]
    assert_rows(
        prepared_df.select("marital_status", "fnlwgt_x_fnlwgt", "male"), expected
    )
    capital_gain_df = read_csv(spark, str(tmp_path / "capital_gain"), infer_types=True)
    assert_rows(capital_gain_df, [("Widowed", 2, 10.0), ("divorced", 1, 10.0)])


def test_word_count_does_not_normalize_tokens(spark, files, tmp_path):
    texts = {
        "a.txt": "it's it's\r\n\r\nIt's  it's\r",
        "b.txt": "null null null ",
        "empty.txt": "",
    }
    input_dir = files({**texts, "notes.md": "it's"})
    expected = [("", 3), ("it's", 3), ("null", 3)]
    assert_rows(words.run_word_count(spark, input_dir, str(tmp_path / "out")), expected)
    lines = "".join(
        part.read_text() for part in (tmp_path / "out").glob("part-*")
    ).splitlines()
    assert sorted(map(ast.literal_eval, lines)) == expected


def test_order_load_is_idempotent(spark, files, tmp_path):
    input_dir = files({"writes.csv": ORDER_WRITES_CSV})
    store_dir = str(tmp_path / "store")
    expected = [
        ("C1", "O7", date(2024, 3, 1), Decimal("5.00"), "Toys", 1, 2),
        ("C1", "O10", date(2024, 3, 3), None, "", None, 3),
        ("c1", "O7", date(2024, 3, 5), Decimal("-1.25"), "Toys", 2, 4),
    ]
    for _ in range(2):
        assert_rows(orders.load_order_csv(spark, input_dir, store_dir), expected)
    store = orders.OrderStore(spark, store_dir)
    assert_rows(store.rejected().select("write_id"), [(5,), (6,)])
    customer_orders_df = store.of_customer("C1")
    assert_rows(
        customer_orders_df.select("order_id", "result_position"),
        [("O10", 1), ("O7", 2)],
    )
    toy_orders_df = store.in_category("Toys", date(2024, 3, 1), date(2024, 3, 5))
    assert_rows(
        toy_orders_df.select("customer_id", "result_position"), [("C1", 1), ("c1", 2)]
    )
    assert store.category_index().count() == 2


def test_merge_upserts_batch_and_is_idempotent(spark, table, tmp_path):
    def build_writes(*rows):
        full_rows = [
            ("C", order_id, None, None, None, *rest) for order_id, *rest in rows
        ]
        return table(full_rows, orders.WRITE_SCHEMA)

    store = orders.OrderStore(spark, str(tmp_path))
    store.put(build_writes(("a", 1, 9), ("b", 1, 8)))
    batch_df = build_writes(("b", 5, 1), ("b", None, 2), ("c", 3, 3))
    actions_df = store.merge(batch_df).select("order_id", "action")
    assert_rows(actions_df, [("a", "kept"), ("b", "replaced"), ("c", "inserted")])
    store.merge(batch_df)
    assert_rows(
        store.orders().select("order_id", "quantity"), [("a", 1), ("b", None), ("c", 3)]
    )


def test_cli_runs_job_with_options(spark, files, tmp_path, capsys):
    input_dir = files({"a.txt": "twice twice once"})
    cli.main(
        ["word-count", input_dir, str(tmp_path / "out"), "--min-count", "2"], spark
    )
    stdout = capsys.readouterr().out
    assert "twice" in stdout and "once" not in stdout
