"""Tests for file I/O, batch and keyed tables, and workspace and execution helpers."""

import math
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablecraft import execution, workspace
from tablecraft.session import override_conf
from tablecraft.sources import files as io
from tablecraft.sources.batches import BatchTable
from tablecraft.sources.keyed import PartitionedKeyedTable, KeyedTable
from tests.comparison import assert_rows

TEXTS = [
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "#hash",
    "null",
    "",
    None,
]
TEXTS += ["Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "a/b=50%", "A/B=50%", "007"]


def make_failing_df(df):
    """Return a DataFrame that raises on evaluation to simulate a mid-write failure."""
    return df.repartition(2).filter(F.assert_true(F.rand() < 0).isNull())


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    rows = [(text, 0.1 + 0.2, date(2024, 2, 29), Decimal("-1.50")) for text in TEXTS]
    rows += [("x", math.nan, None, None), ("x", -math.inf, None, None)]
    df = table(rows, "s string, x double, day date, amount decimal(12, 2)")
    path = f"file://{tmp_path}/out"
    assert_rows(io.write_csv(df, path), rows, tolerance=0)
    reordered_df = io.read_csv_by_name(
        spark, path, "x double, s string", multi_line=True
    )
    assert_rows(reordered_df, [(x, text) for text, x, *_ in rows], tolerance=0)


def test_write_csv_overwrites_only_when_replace_is_set(table, tmp_path):
    path = str(tmp_path / "out")
    io.write_csv(table([(1,)], "x int"), path, header=False)
    with pytest.raises(AnalysisException):
        io.write_csv(table([(2,)], "x int"), path)
    assert_rows(io.write_csv(table([(3,)], "x int"), path, replace=True), [(3,)])


def test_read_csv_columns_returns_unique_columns_in_file_order(spark, files):
    input_dir = files({"a.csv": "a,b,c\n1,x,2.5\n"})
    result_df = io.read_csv_columns(spark, input_dir, ["c", "a", "c"], {"c": "double"})
    assert result_df.first().asDict() == {"a": "1", "c": 2.5}
    inferred_df = io.read_csv(spark, input_dir, infer_types=True)
    assert inferred_df.dtypes == [("a", "int"), ("b", "string"), ("c", "double")]
    with pytest.raises(ValueError, match="'d'"):
        io.read_csv_columns(spark, input_dir, ["d"])


def test_schema_inference_treats_na_markers_as_null_in_numeric_columns(spark, files):
    lines = [
        "whole,real,late_text,empty",
        "1,nan,NA,",
        *["2,-inf,5,"] * 1500,
        "3,NA,x,",
    ]
    result_df = io.read_csv(spark, files({"a.csv": "\n".join(lines)}), infer_types=True)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "double",
        "string",
        "double",
    ]
    expected = [(1, None, "NA", None), (2, -math.inf, "5", None), (3, None, "x", None)]
    assert_rows(result_df.distinct(), expected)


def test_read_csv_by_name_handles_quoted_headers_and_malformed_fields(spark, files):
    input_dir = files({"a.csv": f'"""age""",x,id\n63.0,bad,{2**60 + 1}\nold,1.5,2.0\n'})
    result_df = io.read_csv_by_name(spark, input_dir, "id bigint, age int, x double")
    assert_rows(result_df, [(2**60 + 1, 63, None), (2, None, 1.5)])


def test_write_single_csv_writes_all_rows(spark, tmp_path):
    io.write_single_csv(spark.range(5), str(tmp_path / "all.csv"))
    header, *lines = (tmp_path / "all.csv").read_text().split()
    assert (header, sorted(lines)) == ("id", list("01234"))


def test_read_mixed_formats_unions_by_name(spark, files):
    file_contents = {
        "a.csv": "price,model\n1.5,075\n",
        "b.json": '{"model":"j","year":2001}\n',
        "c.xml": "<root><row><model> x </model><price>3</price></row></root>",
    }
    schema = "model string, year int, price double"
    expected = [
        ("a.csv", "075", None, 1.5),
        ("b.json", "j", 2001, None),
        ("c.xml", " x ", None, 3),
    ]
    assert_rows(io.read_mixed_formats(spark, files(file_contents), schema), expected)
    json_only_dir = files({"b.json": file_contents["b.json"]}, "json")
    assert_rows(io.read_mixed_formats(spark, json_only_dir, schema), expected[1:2])


def test_read_mixed_csv_uses_per_file_headers_and_splits_large_files(spark, files):
    file_contents = {
        "large.csv": "model,price\n" + "a,1\n" * 3000,
        "lot [1]+50%.csv": '\nnote,price,Model,model\r\n"x, y",2.5,other, b \r\n',
        "partial.csv": "price\n3\nmany\n",
        "empty.csv": "",
    }
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 2000):
        result_df = io.read_mixed_csv(
            spark, files(file_contents), "model string, price double"
        )
        expected = [("a", 1)] * 3000 + [(" b ", 2.5), (None, 3), (None, None)]
        assert_rows(result_df.drop("file_name"), expected)
        file_partitions_df = result_df.select(
            "file_name", F.spark_partition_id()
        ).distinct()
        assert file_partitions_df.filter("file_name = 'large.csv'").count() > 3


def test_read_whole_files_preserves_names_and_contents(spark, files):
    file_contents = {"lot 1+2 (50%).csv": "a\r\n\nb"}
    assert_rows(io.read_whole_files(spark, files(file_contents)), file_contents.items())


def test_read_json_supports_top_level_array(spark, files):
    input_dir = files({"a.json": '[\n{"k": {"x": 1}},\n{"k": {"y": 2}}\n]'})
    result_df = io.read_json(spark, input_dir, "k map<string, int>", whole_file=True)
    assert_rows(result_df, [({"x": 1},), ({"y": 2},)])


def test_read_parquet_merges_schemas(spark, table, tmp_path):
    table([(1,)], "a int").write.parquet(str(tmp_path), mode="append")
    table([(2,)], "b int").write.parquet(str(tmp_path), mode="append")
    assert_rows(
        io.read_parquet(spark, str(tmp_path)).select("a", "b"), [(1, None), (None, 2)]
    )


def test_batch_table_skips_uncommitted_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    assert batch_table.read().isEmpty()
    uncommitted_batch = batch_table.add(spark.range(5), batch_table.next_number())
    Path(uncommitted_batch.path, "_COMMITTED").unlink()
    batch_table.add(spark.range(2), batch_table.next_number())
    assert_rows(batch_table.read(), [(0,), (1,)])


def test_keyed_table_ignores_stale_and_replayed_rows_and_compacts(
    spark, table, tmp_path
):
    schema = "k string, v string, version int"
    store = KeyedTable(spark, str(tmp_path), schema, ["k"], ["version"], check_every=2)
    initial_rows = [("a", None, 5), ("b", "x", 1)]
    late_rows = [("a", "late", 4), (None, "y", 1)]
    expected = [("a", None, 5), ("b", "x", 1), (None, "y", 1)]
    store.upsert(table(initial_rows, schema))
    store.upsert(table(late_rows, schema))
    assert_rows(store.read(), expected)
    assert store.superseded() == []
    store.upsert(table(late_rows, schema))
    assert len(store.superseded()) == 3
    with pytest.raises(Exception, match="is not true"):
        store.replace(make_failing_df(table(late_rows, schema)))
    assert_rows(store.read(), expected)


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    schema = "id bigint, version bigint"
    store = KeyedTable(spark, str(tmp_path), schema, ["id"], ["version"], check_every=1)
    store.upsert(spark.range(50_000).withColumn("version", F.xxhash64("id")))
    store.upsert(spark.range(1).withColumn("version", F.lit(2**63 - 1)))
    assert store.superseded() == []
    assert_rows(store.read().filter("id = 0"), [(0, 2**63 - 1)])
    store.upsert(spark.range(1, 2).withColumn("version", F.lit(2**63 - 1)))
    assert [Path(path).name[:8] for path in store.superseded()] == [
        "00000002",
        "00000003",
    ]
    assert store.read().count() == 50_000
    assert_rows(store.read().filter("id < 2"), [(0, 2**63 - 1), (1, 2**63 - 1)])


def test_read_group_prunes_other_partitions(spark, table, tmp_path):
    rows = [(text, index) for index, text in enumerate([*TEXTS, "long" * 200])]
    schema = "g string, place int"
    store = PartitionedKeyedTable(
        spark, str(tmp_path), schema, ["g"], order=["place"], within=["place"]
    )
    store.upsert(table([(text, -1) for text in TEXTS], schema))
    store.upsert(table(rows, schema))
    assert_rows(store.read(), rows)
    target_hash = spark.range(1).select(F.xxhash64(F.lit("a/b=50%"))).first()[0]
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name != f"group_hash={target_hash}":
            path.write_bytes(b"unreadable on purpose")
    assert_rows(store.read_group("a/b=50%"), [("a/b=50%", TEXTS.index("a/b=50%"))])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        execution.collect_bounded(spark.range(4), 3, "rows")


def test_repartitions_only_small_inputs(spark):
    small = spark.range(0, 10**5, numPartitions=1)
    large = spark.range(0, 10**9, numPartitions=1)
    assert execution.repartition_if_small(small).rdd.getNumPartitions() == 8
    assert execution.repartition_if_small(large) is large
