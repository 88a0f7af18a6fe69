from types import SimpleNamespace

import pytest

from tests.odd_tables import write_part
from tests.support import collect_rows
from tidegauge import workspace
from tidegauge.errors import CorruptSourceError, SchemaError, UnsupportedFormatError
from tidegauge.sources.files import file_metadata, read_table, save_table
from tidegauge.sources.load_table import LoadTable, merge_by_latest, merge_by_sum


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    path = tmp_path / "loans.CSV"
    path.write_bytes(
        b"\xef\xbb\xbfid,n,x.y,flag,kids\r\nA,1,NA,True,0\r\n\r\nB,N/A,2.5,false,3+\r\nC\r\n"
    )
    df = read_table(spark, path, required=["id", "x.y"])
    assert dict(df.dtypes) == {
        "id": "string",
        "n": "bigint",
        "x.y": "double",
        "flag": "boolean",
        "kids": "string",
    }
    assert [tuple(row) for row in df.collect()] == [
        ("A", 1, None, True, "0"),
        ("B", None, 2.5, False, "3+"),
        ("C", None, None, None, None),
    ]


def test_csv_supports_escaped_quotes_and_multiline_fields(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"a ""b"",\nc"\n2,d\n')
    assert dict(read_table(spark, tmp_path / "notes.csv").collect()) == {
        1: 'a "b",\nc',
        2: "d",
    }


def test_csv_with_unescaped_quote_stays_splittable_and_is_parsed_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    (tmp_path / "tall.csv").write_text(
        "id,height\n" + "1,tall\n" * 10_000 + '2,5" tall\n'
    )
    df = read_table(spark, tmp_path / "tall.csv")
    assert dict(df.groupBy("height").count().collect()) == {
        "tall": 10_000,
        '5" tall': 1,
    }
    assert df.rdd.getNumPartitions() >= 4 and not any(
        file.endswith(".csv") for file in df.inputFiles()
    )


def test_csv_directory_requires_matching_headers(spark, tmp_path):
    csv_dir = tmp_path / "loans.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("x,y\n1,2\n")
    (csv_dir / "b.csv").write_text("x,y\n3,4\n")
    assert dict(read_table(spark, csv_dir).collect()) == {1: 2, 3: 4}
    assert dict(read_table(spark, csv_dir, schema="x string, y int").collect()) == {
        "1": 2,
        "3": 4,
    }
    (csv_dir / "c.csv").write_text("y,x\n6,5\n")
    with pytest.raises(CorruptSourceError, match="another header"):
        read_table(spark, csv_dir)


def test_reads_parquet_from_directory_or_either_file_extension(spark, tmp_path):
    write_part(tmp_path / "table", "rows", [{"x": 1}], "x int")
    (tmp_path / "rows.PQ").write_bytes(
        (tmp_path / "table" / "rows.parquet").read_bytes()
    )
    for name in ("table", "table/rows.parquet", "rows.PQ"):
        assert collect_rows(read_table(spark, tmp_path / name)) == [{"x": 1}]


# The invalid file contents are synthetic test data.
@pytest.mark.parametrize(
    ("name", "content", "error"),
    [
        ("a.csv", None, FileNotFoundError),
        ("a.xlsx", "x\n1\n", UnsupportedFormatError),
        ("a.parquet", "x\n1\n", CorruptSourceError),
        ("a.csv", "", CorruptSourceError),
        ("a.csv", "x\n1\n2,3\n", CorruptSourceError),
        ("a.csv", "x\n1\n2,,3\n", CorruptSourceError),
        ("a.csv", 'x\n"1\n2\n', CorruptSourceError),
        ("a.csv", "X\n1\n", SchemaError),
    ],
)
def test_invalid_files_raise_specific_errors(spark, tmp_path, name, content, error):
    if content is not None:
        (tmp_path / name).write_text(content)
    with pytest.raises(error):
        read_table(spark, tmp_path / name, required=["x"])


def test_file_metadata(spark, tmp_path):
    (tmp_path / "two.csv").write_text("a,b,c\n1,,1\n2,3,0\n")
    assert file_metadata(spark, tmp_path / "two.csv", ["a", "z"]).first().asDict() == {
        "file_name": "two.csv",
        "size_bytes": 17,
        "row_count": 2,
        "column_count": 3,
        "column_names": ["a", "b", "c"],
        "null_cells": 1,
        "missing_required": ["z"],
    }


def test_overwrite_backs_up_existing_data_and_leaves_it_intact_on_failure(
    spark, tmp_path
):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("someone's work")
    save_table(spark.range(3), tmp_path, "result")
    assert [file.read_text() for file in tmp_path.glob("_replaced/result.*/*")] == [
        "someone's work"
    ]

    with pytest.raises(Exception, match="stopped halfway"):
        save_table(
            spark.range(5).selectExpr("int(raise_error('stopped halfway')) AS id"),
            tmp_path,
            "result",
        )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert (
        save_table(
            spark.read.parquet(str(tmp_path / "result")).filter("id > 0"),
            tmp_path,
            "result",
        ).count()
        == 2
    )


def test_load_sums_are_correct_across_retries_and_compactions(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), merge_by_sum(["key"]), compact_every=2)
    for load_id in (0, 1, 1, 2, 2, 3, 4):
        table.put(
            load_id,
            spark.sql(
                f"SELECT 'all' AS key, {10**load_id}L AS n UNION ALL SELECT 'load {load_id}', 1L"
            ),
        )
    assert dict(table.read().collect()) == {
        "all": 11111,
        **{f"load {load_id}": 1 for load_id in range(5)},
    }
    assert dict(table.read(before=3).collect())["all"] == 111
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_appended_loads_are_compacted_in_tiers(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), compact_every=3)
    for load_id in range(14):
        table.put(table.next_load(), spark.range(load_id, load_id + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(14))
    scanned_dirs = {
        file.removeprefix(f"file://{tmp_path}/").rpartition("/")[0]
        for file in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "_merged/from=0/before=9",
        "_merged/from=9/before=12",
        "load=12",
        "load=13",
    }
    assert spark.read.parquet(f"{tmp_path}/_merged/*/*").count() == 3 + 3 + 9 + 3


def test_uncommitted_load_is_not_read(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), merge_by_latest(["key"], "version"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.put(0, spark.sql("SELECT 'k' AS key, 1 AS version"))
    write_part(
        tmp_path / "load=1",
        "half-written",
        [{"key": "k", "version": 2}],
        "key string, version int",
    )
    assert (table.next_load(), collect_rows(table.read())) == (
        1,
        [{"key": "k", "version": 1}],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))
