"""Tests for parsing and loading CSV uploads, with Python's csv module as the reference implementation."""

import csv
import io
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import HEADER, UPLOADS, write_part
from tests.support import assert_same_rows, collect_by_key, read_table_rows
from tidegauge.functions.csv_text import parse_document
from tidegauge.plans.loading import (
    UPLOAD_SCHEMA,
    ApplicationStore,
    load_data_files,
    load_uploads,
)
from tidegauge.queries import loading, streams
from tidegauge.queries.catalog import APPLICATION_UPLOAD_LAYOUT
from tidegauge.sources.csv_files import read_records
from tidegauge.sources.load_table import LoadTable


def parse_csv_records(content):
    """Parse CSV text into non-empty records. Return None if an unclosed quote consumes the appended sentinel line."""
    *records, last = csv.reader(
        io.StringIO(content.removeprefix("\ufeff") + "\nEND", newline="")
    )
    return [record for record in records if record] if last == ["END"] else None


def read_upload(file):
    """Return a file's status, header and rows. Rows are padded to the header length, with None for missing values."""
    if file["file_name"].lower().endswith((".parquet", ".pq")):
        return "unreadable", None, None
    if not file["file_name"].lower().endswith(".csv"):
        return "unsupported", None, None
    records = None if file["content"] is None else parse_csv_records(file["content"])
    if not records or any(len(record) > len(records[0]) for record in records):
        return "unreadable", None, None
    header, *rows = records
    padded = [row + [""] * (len(header) - len(row)) for row in rows]
    cells = [
        [None if cell in ("", "NA", "N/A", "NaN", "null") else cell for cell in row]
        for row in padded
    ]
    return (
        (
            "ok"
            if set(APPLICATION_UPLOAD_LAYOUT.required) <= set(header)
            else "missing_columns"
        ),
        header,
        cells,
    )


def parse_number(cell):
    try:
        return float(cell) if re.fullmatch(r"[-+.eE0-9 ]+", cell or "") else None
    except ValueError:
        return None


def get_accepted_uploads(tables):
    uploads = [
        (file, *read_upload(file)) for file in read_table_rows(tables, "landing_files")
    ]
    return [
        (file, header, rows) for file, status, header, rows in uploads if status == "ok"
    ]


def test_parse_document_matches_csv_module_on_random_input(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        "é😀",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "\N{LINE SEPARATOR}",
    ]
    documents = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    documents_df = spark.createDataFrame(
        [(text,) for text in documents], "content string"
    )
    for content, records in documents_df.select(
        "content", parse_document(F.col("content"))
    ).collect():
        assert records == parse_csv_records(content), repr(content)


def test_read_records_matches_csv_module_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(4)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\r\n"]
    documents = [
        "".join(rng.choices(tokens, k=rng.randrange(30) if index else 9000))
        for index in range(300)
    ]
    for index, text in enumerate(documents):
        (tmp_path / str(index)).write_bytes(text.encode())
    rows_by_file = brute_force.group_rows(
        sorted(read_records(spark, [str(tmp_path)]).collect(), key=lambda row: row[:2]),
        "file",
    )
    for index, text in enumerate(documents):
        records = [row.fields for row in rows_by_file[f"file:{tmp_path}/{index}"]]
        assert (None if None in records else records) == parse_csv_records(text), repr(
            text
        )


def test_file_report(spark, tables):
    expected = []
    for file in read_table_rows(tables, "landing_files"):
        status, header, rows = read_upload(file)
        counts = dict.fromkeys(
            ["missing_columns", "row_count", "column_count", "null_count"]
        )
        if header:
            missing_columns = [
                name
                for name in APPLICATION_UPLOAD_LAYOUT.required
                if name not in header
            ]
            counts = dict(
                zip(
                    counts,
                    [
                        missing_columns,
                        len(rows),
                        len(header),
                        sum(row.count(None) for row in rows),
                    ],
                )
            )
        size = len((file["content"] or "").encode())
        expected.append(
            {"file_id": file["file_id"], "status": status, **counts, "size_bytes": size}
        )
    assert_same_rows(loading.load_uploaded_files(spark, tables), expected)


def test_typed_rows(spark, tables):
    typed_df = loading.typed_rows(spark, tables)
    expected = []
    for file, header, rows in get_accepted_uploads(tables):
        for row_no, row in enumerate(rows, 1):
            cells = dict(reversed(list(zip(header, row))))
            values = {
                name: cells.get(field)
                for name, field in APPLICATION_UPLOAD_LAYOUT.text.items()
            }
            values |= {
                name: parse_number(cells.get(field))
                for name, field in APPLICATION_UPLOAD_LAYOUT.numeric.items()
            }
            populated_columns = [
                name
                for name, field in APPLICATION_UPLOAD_LAYOUT.numeric.items()
                if cells.get(field)
            ]
            invalid_columns = [
                name for name in populated_columns if values[name] is None
            ]
            values |= {
                "file_id": file["file_id"],
                "row_no": row_no,
                "bad_numbers": len(invalid_columns),
            }
            expected.append({name: values[name] for name in typed_df.columns})
    assert_same_rows(typed_df, expected)


def test_column_types(spark, tables):
    expected = []
    for file, header, rows in get_accepted_uploads(tables):
        for index, name in enumerate(header):
            values = brute_force.non_null_values(rows, index)
            column_type = (
                "numerical"
                if all(parse_number(value) is not None for value in values)
                else "categorical"
            )
            expected.append(
                {
                    "file_id": file["file_id"],
                    "column_no": index + 1,
                    "column_name": name,
                }
                | {
                    "missing_count": len(rows) - len(values),
                    "inferred_type": column_type if values else None,
                }
            )
    for columns in brute_force.group_rows(expected, "column_name").values():
        type_counts = Counter(brute_force.non_null_values(columns, "inferred_type"))
        most_common_type = min(
            type_counts,
            key=lambda column_type: (-type_counts[column_type], column_type),
            default=None,
        )
        for column in columns:
            column |= {
                "usual_type": most_common_type,
                "differs": column["inferred_type"] not in (None, most_common_type),
            }
    assert_same_rows(loading.compare_upload_column_types(spark, tables), expected)


def test_streaming_daily_totals(spark, tables):
    files_per_day = Counter(
        file["landed_at"].date() for file in read_table_rows(tables, "landing_files")
    )
    loaded = brute_force.group_rows(
        [
            (file["landed_at"].date(), len(rows))
            for file, _, rows in get_accepted_uploads(tables)
        ],
        0,
    )
    expected = [
        {
            "landed_day": day,
            "accepted_files": len(loaded[day]),
            "refused_files": count - len(loaded[day]),
        }
        | {"rows_loaded": sum(row_count for _, row_count in loaded[day])}
        for day, count in files_per_day.items()
    ]
    assert_same_rows(streams.ingest_files(spark, tables), expected)


def make_upload_rows(start, stop):
    return [
        {"file_id": i, "file_name": name, "content": text}
        for i, (name, text) in enumerate(UPLOADS)
    ][start:stop]


def test_load_is_idempotent_across_reruns_and_partial_failure(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "uploads"
    output = str(tmp_path / "out")
    write_part(source, "first", make_upload_rows(0, 2), UPLOAD_SCHEMA)
    load_uploads(spark, source, output, APPLICATION_UPLOAD_LAYOUT)
    write_part(source, "second", make_upload_rows(2, 8), UPLOAD_SCHEMA)

    def fail_before_log_write(table, *args, original_put=LoadTable.put):
        return 1 / 0 if table.path.endswith("files") else original_put(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadTable, "put", fail_before_log_write)
        load_uploads(spark, source, output, APPLICATION_UPLOAD_LAYOUT)
    store = ApplicationStore(spark, output, APPLICATION_UPLOAD_LAYOUT)
    assert {row.file_id for row in store.rows().collect()} == {0, 1}

    load_uploads(spark, source, output, APPLICATION_UPLOAD_LAYOUT)
    log = collect_by_key(
        load_uploads(spark, source, output, APPLICATION_UPLOAD_LAYOUT), "file_id"
    )
    assert Counter(
        file_id for file_id, _ in collect_by_key(store.rows(), "file_id", "row_no")
    ) == {0: 3, 1: 4, 2: 3, 3: 2}
    assert [log[file_id]["reason"] for file_id in (4, 5, 6, 7)] == [
        None,
        "the header lacks ApplicantIncome, Credit_History",
        "a row is longer than the header",
        "a quote is never closed",
    ]


def test_loads_files_by_extension_and_skips_rejected_files(spark, tmp_path):
    file_contents = {
        "good.CSV": f"{HEADER}\nL1,NA,100,12k,1\n",
        "narrow.csv": "ApplicantIncome\n1\n",
        "notes.txt": "hello",
        "broken.parquet": "made-up text in place of Parquet data",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    schema = "ApplicantIncome bigint, LoanAmount double, Credit_History double"
    write_part(tmp_path, "typed", [{"ApplicantIncome": 5, "LoanAmount": 1e10}], schema)
    paths = [str(tmp_path / name) for name in (*file_contents, "typed.parquet")]
    output = str(tmp_path / "out")

    load_data_files(spark, paths[:2], output, APPLICATION_UPLOAD_LAYOUT)
    log = collect_by_key(
        load_data_files(spark, paths, output, APPLICATION_UPLOAD_LAYOUT), "file_name"
    )
    assert {
        name: (entry["status"], entry["null_count"]) for name, entry in log.items()
    } == {
        "good.CSV": ("ok", 1),
        "narrow.csv": ("missing_columns", 0),
        "notes.txt": ("unsupported", None),
        "broken.parquet": ("unreadable", None),
        "typed.parquet": ("ok", 1),
    }
    stored_df = ApplicationStore(spark, output, APPLICATION_UPLOAD_LAYOUT).rows()
    stored_rows = stored_df.select(
        "applicant_income", "loan_amount", "bad_numbers"
    ).collect()
    assert sorted(map(tuple, stored_rows)) == [(5.0, 1e10, 0), (100.0, None, 1)]


def test_file_and_upload_loaders_produce_same_status_counts_and_rows(spark, tmp_path):
    # The malformed documents are synthetic test data.
    malformed = [
        ("lost.csv", f"{HEADER}\nL1,M,1,2,1,,lost\n"),
        ("open.csv", f'{HEADER}\nL1\n"L2\nL3\nL4\n'),
    ]
    documents = [
        (f"{i} [é]%20{name}", text)
        for i, (name, text) in enumerate(UPLOADS + malformed)
        if text is not None
    ]
    for name, text in documents:
        (tmp_path / name).write_bytes(text.encode())
    upload_rows = [
        {"file_id": i, "file_name": name, "content": text}
        for i, (name, text) in enumerate(documents)
    ]
    write_part(tmp_path, "uploads", upload_rows, UPLOAD_SCHEMA)
    load_uploads(
        spark, tmp_path / "uploads.parquet", tmp_path / "a", APPLICATION_UPLOAD_LAYOUT
    )
    load_data_files(
        spark,
        [tmp_path / name for name, _ in documents],
        tmp_path / "b",
        APPLICATION_UPLOAD_LAYOUT,
    )

    stores = [
        ApplicationStore(spark, tmp_path / name, APPLICATION_UPLOAD_LAYOUT)
        for name in "ab"
    ]
    from_uploads, from_files = (
        collect_by_key(store.files().drop("file_id", "reason"), "file_name")
        for store in stores
    )
    assert from_files == from_uploads
    from_uploads, from_files = (
        Counter(store.rows().drop("file_id", "row_no").collect()) for store in stores
    )
    assert from_files == from_uploads


def test_load_skips_corrupt_parquet_deduplicates_paths_and_bounds_job_count(
    spark, tmp_path
):
    def load_and_count_jobs(folder, copies):
        folder.mkdir()
        for index in range(copies):
            (folder / f"{index}.csv").write_text(f"{HEADER}\nL1,Male,1,2,3\n")
            pq.write_table(
                pa.table(dict.fromkeys(APPLICATION_UPLOAD_LAYOUT.required, range(500))),
                folder / f"{index}.pq",
            )
        # Simulate corruption by overwriting the first page and leaving the footer intact.
        (folder / "0.pq").write_bytes(
            b"PAR1" + b"\xff" * 200 + (folder / "0.pq").read_bytes()[204:]
        )
        paths = [
            *sorted(folder.iterdir()),
            f"{folder}/./1.csv",
            f"file://{folder}/1.pq",
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(folder))
        log_df = load_data_files(
            spark, paths, folder / "out", APPLICATION_UPLOAD_LAYOUT
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert dict(log_df.groupBy("status").count().collect()) == {
            "ok": 2 * copies - 1,
            "unreadable": 1,
        }
        assert ApplicationStore(
            spark, folder / "out", APPLICATION_UPLOAD_LAYOUT
        ).rows().count() == copies + 500 * (copies - 1)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))

    assert (
        0
        < load_and_count_jobs(tmp_path / "many", 12)
        <= load_and_count_jobs(tmp_path / "few", 2) + 1
    )


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_uploads(
            spark,
            tmp_path / "nothing.parquet",
            tmp_path / "out",
            APPLICATION_UPLOAD_LAYOUT,
        )
    with pytest.raises(FileNotFoundError):
        load_data_files(
            spark,
            [tmp_path / "nothing.csv"],
            tmp_path / "out",
            APPLICATION_UPLOAD_LAYOUT,
        )
