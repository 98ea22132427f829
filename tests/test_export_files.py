"""Test validation, type inference and ingestion of branch export files against Python's CSV reader."""

import re
from collections import Counter, defaultdict

import pytest

from doorstep.plans import loading
from doorstep.schemas import REQUIRED_COLUMNS
from doorstep.sources.branch_folder import BRANCH_LAYOUTS, import_branch_folder
from doorstep.sources.export_files import BRANCH_TABLES
from doorstep.sources.ingest import ORDER_LAYOUT, REVIEW_LAYOUT, IngestTable
from doorstep.sources.parquet import read_table
from tests.branch_files import (
    make_branch_files,
    load_valid_records,
    load_files,
    parse_csv,
    values_by_name,
)
from tests.helpers import assert_same_rows, read_rows, table


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_validation(spark, data_dir):
    expected, first_file_ids = [], {}
    for file in sorted(
        read_rows(data_dir, "export_files"), key=lambda file: file["file_id"]
    ):
        file_id = file["file_id"]
        source = file["source_table"]
        header, records = parse_csv(file["content"])
        if header is None:
            expected.append((file_id, source, "empty", None, 0, 0, 0, None))
            continue
        missing_cols = (
            ",".join(sorted(set(REQUIRED_COLUMNS[source]) - set(header)))
            if source in BRANCH_TABLES
            else ""
        )
        n_short, n_long = (
            sum(sign * (len(record) - len(header)) > 0 for record in records)
            for sign in (-1, 1)
        )
        status = "missing_columns" if missing_cols else "ok"
        duplicate_of = first_file_ids.get((source, file["content"]))
        first_file_ids.setdefault((source, file["content"]), file_id)
        expected.append(
            (
                file_id,
                source,
                status,
                missing_cols or None,
                len(records),
                n_short,
                n_long,
                duplicate_of,
            )
        )

    assert_same_rows(loading.validate_export_files(spark, data_dir), expected)


def infer_narrowest_type(values):
    def is_decimal(text):
        try:
            return float(text) is not None and set(text) <= set("0123456789+-.eE")
        except ValueError:
            return False

    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]{1,18}", text),
        "double": is_decimal,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (dtype for dtype, check in type_checks.items() if all(map(check, values))),
        "string",
    )


def test_type_inference(spark, data_dir):
    n_files, values = Counter(), defaultdict(list)
    for file in read_rows(data_dir, "export_files"):
        header, records = parse_csv(file["content"])
        n_files.update((file["source_table"], name) for name in header or ())
        for record in records:
            if len(record) <= len(header):
                for name, value in values_by_name(header, record).items():
                    values[file["source_table"], name].append(value)
    non_null = {
        column: [value for value in values[column] if value is not None]
        for column in n_files
    }

    assert_same_rows(
        loading.infer_export_types(spark, data_dir),
        [
            (
                *key,
                infer_narrowest_type(non_null[key]),
                n,
                len(non_null[key]),
                values[key].count(None),
            )
            for key, n in n_files.items()
        ],
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (loading.ingest_order_files, ORDER_LAYOUT),
        (loading.ingest_review_files, REVIEW_LAYOUT),
    ],
)
def test_every_record_is_loaded_or_quarantined_once(
    spark, data_dir, tmp_path, job, layout
):
    files = read_rows(data_dir, "export_files")
    rejected = [
        (*location, outcome)
        for outcome, location in load_files(files, layout)
        if outcome != "good_record"
    ]

    for _ in range(2):
        assert_same_rows(
            job(spark, data_dir, str(tmp_path)), load_valid_records(files, layout)
        )

    quarantine = IngestTable(spark, str(tmp_path), layout).quarantine()
    assert_same_rows(quarantine.select("file_id", "line_no", "outcome"), rejected)


def test_quarantine_report_matches_quarantined_records(spark, data_dir, tmp_path):
    file_ids = defaultdict(list)
    for layout in (ORDER_LAYOUT, REVIEW_LAYOUT):
        ingest = IngestTable(spark, str(tmp_path / layout.source_table), layout)
        ingest.load(read_table(spark, data_dir, "export_files"))
        for row in ingest.quarantine().collect():
            file_ids[layout.source_table, row.outcome, row.reason].append(row.file_id)

    expected = [
        (*group, len(ids), len(set(ids)), min(ids)) for group, ids in file_ids.items()
    ]
    assert_same_rows(loading.quarantine_report(spark, data_dir), expected)


def test_quarantine_stores_reason_and_raw_text(spark, tmp_path):
    contents = [
        None,
        "order_id\na\n",
        'review_id,order_id,review_score\nr,o,5,"x\ny"\n,o\nr,o,five\nr,o,5',
    ]
    files = [
        {"file_id": n, "source_table": "order_reviews", "content": content}
        for n, content in enumerate(contents)
    ]
    ingest = IngestTable(spark, str(tmp_path), REVIEW_LAYOUT)

    ingest.load(table(spark, "export_files", files))

    assert dict(ingest.quarantine().select("reason", "text").collect()) == {
        "no header": None,
        "missing columns: review_id": "order_id\na\n",
        "too many fields": 'r,o,5,"x\ny"',
        "missing review_id": ",o",
        "malformed review_score": "r,o,five",
    }


def test_interrupted_load_commits_nothing_and_can_be_retried(
    spark, tmp_path, interrupt
):
    files = make_branch_files()
    ingest = IngestTable(spark, str(tmp_path), ORDER_LAYOUT)
    ingest.load(table(spark, "export_files", files[:1]))

    interrupt("batch=1")
    with pytest.raises(InterruptedError):
        ingest.load(table(spark, "export_files", files[:2]))
    assert_same_rows(ingest.records(), load_valid_records(files[:1], ORDER_LAYOUT))

    ingest.load(table(spark, "export_files", files))
    assert_same_rows(ingest.records(), load_valid_records(files, ORDER_LAYOUT))


def test_large_load_is_split_into_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("doorstep.sources.ingest.FILES_PER_INSTALMENT", 4)
    ingest = IngestTable(spark, str(tmp_path), ORDER_LAYOUT)
    ingest.load(table(spark, "export_files", make_branch_files()))
    assert len(list(tmp_path.glob("batch=*"))) == 3
    assert_same_rows(
        ingest.records(), load_valid_records(make_branch_files(), ORDER_LAYOUT)
    )


def test_branch_folder_import_is_idempotent_and_quarantines_with_file_names(
    spark, data_dir, tmp_path
):
    customers_csv = "customer_state,customer_id,customer_zip_code_prefix\n😀,a,007\nN,b,7.0\nN,,7\nN,c, 7"
    payments_csv = (
        "order_id,payment_type,payment_value\na,card,1e2\nb,card,1d\nc,,100.0\nd"
    )
    files = [
        file
        for file in read_rows(data_dir, "export_files")
        if file["content"] is not None
    ] + [
        {
            "file_id": "é 1+1",
            "source_table": "shop_customers",
            "content": customers_csv,
        },
        {"file_id": "100%", "source_table": "order_payments", "content": payments_csv},
        {"file_id": "no bytes", "source_table": "order_payments", "content": ""},
    ]
    input_dir = tmp_path / "in box"
    out_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="branch folder"):
        import_branch_folder(spark, str(input_dir), out_dir)
    input_dir.mkdir()
    (input_dir / "shop_customers_1.csv").write_text(customers_csv + "\nN,unwanted,1")
    for file in files:
        (input_dir / f"my-{file['source_table']}_{file['file_id']}.txt").write_bytes(
            file["content"].encode()
        )

    profiles = [
        import_branch_folder(spark, str(input_dir), out_dir, "my-", ".txt").collect()
        for _ in range(2)
    ]

    unique_files = {
        (file["source_table"], file["content"]): file for file in files
    }.values()
    expected = []
    for layout in BRANCH_LAYOUTS:
        records = load_valid_records(unique_files, layout)
        for col_index, (name, dtype) in enumerate(layout.schema.items(), start=1):
            values = [
                record[col_index] for record in records if record[col_index] is not None
            ]
            n_chars = sum(map(len, values)) if dtype == "string" else None
            counts = len(records), len(records) - len(values), len(set(values)), n_chars
            expected.append((layout.source_table, name, *counts))
        quarantine = (
            IngestTable(spark, f"{out_dir}/{layout.source_table}", layout)
            .quarantine()
            .collect()
        )
        assert len(quarantine) == len(list(load_files(unique_files, layout))) - len(
            records
        )
        assert all(
            row.reason and (input_dir / row.file_name).exists() for row in quarantine
        )
    for profile in profiles:
        assert_same_rows(profile, expected)
