"""Synthetic branch-shop CSV files, many deliberately malformed, and a pure-Python reference parser."""

import csv
import datetime
import io
import re
from collections.abc import Iterable, Iterator, Mapping

from doorstep.functions.csv_text import MISSING_MARKERS
from doorstep.schemas import REQUIRED_COLUMNS
from doorstep.sources.ingest import ORDER_LAYOUT, FileLayout
from tests.helpers import parse_timestamp

ORDER_HEADER = ",".join(ORDER_LAYOUT.columns)
ORDERS_CSV = "\n".join(
    [
        ORDER_HEADER,
        "a, c ,2024-03-10 02:30:00,NA,,2024-03-12 23:59:59,2024-03-12",
        "a, c ,2024-03-10 02:30:00,NA,,2024-03-12 23:59:59,2024-03-12",
        'late,"",2024-02-29,,,"2024-03-13",2024-03-12',
        "unpromised,c,,,,2024-03-13",
        "short",
        " ",
        '""',
        ",c",
        "long,c,,,,,,",
        "leap,c,2023-02-29",
        "midnight,c,2024-01-01 24:00:00",
        "second,c,2024-01-01 10:00:60",
        "zero,c,0000-01-01",
        "iso,c,2024-01-01T10:00:00",
        "padded,c, 2024-01-01",
        'broken,c,"2024-01-01\n"',
        "digits,c,٢٠٢٤-01-01",
    ]
)
REVIEWS_CSV = "\r\n".join(
    [
        '\ufeff\r\n"review_comment_message",order_id,"a ""note"", really",review_score,review_id',
        '"one\r\n\r\ntwo\nthree\r",o,,005,r1',
        "",
        '" say ""hi"", \\ 😀\t",,,,r2',
        '"""",o,,999999999,r3',
        '5" disk\rdrive,o,,"NULL",r4',
        '"' + 'word, ""x""\n' * 3000 + '",o,,1,r5',
        "negative,o,,-1,r6",
        "huge,o,,1000000000,r7",
        "fraction,o,,4.0,r8",
        "anonymous,o,,4,#N/A N/A\r\n",
    ]
)
TYPE_INFERENCE_CSV = "whole,wide,real,flag,blank,spaced,mixed\n+007,1234567890123456789,.5,TRUE,NA, 1,1\n-1,1,5.e-3,false,,2,true\n"
FILE_CONTENTS = [
    *(
        ("shop_orders", content)
        for content in (ORDERS_CSV, ORDERS_CSV, ORDERS_CSV + "\n", ORDER_HEADER)
    ),
    *(("shop_orders", content) for content in (None, None, "", "\ufeff\r\n\n")),
    (
        "shop_orders",
        ORDERS_CSV.replace("customer_id", "Customer_id").replace(
            "order_id", " order_id"
        ),
    ),
    ("order_reviews", REVIEWS_CSV),
    ("order_reviews", ORDERS_CSV),
    ("order_payments", "payment_value,order_id\n1,a\nnot a number,a,too long"),
    ("sellers", TYPE_INFERENCE_CSV),
    ("shop_orders", ORDERS_CSV),
]


def make_branch_files() -> list[dict]:
    return [
        {
            "file_id": 100 - index,
            "source_table": source,
            "received_at": parse_timestamp("2025-01-01"),
            "content": content,
        }
        for index, (source, content) in enumerate(FILE_CONTENTS)
    ]


def parse_csv(content: str | None) -> tuple[list[str] | None, list[list[str]]]:
    """Parse CSV content into its header (``None`` if absent) and records."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO(_mask_bare_carriage_returns(content or ""), newline="")
        )
        if line
    ]
    lines = [[field.replace("\ue000", "\r") for field in line] for line in lines]
    return (lines[0], lines[1:]) if lines else (None, [])


def values_by_name(header: list[str], record: list[str]) -> dict[str, str | None]:
    non_null_values = {
        name: field
        for name, field in zip(header, record)
        if field not in MISSING_MARKERS
    }
    return {name: non_null_values.get(name) for name in header}


def load_files(
    files: Iterable[Mapping], layout: FileLayout
) -> Iterator[tuple[str, tuple]]:
    """Yield ``(status, row)`` for each rejected file and each record. Valid records include their parsed values."""
    for file in files:
        if file["source_table"] != layout.source_table:
            continue
        header, records = parse_csv(file["content"])
        if not set(REQUIRED_COLUMNS[layout.source_table]) <= set(header or ()):
            yield "refused_file", (file["file_id"], 0)
            continue
        for line_no, record in enumerate(records, start=1):
            raw_values = values_by_name(header, record)
            try:
                values = [
                    _parse_value(raw_values.get(name), dtype)
                    for name, dtype in layout.schema.items()
                ]
            except ValueError:
                values = [None]
            if len(record) > len(header) or values[0] is None:
                yield "bad_record", (file["file_id"], line_no)
            else:
                yield "good_record", (file["file_id"], *values)


def load_valid_records(files: Iterable[Mapping], layout: FileLayout) -> list[tuple]:
    return [row for status, row in load_files(files, layout) if status == "good_record"]


def _mask_bare_carriage_returns(content: str) -> str:
    """Strip the BOM and mask bare CRs, which are data in the shop's format but line endings to ``csv.reader``."""
    return re.sub("\r(?!\n)", "\ue000", content.removeprefix("\ufeff"))


def _parse_value(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if kind == "int" and re.fullmatch("[0-9]{1,9}", text):
        return int(text)
    if kind == "bigint" and re.fullmatch("[+-]?[0-9]{1,18}", text):
        return int(text)
    if kind == "double" and re.fullmatch("[-+.0-9eE]+", text):
        return float(text)
    if kind == "timestamp_ntz" and str(parse_timestamp(text)) in (
        text,
        f"{text} {datetime.time()}",
    ):
        return parse_timestamp(text)
    raise ValueError(text)
