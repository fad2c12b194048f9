"""Reading CSV sales files that arrive as rows of bytes into the two inbox tables.

Unlike the reader of a folder, this one takes records that run over several
lines: each file is one row, so its records are cut where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.naming import normalize_name
from ledgerloom.schemas import SALES_COLUMNS
from ledgerloom.sources.inbox import is_sales_file
from ledgerloom.sources.tables import conform

# A field in double quotes or up to the next comma or line end, and what ends it.
FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^,\n]*?))(,|\r?\n|\Z)')
BLANK = re.compile(r"[^\S\n]*(?:\n|\Z)")


def records(text: str) -> Iterator[tuple[int, list[str]]]:
    """(physical line of its start, fields) of each record; blank lines between records are passed over."""
    at, line = 0, 1
    while at < len(text):
        if blank := BLANK.match(text, at):
            at, line = blank.end(), line + 1
            continue
        begin, fields, end = at, [], ","
        while end == ",":
            field = FIELD.match(text, at)
            fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
            at, end = field.end(), field[3]
        yield line, fields
        line += text.count("\n", begin, at)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                found = records(bytes(content).decode("utf-8-sig"))
            except UnicodeDecodeError:
                continue
            header = next(found, (0, []))[1]
            if header:
                # Line 0 tells the header, also of a file without data lines.
                rows = [(name, 0, header, []), *((name, line, header, fields) for line, fields in found)]
                yield pd.DataFrame(rows, columns=["file_name", "line_no", "header", "fields"])


def read_csv_content(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(inbox_files, raw_sales)`` of ``files`` (file_name, modified_at, content).

    Fields bind to the sales columns by the file's normalised header; empty and
    missing ones are null.  Files that aren't UTF-8 have no header and no lines,
    and files without a record no header.  Only sales files give lines.
    """
    cut = files.where(is_sales_file(F.col("file_name"))).select("file_name", "content").mapInPandas(_cut, "file_name string, line_no int, header array<string>, fields array<string>")
    headers = cut.where("line_no = 0").select("file_name", F.array_join("header", ",").alias("header"))
    listed = files.select("file_name", F.col("modified_at").alias("arrived_at"), F.octet_length("content").alias("size_bytes"), F.substring("content", 1, 16).alias("first_bytes"))
    names = F.transform("header", normalize_name)
    lines = cut.where("line_no > 0").withColumn("names", names)
    bound = []
    for c in SALES_COLUMNS:
        place = F.array_position("names", c).cast("int")
        value = F.try_element_at("fields", F.when(place > 0, place))
        bound.append(F.when(value != "", value).alias(c))
    rows = lines.select("file_name", "line_no", *bound, F.size("fields").alias("field_count"))
    return conform(listed.join(headers, "file_name", "left"), schemas.INBOX_FILES), conform(rows, schemas.RAW_SALES)
