"""Reader of survey workbooks as they were uploaded: one XLSX file per row of a table.

An XLSX file is a zip archive of XML parts. Each task unpacks its own files with Python's
standard library, one at a time, and parses a sheet row by row, so that a sheet of a million rows
takes no more memory than one of a thousand.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pointcount import schema

# Ship this module's code with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = ["file_id", "source_file", "Habitat_Source"]
SHEET_COLUMNS = [c for c in schema.ALIGNED_COLUMNS if c not in ("Habitat_Source", "Source_Sheet")]
ROW_SCHEMA = pa.schema([("file_id", pa.int64()), ("source_file", pa.string()), ("Habitat_Source", pa.string()),
                        ("Source_Sheet", pa.string()), ("sheet_row", pa.int32()),
                        *[(c, pa.string()) for c in SHEET_COLUMNS], ("Problem", pa.string())])
RENAMES = dict(schema.HABITAT_RENAMES)
DAY_ZERO = dt.date(1899, 12, 30)
DAY_SECONDS = 86_400
# What reading a broken or encrypted archive, or one that lacks a part, raises.
INCOMPLETE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, RuntimeError,
              OverflowError)


def read_workbooks(files: DataFrame) -> DataFrame:
    """The rows of all sheets of the workbooks in `files`, every cell as text.

    `files` has the columns file_id, source_file, Habitat_Source and content (the file's
    bytes). Columns are found by their header, in any order. Sheets with only a header give
    nothing. A file that isn't a complete workbook gives a single row: its Problem is filled
    and its sheet columns are null.
    """
    columns = ", ".join(f"`{f.name}` {'bigint' if f.type == pa.int64() else 'int' if f.type == pa.int32() else 'string'}"
                        for f in ROW_SCHEMA)
    return files.select(*FILE_COLUMNS, "content").mapInArrow(_read_batches, columns)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            file = {name: batch.column(name)[i].as_py() for name in [*FILE_COLUMNS, "content"]}
            content = file.pop("content")
            for rows in checked_rows(content or b""):
                yield pa.RecordBatch.from_pylist([file | row for row in rows], schema=ROW_SCHEMA)


def checked_rows(content: bytes, together: int = 5_000) -> Iterator[list[dict]]:
    """The rows of a workbook, `together` at a time; only a Problem if the file breaks off anywhere.

    A larger file is read to its end once before any row is given out.
    """
    try:
        rows = workbook_rows(content)
        first = list(islice(rows, together))
        more = sum(1 for _ in rows)
    except INCOMPLETE as problem:
        yield [{"Problem": f"{type(problem).__name__}: {problem}"}]
        return
    if first:
        yield first
    if more:
        rows = islice(workbook_rows(content), together, None)
        while batch := list(islice(rows, together)):
            yield batch


def workbook_rows(content: bytes) -> Iterator[dict]:
    """The rows below the header of each sheet that hold a value, as column -> text."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        links = {link.get("Id"): posixpath.join("/xl", link.get("Target")).lstrip("/")
                 for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        strings = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                strings = [text_of(item) for item in elements(part, "si")]
        for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet"):
            link = next(value for name, value in sheet.items() if name.endswith("}id"))
            header = None
            with book.open(links[link]) as part:
                for number, cells in sheet_rows(part, strings):
                    if header is None:
                        names = {place: str(value).strip() for place, value in cells.items()}
                        header = {place: RENAMES.get(name, name) for place, name in names.items()}
                    elif cells:
                        row = {header[place]: cell_text(header[place], value)
                               for place, value in cells.items() if header.get(place) in SHEET_COLUMNS}
                        yield row | {"Source_Sheet": sheet.get("name"), "sheet_row": number}


def elements(part: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """The elements of that name one by one as the part is read; each is dropped after use."""
    open_elements: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if element.tag.rpartition("}")[2] == name:
            yield element
            open_elements[-1].remove(element)


def column_number(reference: str) -> int:
    """The column of a cell reference: 1 for A7, 28 for AB7."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def sheet_rows(part: IO[bytes], strings: list[str]) -> Iterator[tuple[int, dict[int, str | bool | float]]]:
    """Each row of a sheet: its number, and its cells with a value by column number."""
    number = 0
    for row in elements(part, "row"):
        number = int(row.get("r", number + 1))
        cells, place = {}, 0
        for cell in row.iterfind("{*}c"):
            place = column_number(cell.get("r")) if cell.get("r") else place + 1
            cells[place] = cell_value(cell, strings)
        yield number, {place: value for place, value in cells.items() if value not in (None, "")}


def cell_value(cell: ElementTree.Element, strings: list[str]) -> str | bool | float | None:
    """A cell's text, truth value or number; None if it is empty or holds an error."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else text_of(inline)
    value = cell.findtext("{*}v")
    if not value or kind == "e":
        return None
    if kind == "s":
        return strings[int(value)]
    if kind == "b":
        return value == "1"
    return float(value) if kind == "n" else value


def text_of(item: ElementTree.Element) -> str:
    """A text with its formatted runs joined; reading aids for its characters are no part of it."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.iterfind(path))


def cell_text(column: str, value: str | bool | float) -> str:
    """A cell's value as text; numbers in date and time columns count days."""
    if not isinstance(value, float):
        return str(value)
    if column == "Date" and 0 <= value < 2_900_000:
        return (DAY_ZERO + dt.timedelta(days=int(value))).isoformat()
    if column in ("Start_Time", "End_Time"):
        seconds = int(value % 1 * DAY_SECONDS + 0.5) % DAY_SECONDS
        return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")
