"""Reading uploaded workbooks. The files and their birds are made up for the test."""

from __future__ import annotations

import io
import zipfile

from pointcount.plans import jobs
from pointcount.sources.workbooks import checked_rows, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], strings: str = "") -> bytes:
    """An XLSX file of the given sheets (name -> its rows as XML)."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        if strings:
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        for i, rows in enumerate(sheets.values(), 1):
            book.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def inline(place: str, text: str) -> str:
    return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


HEADER = '<row r="1">' + "".join(inline(f"{c}1", n) for c, n in zip(
    ["A", "B", "C", "D", "E", "AA"], ["Temperature", "Date", "Start_Time", "Flyover_Observed", "Wind", "NPSTaxonCode"])) + "</row>"


def test_cells_become_text(spark):
    rows = (HEADER + '<row r="3"><c r="A3"><v>21.399999999999999</v></c><c r="B3" s="1"><v>43637</v></c>'
            '<c r="C3"><v>0.23333333333333334</v></c><c r="D3" t="b"><v>0</v></c><c r="E3" t="s"><v>0</v></c>'
            '<c r="AA3"><v>72.0</v></c></row><row r="4"><c r="A4"/>' + inline("B4", "") + "</row>"
            '<row r="5">' + inline("B5", " TBD ") + '<c r="C5"><v>0.9999999</v></c><c r="A5" t="e"><v>#N/A</v></c></row>')
    book = workbook({"ANTI": rows, "CATO": HEADER}, "<si><r><t>Calm, </t></r><r><t>then gusts</t></r></si>")
    files = spark.createDataFrame([(1, "a.xlsx", "Forest", bytearray(book)), (2, "b.xlsx", "Forest", bytearray(book[:-40])),
                                   (3, "c.xlsx", None, None), (4, "d.xlsx", "Forest", bytearray(workbook({"ANTI": HEADER})))],
                                  "file_id bigint, source_file string, Habitat_Source string, content binary")
    got = {(r["file_id"], r["sheet_row"]): r for r in read_workbooks(files).collect()}
    assert set(got) == {(1, 3), (1, 5), (2, None), (3, None)}
    first, last = got[1, 3], got[1, 5]
    assert (first["Source_Sheet"], first["Temperature"], first["Date"], first["Start_Time"]) == (
        "ANTI", "21.4", "2019-06-21", "05:36:00")
    assert (first["Flyover_Observed"], first["Wind"], first["TaxonCode"]) == ("False", "Calm, then gusts", "72")
    assert (last["Date"], last["Start_Time"], last["Temperature"]) == (" TBD ", "00:00:00", None)
    assert got[2, None]["Problem"] and got[3, None]["Problem"] and first["Problem"] is None


def test_uploaded_workbooks(spark, small_dir):
    rows = jobs.read_survey_workbooks(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/workbook_files.parquet")
    assert 0 < rows.select("file_id").distinct().count() <= files.count()
    assert rows.count() == rows.select("file_id", "Source_Sheet", "sheet_row").distinct().count()
    assert rows.where("Common_Name IS NOT NULL").count() > 0.9 * rows.count()


def test_large_sheets_are_read_in_parts():
    rows = "".join(f'<row r="{i}">{inline(f"B{i}", f"day {i}")}</row>' for i in range(2, 26))
    book = workbook({"ANTI": HEADER + rows, "CATO": HEADER + rows})
    parts = list(checked_rows(book, together=10))
    assert [len(p) for p in parts] == [10, 10, 10, 10, 8]
    assert [r["sheet_row"] for p in parts for r in p] == [*range(2, 26)] * 2
    # A sheet that breaks off after its first rows gives no rows at all.
    torn = workbook({"ANTI": HEADER + rows, "CATO": HEADER + rows + "<row>"})
    assert [list(r) for p in checked_rows(torn, together=10) for r in p] == [["Problem"]]
