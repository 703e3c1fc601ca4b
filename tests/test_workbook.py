"""The workbook decoder on small workbooks written here, byte for byte."""

import io
import os
import zipfile

import pytest

from commute_rewards.sources.workbook import (
    HR_HEADER_MAP, SPORT_HEADER_MAP, canonical_rows, decode_workbook, scan_workbooks, unreadable_cells,
)
from commute_rewards.sources.workbook_writer import write_workbooks

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
P = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheets: list[str], shared: list[str], styles: str | None = None) -> bytes:
    """A workbook whose first listed sheet is stored second in the archive, to test the lookup."""
    names = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{R}/worksheet" Target="worksheets/sheet{len(sheets) - i}.xml"/>'
                   for i in range(len(sheets)))
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{P}">{rels}</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
    }
    for i, body in enumerate(sheets):
        files[f"xl/worksheets/sheet{len(sheets) - i}.xml"] = f'<worksheet xmlns="{M}"><sheetData>{body}</sheetData></worksheet>'
    if styles:
        files["xl/styles.xml"] = styles
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in files.items():
            z.writestr(name, body)
    return buf.getvalue()


# Made-up employees for the test.
HR_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
    '<row r="2"><c r="A2" t="inlineStr"><is><t>00042</t></is></c><c r="B2" t="s"><v>5</v></c>'
    '<c r="C2" s="1"><v>45444</v></c><c r="D2"><v>41000.5</v></c><c r="E2" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>E7</t></is></c><c r="D4"><v>38000</v></c></row>'
)
HR_SHARED = ["ID salarié", "Nom", "Date d'embauche", "Salaire brut", "Actif", "Durand"]
STYLES = (f'<styleSheet xmlns="{M}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')


def test_decode_keeps_text_numbers_dates_and_row_numbers():
    rows = list(decode_workbook(_xlsx([HR_SHEET, '<row r="1"><c r="A1"><v>9</v></c></row>'], HR_SHARED, STYLES)))
    assert [r for r, _ in rows] == [1, 2, 4]
    header, first, second = (cells for _, cells in rows)
    assert [header[i] for i in range(5)] == HR_SHARED[:5]
    assert first == {0: "00042", 1: "Durand", 2: "2024-06-01", 3: "41000.5", 4: "TRUE"}
    assert second == {0: "E7", 3: "38000"}


def test_scan_maps_headers_and_keeps_ids_as_text(spark, scratch):
    folder = os.path.join(scratch, "hr")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(_xlsx([HR_SHEET], HR_SHARED, STYLES))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    rows = canonical_rows(scan_workbooks(spark, folder), HR_HEADER_MAP, {"gross_salary": "double"})
    got = {r["source_row"]: r for r in rows.collect()}
    assert set(got) == {2, 4}
    assert got[2]["employee_id"] == "00042" and got[2]["last_name"] == "Durand"
    assert got[2]["hire_date"] == "2024-06-01" and got[2]["gross_salary"] == 41000.5
    assert got[4]["last_name"] is None and got[4]["birth_date"] is None
    assert got[4]["source_file"] == "a.xlsx"


def test_missing_header_gives_a_null_column(spark, scratch):
    folder = os.path.join(scratch, "sport")
    os.makedirs(folder)
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>E1</t></is></c></row>')
    with open(os.path.join(folder, "s.xlsx"), "wb") as fh:
        fh.write(_xlsx([sheet], ["ID salarié"]))
    row = canonical_rows(scan_workbooks(spark, folder), SPORT_HEADER_MAP).collect()
    assert [(r["employee_id"], r["declared_sport"]) for r in row] == [("E1", None)]
    with pytest.raises(Exception, match="workbook s.xlsx lacks the column Pratique d'un sport"):
        canonical_rows(scan_workbooks(spark, folder), SPORT_HEADER_MAP, required=SPORT_HEADER_MAP).collect()


def test_many_workbooks_of_bounded_size_round_trip(spark, scratch):
    rows = [(f"E{n:03d}", None if n % 7 == 0 else f"<{n}> & ", "a.xlsx" if n % 3 else "b.xlsx", n + 2)
            for n in range(100)]
    table = spark.createDataFrame(rows, "employee_id string, declared_sport string, source_file string, source_row int")
    assert write_workbooks(table, SPORT_HEADER_MAP, f"{scratch}/w", rows_per_file=10) == 22
    back = canonical_rows(scan_workbooks(spark, f"{scratch}/w"), SPORT_HEADER_MAP, required=SPORT_HEADER_MAP)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_one_bad_salary_is_reported_and_does_not_stop_the_scan(spark, scratch):
    pay = {"ID salarié": "employee_id", "Salaire brut": "gross_salary"}
    rows = [("E1", "41000.5", "a.xlsx", 2), ("E2", "à revoir", "a.xlsx", 3), ("E3", None, "a.xlsx", 4)]
    table = spark.createDataFrame(rows, "employee_id string, gross_salary string, source_file string, source_row int")
    write_workbooks(table, pay, f"{scratch}/w")
    decoded, types = scan_workbooks(spark, f"{scratch}/w"), {"gross_salary": "double"}
    assert [r.gross_salary for r in canonical_rows(decoded, pay, types).orderBy("source_row").collect()] == [
        41000.5, None, None]
    assert [tuple(r) for r in unreadable_cells(decoded, pay, types).collect()] == [
        ("a.xlsx", 3, "gross_salary", "à revoir")]
