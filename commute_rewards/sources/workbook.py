"""Decode a folder of spreadsheet workbooks (.xlsx) into rows, on the executors.

Files are listed and read by Spark's ``binaryFile`` source and each workbook
is decoded by ``mapInPandas`` in the task that holds it, so a folder of many
workbooks is decoded in parallel and no file passes through the driver. The
decoder reads the first sheet only; the first row is the header. Cell text is
kept as written: shared and inline strings, numbers as their shortest decimal
form, booleans as TRUE/FALSE, and date-formatted numbers as ISO dates.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame, SparkSession, functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROW_TAG, CELL_TAG, VALUE_TAG, INLINE_TAG = (f"{{{NS['m']}}}{t}" for t in ("row", "c", "v", "is"))
DECODED_SCHEMA = "source_file string, source_row int, headers array<string>, cells array<string>"

# Spreadsheet headers of the two sources and the canonical column each becomes.
HR_HEADER_MAP = {
    "ID salarié": "employee_id", "Nom": "last_name", "Prénom": "first_name",
    "Date de naissance": "birth_date", "Date d'embauche": "hire_date",
    "Adresse du domicile": "address", "Type de contrat": "contract_type", "BU": "business_unit",
    "Salaire brut": "gross_salary", "Moyen de déplacement": "transport_mode",
}
SPORT_HEADER_MAP = {"ID salarié": "employee_id", "Pratique d'un sport": "declared_sport"}

# Built-in number formats that display dates.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = any(ch in code for ch in "dmy")
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(v: str) -> str:
    x = float(v)
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def decode_workbook(content: bytes):
    """Yield (row number, {column index: text}) for every non-empty row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    date_styles = _date_styles(z)
    with z.open(_first_sheet_path(z)) as fh:
        for _, row in ET.iterparse(fh):
            if row.tag != ROW_TAG:
                continue
            cells = {}
            for c in row.iter(CELL_TAG):
                ref = _CELL_REF.match(c.get("r", ""))
                idx = _col_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t", "n")
                v = c.find(VALUE_TAG)
                if kind == "s" and v is not None:
                    cells[idx] = shared[int(v.text)]
                elif kind == "inlineStr":
                    is_ = c.find(INLINE_TAG)
                    cells[idx] = _text(is_) if is_ is not None else ""
                elif v is None or v.text is None:
                    continue
                elif kind == "b":
                    cells[idx] = "TRUE" if v.text == "1" else "FALSE"
                elif kind in ("str", "e", "d"):
                    cells[idx] = v.text
                elif int(c.get("s", "0")) in date_styles:
                    cells[idx] = (EXCEL_EPOCH + dt.timedelta(days=int(float(v.text)))).isoformat()
                else:
                    cells[idx] = _number_text(v.text)
            yield int(row.get("r")), cells
            row.clear()


def _unique_headers(names: list) -> list[str]:
    """Headers usable as map keys: blanks get a positional name, repeats a suffix."""
    out, seen = [], {}
    for i, n in enumerate(names):
        n = n if n not in (None, "") else f"column_{i + 1}"
        k = seen.get(n, 0)
        seen[n] = k + 1
        out.append(n if k == 0 else f"{n}_{k + 1}")
    return out


def _decode_partition(batches):
    import pandas as pd
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = posixpath.basename(path)
            header = None
            for rownum, cells in decode_workbook(bytes(content)):
                if header is None:
                    header = _unique_headers([cells.get(i) for i in range(max(cells) + 1)] if cells else [])
                    continue
                out.append((name, rownum, header, [cells.get(i) for i in range(len(header))]))
        yield pd.DataFrame(out, columns=["source_file", "source_row", "headers", "cells"])


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every data row of every workbook in a folder and its sub-folders: file, row number, header and cell texts."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    return files.mapInPandas(_decode_partition, DECODED_SCHEMA)


def canonical_rows(decoded: DataFrame, header_map: dict, types: dict | None = None, required=()) -> DataFrame:
    """Map spreadsheet headers to canonical columns; columns outside the map are left out.

    A header missing from a workbook gives a NULL column, unless it is among the ``required`` ones: then the scan stops
    with a message that names the workbook and the header. A cell that cannot be read as its column's type is NULL, and
    ``unreadable_cells`` lists it. IDs stay text.
    """
    mapped = [_cell(src, required).try_cast((types or {}).get(dst, "string")).alias(dst)
              for src, dst in header_map.items()]
    return decoded.select(*mapped, "source_file", "source_row")


def unreadable_cells(decoded: DataFrame, header_map: dict, types: dict) -> DataFrame:
    """Cells whose text is not of their column's type: file, row, column and text."""
    cells = F.array(*[F.struct(F.lit(dst).alias("column_name"), _cell(src).alias("cell_text"),
                               _cell(src).try_cast(types[dst]).isNull().alias("bad"))
                      for src, dst in header_map.items() if dst in types])
    return (decoded.select("source_file", "source_row", F.inline(cells))
            .where(F.col("bad") & F.col("cell_text").isNotNull()).drop("bad"))


def _cell(header: str, required=()) -> F.Column:
    """The text under a header, per row; NULL if the row's workbook lacks it and it is not required."""
    text = F.try_element_at(F.map_from_arrays("headers", "cells"), F.lit(header))
    if header not in required:
        return text
    missing = F.concat(F.lit("workbook "), F.col("source_file"), F.lit(f" lacks the column {header}"))
    return F.when(F.array_contains("headers", header), text).otherwise(F.raise_error(missing).cast("string"))
