"""Write a table as a folder of spreadsheet workbooks (.xlsx) of bounded size, on the executors."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Spreadsheet rows that one workbook holds at most, so that one task can build or decode it.
ROWS_PER_WORKBOOK = 20_000


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build_xlsx(headers: list[str], rows: list[tuple[int, list]]) -> bytes:
    """A minimal one-sheet workbook with inline strings and numbers."""
    def cell(ci, rn, v):
        ref = f"{_col_letters(ci)}{rn}"
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return ""
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return f'<c r="{ref}"><v>{repr(float(v)) if isinstance(v, float) else v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'
    lines = [f'<row r="1">{"".join(cell(i, 1, h) for i, h in enumerate(headers))}</row>']
    for rn, vals in rows:
        lines.append(f'<row r="{rn}">{"".join(cell(i, rn, v) for i, v in enumerate(vals))}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(lines) + "</sheetData></worksheet>")
    files = {
        "[Content_Types].xml": '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/><Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>',
        "_rels/.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Feuil1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in files.items():
            z.writestr(name, body)
    return buf.getvalue()


def write_workbooks(df: DataFrame, header_map: dict, folder: str, rows_per_file: int = ROWS_PER_WORKBOOK) -> int:
    """Write each ``source_file`` of ``df`` as workbooks of bounded size and return how many there are.

    ``header_map`` maps spreadsheet headers to columns. Every row keeps its ``source_row``; each range of
    ``rows_per_file`` row numbers becomes one workbook under the source's name, in a sub-folder for the range. Files are
    written through Arrow's file-system layer, so the folder may be a local path or an object-store URI that every
    executor can reach. A task that is run again writes the same file again.
    """
    headers, columns = list(header_map), list(header_map.values())

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs
        name, part = pdf["source_file"].iloc[0], int(pdf["_part"].iloc[0])
        pdf = pdf.sort_values("source_row")
        values = pdf[columns].astype(object).where(pdf[columns].notna(), None)
        data = build_xlsx(headers, [(int(rn), list(vals)) for rn, vals in zip(
            pdf["source_row"], values.itertuples(index=False, name=None))])
        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(f"{base}/{part:06d}", recursive=True)
        with filesystem.open_output_stream(f"{base}/{part:06d}/{name}") as out:
            out.write(data)
        return pd.DataFrame({"n_rows": [len(pdf)]})

    ranged = df.select(*columns, *[c for c in ("source_file", "source_row") if c not in columns],
                       F.floor(F.col("source_row") / rows_per_file).alias("_part"))
    return ranged.groupBy("source_file", "_part").applyInPandas(write_group, "n_rows long").count()
