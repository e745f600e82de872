"""The .xlsx decoder on small workbooks built here (shared strings, styles, sparse cells)."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from deskpulse.sources.workbooks import decode_workbook, read_workbook_files, workbook_scan

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str] | None = None, styles: str | None = None) -> bytes:
    """A minimal workbook; ``sheets`` maps names to <sheetData> XML (made up for the test)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = list(sheets)
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
            + "</sheets></workbook>")
        rels = [f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>'
                for i in range(1, len(names) + 1)]
        if shared is not None:
            rels.append(f'<Relationship Id="rS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>')
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>")
        if styles is not None:
            rels.append(f'<Relationship Id="rT" Type="{REL}/styles" Target="/xl/styles.xml"/>')
            zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(rels)
                    + "</Relationships>")
        for i, name in enumerate(names, 1):
            zf.writestr(f"xl/worksheets/s{i}.xml",
                        f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[name]}</sheetData></worksheet>')
    return buf.getvalue()


STYLES = (f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
          '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>')


def test_shared_strings_styles_and_sparse_cells():
    data = workbook(
        {"MONTHLY INCIDENTS CLOSED": (
            '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3" s="1"><v>44256.5</v></c>'
             '<c r="E3" s="2"><v>44257</v></c><c r="F3"><v>12.5</v></c><c r="G3" t="b"><v>1</v></c>'
             '<c r="H3" t="inlineStr"><is><t>en línea</t></is></c><c r="I3" t="str"><v>fórmula</v></c></row>'),
         "Other": '<row r="1"><c r="A1"><v>1</v></c></row>'},
        shared=["<si><t>Banner</t></si>", "<si><r><t>Crí</t></r><r><t>tica</t></r></si>"],
        styles=STYLES)
    rows = list(decode_workbook("p.xlsx", data))
    assert rows[0] == ("p.xlsx", "MONTHLY INCIDENTS CLOSED", 0, ["Banner"])
    assert rows[1] == ("p.xlsx", "MONTHLY INCIDENTS CLOSED", 2,
                       [None, "Crítica", None, "01/03/2021 12:00", "02/03/2021 00:00", "12.5", "TRUE",
                        "en línea", "fórmula"])
    assert rows[2] == ("p.xlsx", "Other", 0, ["1"])
    assert [r[1] for r in decode_workbook("p.xlsx", data, sheets=["Other"])] == ["Other"]
    assert [r[1] for r in decode_workbook("p.xlsx", data, first_only=True)] == ["MONTHLY INCIDENTS CLOSED"] * 2


def test_broken_files_decode_to_nothing():
    assert list(decode_workbook("x.xlsx", b"not a zip")) == []
    assert list(decode_workbook("x.xlsx", b"")) == []
    truncated = workbook({"S": '<row r="1"><c r="A1"><v>1</v></c></row>'})[:60]
    assert list(decode_workbook("x.xlsx", truncated)) == []


def test_workbook_scan_reads_files_with_spark(spark):
    folder = tempfile.mkdtemp(prefix="deskpulse-wb-")
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(workbook({"S": '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>'
                                '<row r="2"/>'}))
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"PK broken")
    rows = workbook_scan(read_workbook_files(spark, folder)).collect()
    assert sorted((os.path.basename(r["path"]), r["sheet"], r["row_idx"], list(r["cells"])) for r in rows) == [
        ("a.xlsx", "S", 0, ["x"]), ("a.xlsx", "S", 1, [])]
