"""Decoding workbook files built here into crosswalk rows."""

import os
import tempfile
import zipfile

from medsupply.operators.lookups import resolve_crosswalk
from medsupply.sources.workbooks import crosswalk_rows, read_workbooks

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Map" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>VMP / VMPP/ AMP / AMPP</t></si><si><t>BNF Code</t></si><si><t>SNOMED Code</t></si><si><t>VMP</t></si><si><r><t>A</t></r><r><t>MP</t></r></si></sst>"""


def _sheet(rows):
    body = "".join(f'<row r="{r}">{cells}</row>' for r, cells in rows)
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'


def _workbook(path, rows):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", _sheet(rows))
        z.writestr("xl/worksheets/sheet2.xml", _sheet([(1, '<c r="A1" t="inlineStr"><is><t>wrong sheet</t></is></c>')]))


def test_first_sheet_rows_become_crosswalk_rows(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    header = (1, '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>')
    # Made-up releases: shared and inline strings, a skipped cell and a long code kept as text.
    _workbook(os.path.join(folder, "product_map_20240101.xlsx"), [
        header,
        (2, '<c r="A2" t="s"><v>3</v></c><c r="B2" t="inlineStr"><is><t>0101010A0AAAAAA</t></is></c><c r="C2" t="str"><v>42427711000001102</v></c>'),
        (4, '<c r="A4" t="s"><v>4</v></c><c r="C4"><v>123456</v></c>'),
    ])
    _workbook(os.path.join(folder, "product_map_20230101.xlsx"), [
        header,
        (2, '<c r="A2" t="s"><v>3</v></c><c r="B2" t="inlineStr"><is><t>0101010A0AAAAAA</t></is></c><c r="C2"><v>99</v></c>'),
    ])
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip")
    with open(os.path.join(folder, "~$product_map_20240101.xlsx"), "wb") as f:
        f.write(b"lock")
    wb = read_workbooks(spark, folder)
    errors = wb.where("error IS NOT NULL").collect()
    assert [r["file_name"] for r in errors] == ["broken.xlsx"]
    rows = sorted(crosswalk_rows(wb).collect(), key=lambda r: (r["release_file"], r["row_pos"]))
    got = [(r["release_file"], r["row_pos"], r["level"], r["bnf_code"], r["snomed_code"]) for r in rows]
    assert got == [
        ("product_map_20230101.xlsx", 2, "VMP", "0101010A0AAAAAA", "99"),
        ("product_map_20240101.xlsx", 2, "VMP", "0101010A0AAAAAA", "42427711000001102"),
        ("product_map_20240101.xlsx", 4, "AMP", None, "123456"),
    ]
    resolved = resolve_crosswalk(crosswalk_rows(wb)).collect()
    assert [(r["BNF_CODE"], r["VMP_AMP"], r["release_file"]) for r in resolved] == [
        ("0101010A0AAAAAA", "42427711000001102", "product_map_20240101.xlsx")
    ]
