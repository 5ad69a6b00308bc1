"""Workbook reader on a workbook built here by hand."""

import zipfile

from sluice.sources.workbook import column_index, decode_text, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def build(path):
    # Made-up cells for the test: shared and inline strings, a number, a boolean, a gap, an escaped tab-like control.
    sheet_a = (f'<worksheet {NS}><sheetData>'
               '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
               '<row r="2"><c r="A2" t="inlineStr"><is><t>x_x001F_y</t></is></c><c r="C2"><v>3.5</v></c></row>'
               '<row r="4"><c r="B4" t="b"><v>1</v></c><c r="D4" t="inlineStr"><is><t></t></is></c></row>'
               '<row r="5"><c r="A5" t="inlineStr"><is><t></t></is></c></row>'
               '</sheetData></worksheet>')
    sheet_b = (f'<worksheet {NS}><sheetData><row r="1"><c r="AA1" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r>'
               '</is></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="first" sheetId="7" r:id="rId2"/>'
                                      f'<sheet name="second" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships {PKG}><Relationship Id="rId1" Target="worksheets/b.xml" Type="ws"/>'
                   f'<Relationship Id="rId2" Target="/xl/worksheets/a.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>id</t></si><si><r><t>na</t></r><r><t>me</t></r></si></sst>')
        z.writestr("xl/worksheets/a.xml", sheet_a)
        z.writestr("xl/worksheets/b.xml", sheet_b)


def test_reader_decodes_cells_and_keeps_sheet_order(spark, tmp_path):
    build(str(tmp_path / "book.xlsx"))
    rows = sorted((r.sheet, r.row_no, tuple(r.cells)) for r in read_workbooks(spark, str(tmp_path)).collect())
    blank26 = (None,) * 26
    assert rows == [
        (0, 0, ("id", "name")),
        (0, 1, ("x\x1fy", None, "3.5")),
        (0, 3, (None, "1")),
        (1, 0, blank26 + ("rich",)),
    ]


def test_cell_helpers():
    assert column_index("A1") == 0 and column_index("Z9") == 25 and column_index("AA10") == 26
    assert decode_text("a_x000D_b") == "a\rb" and decode_text("plain") == "plain"


def test_python_data_source_reads_staging_folders(spark, tmp_path):
    from sluice.sources.workbook import register_workbook_source
    staged = tmp_path / "_darkfeed"
    staged.mkdir()
    build(str(staged / "book.xlsx"))
    register_workbook_source(spark)
    got = spark.read.format("xlsx_feed").option("paths", str(tmp_path)).load()
    via_files = read_workbooks(spark, str(staged))
    assert sorted((r.sheet, r.row_no, tuple(r.cells)) for r in got.collect()) == \
        sorted((r.sheet, r.row_no, tuple(r.cells)) for r in via_files.collect())
