"""Workbook scan over a folder of workbooks built by the test (all cell contents are made up)."""

import zipfile

from metrolens.sources.workbooks import scan_workbook_cells, sheet_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_letters(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(ord("A") + r) + s
    return s


def _write_workbook(path, sheets):
    """sheets: {name: [[cell, ...], ...]}; str cells become shared strings, numbers stay numbers, None is empty."""
    shared, index = [], {}
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row, start=1):
                ref = f"{_col_letters(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    if v not in index:
                        index[v] = len(shared)
                        shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    book = "".join(
        f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{book}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        zf.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}">{"".join(f"<si><t>{s}</t></si>" for s in shared)}</sst>',
        )
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_workbook_cells_and_header_lookup(spark, tmp_path):
    books = {
        "jan.xlsx": {
            "Effective Rents": [["Market", "Jan-20", "Feb-20"], ["10180", 905.5, None], ["19994", 1410, 1422.25]],
            "Occupancy": [["Market", "Jan-20"], ["10180", 0.95]],
        },
        "feb.xlsx": {"Effective Rents": [["Market", "Feb-20"], ["10180", 910]]},
    }
    for name, sheets in books.items():
        _write_workbook(tmp_path / name, sheets)
    (tmp_path / "notes.txt").write_text("not a workbook")

    cells = scan_workbook_cells(spark, str(tmp_path), sheets=["Effective Rents"])
    got = sorted((r.path.rsplit("/", 1)[1], r.sheet, r.row, r.col, r.value) for r in cells.collect())
    expected = sorted(
        (book, sheet, r, c, str(v))
        for book, sheets in books.items()
        for sheet, rows in sheets.items()
        if sheet == "Effective Rents"
        for r, row in enumerate(rows, start=1)
        for c, v in enumerate(row, start=1)
        if v is not None
    )
    assert got == expected

    named = sheet_table(cells)
    rows = {(r.path.rsplit("/", 1)[1], r.row, r.column_name): r.value for r in named.collect()}
    assert rows[("jan.xlsx", 3, "Feb-20")] == "1422.25"
    assert rows[("feb.xlsx", 2, "Market")] == "10180"
    assert ("jan.xlsx", 2, "Feb-20") not in rows
