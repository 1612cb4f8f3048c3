"""Tests for the XLSX and DOCX readers, using hand-written XML and deliberately corrupted files."""

import pytest

from opsflow.formats import docx, xlsx
from tests.samples import (
    zip_archive,
    corrupt_archive,
    document,
    one_sheet,
    word_cell,
    word_table,
    workbook,
)

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)
SHARED_STRINGS = "<si><t> plain </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></si>"


def read_first_chunk(content, sheet=None):
    _, fault, _, n_rows, header, _, rows = next(xlsx.sheet_chunks(content, [sheet]))
    return fault, n_rows, header, rows


@pytest.mark.parametrize(
    "cell, text",
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ('<c t="str"><f>A2</f><v>3.0</v></c>', "3.0"),
        ('<c t="b"><v>1</v></c>', "1"),
        ("<c><v>302.0</v></c>", "302"),
        ("<c><v>1.5E+3</v></c>", "1500"),
        ("<c><v>12345678901234567890123</v></c>", "12345678901234567890123"),
        ("<c><v>2.50</v></c>", "2.50"),
        ('<c s="1"><v>45785.26880787</v></c>', "2025-05-08 06:27:05"),
        ('<c s="2"><v>45785.9999999</v></c>', "2025-05-09 00:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>1e30</v></c>', "1e30"),
        ('<c s="3"><v>7</v></c>', "7"),
    ],
)
def test_cell_text(cell, text):
    content = workbook(
        {"s": f"<row>{cell}</row>"}, styles=STYLES, sharedStrings=SHARED_STRINGS
    )
    assert read_first_chunk(content) == (None, 0, [text], [])


def test_supports_1904_date_system():
    sheets = {"s": '<row><c s="1"><v>1.5</v></c></row>'}
    content = workbook(sheets, '<workbookPr date1904="1"/>', styles=STYLES)
    assert read_first_chunk(content)[2] == ["1904-01-02 12:00:00"]


def test_trims_trailing_empty_rows_and_columns():
    content = one_sheet([], ["a"], [], [None, None, "c", ""], [""])
    rows = [["a", None, None], [None] * 3, [None, None, "c"]]
    assert read_first_chunk(content) == (None, 3, [None] * 3, rows)


def test_selects_sheet_by_tab_order_or_exact_name():
    content = workbook({"05.01": [["first"]], "05.02": [["second"]]})
    assert read_first_chunk(content)[2] == ["first"]
    assert read_first_chunk(content, "05.02")[2] == ["second"]
    assert read_first_chunk(content, "5.2")[0] == "no_sheet"


def test_large_sheet_is_chunked_without_losing_rows():
    rows = [[str(n)] for n in range(2 * xlsx.CELLS_PER_CHUNK + 5)]
    chunks = list(xlsx.sheet_chunks(one_sheet(["n"], *rows), [None]))
    assert [chunk[5] for chunk in chunks] == [
        0,
        xlsx.CELLS_PER_CHUNK,
        2 * xlsx.CELLS_PER_CHUNK,
    ]
    assert [row for chunk in chunks for row in chunk[6]] == rows


TWO_SHEETS = workbook({"a": [["needed"]], "b": [["spare"]]})
INVALID_WORKBOOKS = {
    "zero bytes": (b"", "corrupt"),
    "web page": (b"<html>", "corrupt"),
    "cut off": (TWO_SHEETS[:-30], "corrupt"),
    "bad checksum and bad XML": (corrupt_archive(TWO_SHEETS, "needed"), "corrupt"),
    "bad checksum elsewhere": (corrupt_archive(TWO_SHEETS, "spare"), None),
    "other archive": (zip_archive({"readme.txt": ""}), "error"),
    "bad XML": (workbook({"a": "<row>"}), "error"),
    "no sheets": (workbook({}), "error"),
    "dangling text": (workbook({"a": '<row><c t="s"><v>9</v></c></row>'}), "error"),
    "absurd row": (
        workbook({"a": '<row r="9999999999"><c><v>1</v></c></row>'}),
        "error",
    ),
}


@pytest.mark.parametrize("case", INVALID_WORKBOOKS)
def test_workbook_faults(case):
    content, fault = INVALID_WORKBOOKS[case]
    assert read_first_chunk(content)[0] == fault


def parse_docx_cells(*blocks):
    return [cells for *_, cells in docx.table_rows(document(*blocks))]


def test_merged_cells_fill_every_position():
    grid_span = '<w:gridSpan w:val="2"/>'
    merge_start = '<w:vMerge w:val="restart"/>'
    merge_continue = "<w:vMerge/>"
    table = word_table(
        word_cell("a", grid_span + merge_start) + word_cell("b"),
        word_cell("hidden", grid_span + merge_continue) + word_cell("c", merge_start),
        '<w:trPr><w:gridBefore w:val="2"/></w:trPr>' + word_cell("", merge_continue),
    )
    assert parse_docx_cells(table) == [["a", "a", "b"], ["a", "a", "c"], ["c"]]


def test_cell_text_excludes_deleted_text_and_nested_tables():
    cell = (
        "<w:tc><w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr>"
        '<w:r><w:t>a</w:t><w:br/><w:t>b</w:t><w:tab/><w:br w:type="page"/></w:r>'
        "<w:del><w:r><w:delText>struck</w:delText></w:r></w:del>"
        "<w:hyperlink><w:r><w:t>c</w:t></w:r></w:hyperlink></w:p>"
        f"{word_table(['nested'])}<w:p><w:r><w:t>d</w:t></w:r></w:p></w:tc>"
    )
    assert parse_docx_cells(
        "<w:p><w:r><w:t>title</w:t></w:r></w:p>", word_table(cell)
    ) == [["a\nb\tc\nd"]]


def test_document_without_tables_is_readable():
    assert docx.table_rows(document()) == [(None, 0, 0, None)]


@pytest.mark.parametrize(
    "content", [b"", document()[:-9], document("<w:tbl>"), TWO_SHEETS], ids=len
)
def test_unreadable_documents(content):
    [(fault, *rest)] = docx.table_rows(content)
    assert fault and rest == [0, 0, None]


@pytest.mark.parametrize("positions, rows", [([], []), ([1], [["b"]])])
def test_column_pruning_skips_cells_outside_selected_columns(positions, rows):
    cells = {"B7": "b", "XFD1048576": "stray"}
    xml = "".join(
        f'<row r="{cell_ref.lstrip("BXFD")}"><c r="{cell_ref}" t="str"><v>{text}</v></c></row>'
        for cell_ref, text in cells.items()
    )
    [(_, _, _, n_rows, header, _, actual)] = xlsx.sheet_chunks(
        workbook({"s": xml}), [None], positions
    )
    assert (n_rows, len(header), actual) == (1_048_575, 16_384, rows)
