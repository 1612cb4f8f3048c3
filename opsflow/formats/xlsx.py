"""Read the cells of an Excel workbook as text."""

import io
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from opsflow.formats.archive import read_relationships, local_name, read_main_part

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
CELLS_PER_CHUNK = 8_192

CHUNK_SCHEMA = (
    "sheet string, fault string, detail string, n_rows bigint, header array<string>, "
    "rows_before bigint, rows array<array<string>>"
)

# Ids of the built-in date and time number formats, including East Asian ones.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Format code parts ignored in date detection: quoted, escaped or padding text, and [brackets].
FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# A hex-escaped character, such as _x000D_. Surrogates are left escaped.
ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class SheetGrid(NamedTuple):
    """Non-empty `cells` keyed by 1-based row and column, plus the last used row and column."""

    cells: dict[int, dict[int, str]]
    height: int
    width: int


class Workbook:
    """Workbook reader. Parts are loaded lazily, so corruption in unused parts has no effect."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        member, root = read_main_part(self._archive, "xl/workbook.xml", "workbook")
        self._links = read_relationships(self._archive, member)
        self._counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self._shared_texts = None
        self._date_styles = None
        self.tabs = {
            sheet.get("name"): {
                local_name(key): value for key, value in sheet.items()
            }.get("id")
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        if not self.tabs:
            raise ValueError("the workbook has no sheet")

    def grid(self, sheet: str, columns: Sequence[int] | None) -> SheetGrid:
        """Read the header and `columns` (all if None). Skipped cells still count toward the size."""
        with self._archive.open(self._links[self.tabs[sheet]]) as xml:
            try:
                return self._read_grid(xml, columns)
            finally:
                # Read to EOF to verify the checksum, which gives a clearer error than the parser.
                while xml.read(1 << 20):
                    pass

    def _read_grid(self, xml: BinaryIO, columns: Sequence[int] | None) -> SheetGrid:
        cells, row_no, height, width = {}, 0, 1, 0
        for _, row in ElementTree.iterparse(xml):
            if not row.tag.endswith("}row") and row.tag != "row":
                continue
            namespace = row.tag.removesuffix("row")
            row_no, column = int(row.get("r", row_no + 1)), 0
            for cell in row.findall(namespace + "c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if not (0 < row_no <= MAX_ROWS and 0 < column <= MAX_COLUMNS):
                    raise ValueError(
                        f"row {row_no}, column {column} lies outside any sheet"
                    )
                if text := self._cell_text(cell, namespace):
                    height = max(height, row_no)
                    width = max(width, column)
                    if columns is None or row_no == 1 or column in columns:
                        cells.setdefault(row_no, {})[column] = text
            row.clear()
        return SheetGrid(cells, height, width)

    def _cell_text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _extract_rich_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        raw_value = cell.findtext(namespace + "v")
        if raw_value and cell_type == "s":
            return self._shared_text(int(raw_value), namespace)
        if raw_value and cell_type == "n":
            is_date = self._is_date(int(cell.get("s", 0)))
            return _format_numeric_cell(raw_value, is_date, self._counts_from_1904)
        return raw_value

    def _shared_text(self, index: int, namespace: str) -> str:
        if self._shared_texts is None:
            items = self._part("sharedStrings").findall(namespace + "si")
            self._shared_texts = [_extract_rich_text(item, namespace) for item in items]
        return self._shared_texts[index]

    def _is_date(self, style_id: int) -> bool:
        if self._date_styles is None:
            self._date_styles = _date_styles(self._part("styles"))
        return style_id in self._date_styles

    def _part(self, part_type: str) -> ElementTree.Element:
        member = self._links.get(part_type, f"xl/{part_type}.xml")
        if member not in self._archive.namelist():
            return ElementTree.Element(part_type)
        return ElementTree.fromstring(self._archive.read(member))


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    parts = [item, *item.findall(namespace + "r")]
    text = "".join(part.findtext(namespace + "t", "") for part in parts)
    return (
        ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "")).lower()
        is_date_format[int(num_fmt.get("numFmtId"))] = any(
            token in tokens for token in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        style_id
        for style_id, fmt_id in enumerate(format_ids)
        if is_date_format.get(fmt_id)
    }


def _format_numeric_cell(raw_value: str, is_date: bool, uses_1904_epoch: bool) -> str:
    try:
        number = Decimal(raw_value)
        if is_date:
            # The 1900 date system wrongly treats 1900 as a leap year, shifting dates after February.
            epoch_1900 = datetime(1899, 12, 31 if 1 <= number < 60 else 30)
            epoch = datetime(1904, 1, 1) if uses_1904_epoch else epoch_1900
            return (epoch + timedelta(seconds=round(number * 86_400))).isoformat(" ")
        is_integer = number.adjusted() <= 308 and number == number.to_integral_value()
        return str(int(number)) if is_integer else raw_value
    except (ArithmeticError, ValueError):
        return raw_value


def sheet_chunks(
    content: bytes, sheets: Sequence[str | None], positions: Sequence[int] | None = None
) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` records for the given sheets; `None` selects the first sheet.

    Every sheet yields at least one record. An unreadable sheet yields a single record whose `fault`
    is `corrupt` for a damaged archive, `no_sheet` for a missing sheet, or `error` otherwise. If
    `positions` (0-based) is set, only those columns are returned, and rows that are empty in all of
    them are skipped.
    """
    workbook = None
    selected_columns = None if positions is None else [pos + 1 for pos in positions]
    for sheet in sheets:
        try:
            workbook = workbook or Workbook(content)
            name = next(iter(workbook.tabs)) if sheet is None else sheet
            grid = (
                workbook.grid(name, selected_columns) if name in workbook.tabs else None
            )
        except MemoryError:
            raise
        except Exception as error:
            fault = (
                "corrupt"
                if isinstance(error, (BadZipFile, zlib.error, EOFError))
                else "error"
            )
            yield sheet, fault, f"{type(error).__name__}: {error}", 0, [], 0, []
            continue
        if grid is None:
            yield sheet, "no_sheet", f"the workbook has no sheet {sheet}", 0, [], 0, []
            continue
        header = list(map(grid.cells.get(1, {}).get, range(1, grid.width + 1)))
        if selected_columns is None:
            columns, data_rows = range(1, grid.width + 1), range(2, grid.height + 1)
        else:
            columns, data_rows = selected_columns, sorted(grid.cells.keys() - {1})
        step = max(1, CELLS_PER_CHUNK // max(1, len(columns)))
        for offset in range(0, max(1, len(data_rows)), step):
            chunk = (
                grid.cells.get(row_no, {})
                for row_no in data_rows[offset : offset + step]
            )
            rows = [list(map(cells.get, columns)) for cells in chunk]
            yield sheet, None, None, grid.height - 1, header, offset, rows
