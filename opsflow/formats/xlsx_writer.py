"""Write rows that Spark has rendered as XML to a single-sheet workbook, and read them back."""

import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

SHEET_MEMBER = "xl/worksheets/sheet1.xml"
SLICE_BYTES = 1 << 16

# Static parts of a single-sheet workbook, as specified by ECMA-376.
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
CONTENT_TYPES_XML = (
    f'<Types xmlns="{PACKAGE_NS}/content-types">'
    f'<Default Extension="rels" ContentType="{MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    f'ContentType="{MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    f'ContentType="{MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
)
RELATIONSHIPS_XML = (
    f'<Relationships xmlns="{PACKAGE_NS}/relationships">'
    f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NS}/%s" Target="%s"/></Relationships>'
)
WORKBOOK_XML = (
    f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
    '<sheets><sheet name=%s sheetId="1" r:id="rId1"/></sheets></workbook>'
)


def write_workbook(target: BinaryIO, sheet_name: str, row_xml: Iterable[str]) -> int:
    """Stream rows into a compressed workbook at `target` and return the uncompressed sheet size.

    The output is deterministic: the same rows always produce the same bytes.
    """
    static_parts = {
        "[Content_Types].xml": CONTENT_TYPES_XML,
        "_rels/.rels": RELATIONSHIPS_XML % ("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": WORKBOOK_XML % quoteattr(sheet_name),
        "xl/_rels/workbook.xml.rels": RELATIONSHIPS_XML
        % ("worksheet", "worksheets/sheet1.xml"),
    }
    with ZipFile(target, "w", ZIP_DEFLATED) as archive:
        for name, xml in static_parts.items():
            with archive.open(name, "w") as member:
                member.write((XML_DECLARATION + xml).encode())
        with archive.open(SHEET_MEMBER, "w") as member:
            member.write(
                f'{XML_DECLARATION}<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for row in row_xml:
                member.write(row.encode())
            member.write(b"</sheetData></worksheet>")
        return archive.getinfo(SHEET_MEMBER).file_size


def iter_row_chunks(content: bytes) -> Iterator[tuple[str, str]]:
    """Yield (sheet name, chunk of `</row>`-separated rows) from `write_workbook` output."""
    archive = ZipFile(io.BytesIO(content))
    root = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet_name = root.find("{*}sheets/{*}sheet").get("name")
    buffer = b""
    with archive.open(SHEET_MEMBER) as member:
        while chunk := member.read(SLICE_BYTES):
            rows, _, buffer = (buffer + chunk).rpartition(b"</row>")
            if rows:
                yield sheet_name, rows[rows.index(b"<row") :].decode()
