"""Synthetic Office files and API responses, built independently of the library's writers."""

import io
import json
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
WORD_NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'

HEADER = ["日期", "时间", "内容", "主讲人", "职务职称", "上课地点"]
NOON = datetime(2025, 5, 1, 12)


def zip_archive(members):
    """Build a ZIP archive, left uncompressed so tests can corrupt specific bytes."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def corrupt_archive(content, text):
    """Overwrite `text` in an archive so the member containing it fails its CRC check."""
    assert content.count(text.encode()) == 1
    return content.replace(text.encode(), b"<" * len(text.encode()))


def sheet_data(rows):
    """Serialize rows as worksheet XML with inline strings, omitting `None` cells."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(65 + column)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in enumerate(row)
            if text is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def workbook(sheets, options="", **parts):
    """Build an XLSX from `sheets` (rows or raw XML), numbering sheet files in reverse tab order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for name, n in sheet_numbers.items()
    )
    targets = {
        f"s{n}": ("worksheet", f"worksheets/sheet{n}.xml")
        for n in sheet_numbers.values()
    }
    targets |= {part_type: (part_type, f"/xl/{part_type}.xml") for part_type in parts}
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for rel_id, (part_type, target) in targets.items()
    )
    workbook_xml = f'<workbook {SHEET_NS} xmlns:r="{RELATIONSHIPS_NS}">{options}<sheets>{tabs}</sheets></workbook>'
    members = {
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
    }
    for name, rows in sheets.items():
        rows_xml = rows if isinstance(rows, str) else sheet_data(rows)
        xml = f"<worksheet {SHEET_NS}><sheetData>{rows_xml}</sheetData></worksheet>"
        members[f"xl/worksheets/sheet{sheet_numbers[name]}.xml"] = xml
    for part_type, xml in parts.items():
        members[f"xl/{part_type}.xml"] = f"<part {SHEET_NS}>{xml}</part>"
    return zip_archive(members)


def one_sheet(*rows):
    return workbook({"Sheet1": rows})


def word_cell(text, properties=""):
    paragraphs = "".join(
        f"<w:p><w:r><w:t>{escape(p)}</w:t></w:r></w:p>" for p in text.split("\n")
    )
    return f"<w:tc><w:tcPr>{properties}</w:tcPr>{paragraphs}</w:tc>"


def word_table(*rows):
    """Build Word table XML from rows, each a list of cell strings or raw XML."""
    cells = (
        row if isinstance(row, str) else "".join(map(word_cell, row)) for row in rows
    )
    return "<w:tbl>" + "".join(f"<w:tr>{row}</w:tr>" for row in cells) + "</w:tbl>"


def document(*blocks):
    xml = f"<w:document {WORD_NS}><w:body>{''.join(blocks)}</w:body></w:document>"
    return zip_archive({"word/document.xml": xml})


def lesson(
    content, date_text="5月6日", slot="上午", teacher="甲", title="讲师", location="302"
):
    return [date_text, slot, content, teacher, title, location]


def timetable(*courses):
    return document(word_table(HEADER, *map(lesson, courses)))


def doc_rows(doc_id, *tables, site_id=1):
    return [
        {
            "site_id": site_id,
            "doc_id": doc_id,
            "table_no": table_no,
            "row_no": row_no,
            "cells": cells,
        }
        for table_no, rows in enumerate(tables, 1)
        for row_no, cells in enumerate(rows, 1)
    ]


def landed_file(path, content, modified_at=NOON):
    return {"path": path, "site_id": 1, "modified_at": modified_at, "content": content}


def comment(rpid, user="ann", message="hello", like=0, ctime=1_700_000_000, count=0):
    return {
        "rpid": rpid,
        "member": {"uname": user},
        "content": {"message": message},
        "like": like,
        "ctime": ctime,
        "count": count,
    }


def page_body(items):
    return json.dumps({"code": 0, "data": {"replies": items}})


def fetch_record(fetch_id, body, http_status=200, fetched_at=NOON, **request):
    """Build a raw API response record. A list `body` is serialized as a page of those items."""
    text = page_body(body) if isinstance(body, list) else body
    response = {"http_status": http_status, "body": text, "fetched_at": fetched_at}
    return {"fetch_id": fetch_id, **response, **request}


def lookup(video_id):
    body = json.dumps({"code": 0, "data": {"aid": video_id}})
    return fetch_record(video_id, body, video_key=f"key-{video_id}")
