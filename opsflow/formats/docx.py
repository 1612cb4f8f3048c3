"""Read the top-level tables of a Word document as text."""

import io
from collections.abc import Iterator
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from opsflow.formats.archive import local_name, read_main_part

ROW_SCHEMA = "fault string, table_no bigint, row_no bigint, cells array<string>"

MAX_SPAN = 16_384

# Elements that only wrap visible content, such as links, form controls and tracked insertions.
WRAPPER_TAGS = {
    "customXml",
    "fldSimple",
    "hyperlink",
    "ins",
    "moveTo",
    "sdt",
    "sdtContent",
    "smartTag",
}
# Characters represented by empty elements in a text run.
RUN_TAG_CHARACTERS = {
    "br": "\n",
    "cr": "\n",
    "noBreakHyphen": "-",
    "ptab": "\t",
    "tab": "\t",
}


def _iter_children(parent: Element, tag: str) -> Iterator[Element]:
    for child in parent:
        if child.tag == tag:
            yield child
        elif local_name(child.tag) in WRAPPER_TAGS:
            yield from _iter_children(child, tag)


def _get_properties(parent: Element, tag: str, namespace: str) -> dict[str, str | None]:
    properties = (prop for group in parent.findall(namespace + tag) for prop in group)
    return {local_name(prop.tag): prop.get(namespace + "val") for prop in properties}


def _extract_paragraph_text(paragraph: Element, namespace: str) -> str:
    fragments = []
    for run in _iter_children(paragraph, namespace + "r"):
        for element in run:
            if element.tag == namespace + "t":
                fragments.append(element.text or "")
            elif element.get(namespace + "type") not in ("page", "column"):
                fragments.append(RUN_TAG_CHARACTERS.get(local_name(element.tag), ""))
    return "".join(fragments)


def _iter_table_rows(table: Element, namespace: str) -> Iterator[list[str]]:
    """Yield each row's text by grid column, repeating merged cells in every position they span."""
    previous_texts = {}
    for row in _iter_children(table, namespace + "tr"):
        texts = {}
        offset = int(_get_properties(row, "trPr", namespace).get("gridBefore") or 0)
        for cell in _iter_children(row, namespace + "tc"):
            properties = _get_properties(cell, "tcPr", namespace)
            position = offset + len(texts)
            span = max(1, int(properties.get("gridSpan") or 1))
            if span > MAX_SPAN:
                raise ValueError(f"a cell claims to span {span} columns")
            if properties.get("vMerge", "restart") == "restart":
                paragraphs = _iter_children(cell, namespace + "p")
                text = "\n".join(
                    _extract_paragraph_text(paragraph, namespace)
                    for paragraph in paragraphs
                )
            else:
                text = previous_texts.get(position, "")
            texts.update(dict.fromkeys(range(position, position + span), text))
        yield list(texts.values())
        previous_texts = texts


def table_rows(content: bytes) -> list[tuple]:
    """Parse a document's tables into `ROW_SCHEMA` records.

    If the document is unreadable or has no table rows, return one record numbered 0 with null cells.
    """
    try:
        _, document = read_main_part(
            ZipFile(io.BytesIO(content)), "word/document.xml", "document"
        )
        namespace = document.tag.removesuffix("document")
        rows = [
            (None, table_no, row_no, cells)
            for body in document.findall(namespace + "body")
            for table_no, table in enumerate(_iter_children(body, namespace + "tbl"), 1)
            for row_no, cells in enumerate(_iter_table_rows(table, namespace), 1)
        ]
    except MemoryError:
        raise
    except Exception as error:
        return [(f"{type(error).__name__}: {error}", 0, 0, None)]
    return rows or [(None, 0, 0, None)]
