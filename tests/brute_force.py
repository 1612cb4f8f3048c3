"""Brute-force reference implementations of the file queries, sharing no code with the library."""

import io
import re
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime, timedelta
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

from pandas._libs.parsers import STR_NA_VALUES

Sheet = namedtuple("Sheet", "status header rows", defaults=([], []))

LOG_DAYS = [date(2025, 4, 29) + timedelta(offset) for offset in range(10)]
PLANNING_DAYS = [date(2025, 4, 28) + timedelta(offset) for offset in range(7)]


def _descendants(node, tag):
    return node.getElementsByTagName(tag)


def _children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def _text(node, tag):
    return "".join(
        part.data for element in _descendants(node, tag) for part in element.childNodes
    )


def _sheet_cells(archive, sheet_path):
    def parse_part(name):
        return minidom.parseString(
            archive.read(name) if name in archive.namelist() else "<none/>"
        )

    shared_strings = [
        _text(item, "t")
        for item in _descendants(parse_part("xl/sharedStrings.xml"), "si")
    ]
    styles = [
        xf
        for xfs in _descendants(parse_part("xl/styles.xml"), "cellXfs")
        for xf in _descendants(xfs, "xf")
    ]
    for cell in _descendants(
        minidom.parseString(archive.read(f"xl/{sheet_path}")), "c"
    ):
        cell_type = cell.getAttribute("t")
        style = cell.getAttribute("s")
        value = _text(cell, "v")
        if cell_type == "inlineStr":
            value = _text(cell, "t")
        elif cell_type == "s":
            value = shared_strings[int(value)]
        elif value and style and int(styles[int(style)].getAttribute("numFmtId")) >= 14:
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        elif value and float(value).is_integer():
            value = str(int(float(value)))
        if value:
            yield (
                int(cell.getAttribute("r")[1:]),
                ord(cell.getAttribute("r")[0]) - 65,
            ), value


def read_sheet(content, name=None):
    try:
        archive = ZipFile(io.BytesIO(content))
        tabs = _descendants(
            minidom.parseString(archive.read("xl/workbook.xml")), "sheet"
        )
        rel_ids = [
            tab.getAttribute("r:id")
            for tab in tabs
            if name in (None, tab.getAttribute("name"))
        ]
        if not rel_ids:
            return Sheet("no_sheet")
        rels_xml = minidom.parseString(archive.read("xl/_rels/workbook.xml.rels"))
        relationships = _descendants(rels_xml, "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        cells = dict(_sheet_cells(archive, targets[rel_ids[0]]))
    except BadZipFile:
        return Sheet("corrupt")
    except Exception:
        return Sheet("error")
    height = max((row for row, _ in cells), default=1)
    width = max((column + 1 for _, column in cells), default=0)
    header, *rows = [
        [cells.get((r + 1, c)) for c in range(width)] for r in range(height)
    ]
    rows = [[None if cell in STR_NA_VALUES else cell for cell in row] for row in rows]
    return Sheet("loaded" if rows else "empty", header, rows)


def read_logs(files):
    """Return (file, first sheet) pairs, sorted by path."""
    return [
        (
            file,
            (
                read_sheet(file["content"])
                if file["path"].endswith(".xlsx")
                else Sheet("skipped")
            ),
        )
        for file in sorted(files, key=lambda file: file["path"])
    ]


def _log_day(file):
    return {f"syslog_{day}.xlsx": day for day in LOG_DAYS}.get(
        file["path"].split("/")[-1]
    )


def _deduplicate_column_names(header):
    base_names = [name or f"Unnamed: {n}" for n, name in enumerate(header)]
    names = {}
    for n in sorted(range(len(header)), key=lambda n: header[n] is None):
        suffixed = (
            name
            for k in range(len(header))
            if (name := f"{base_names[n]}.{k + 1}") not in base_names
        )
        names[n] = next(
            name for name in (base_names[n], *suffixed) if name not in names.values()
        )
    return [names[n] for n in range(len(header))]


def archived_rows(logs, login_log):
    def parse_datetime(text, pattern):
        try:
            timestamp = datetime.strptime(text or "", pattern)
        except ValueError:
            return None
        return timestamp if f"{timestamp:{pattern}}" == text else None

    day_files, seen = {}, set()
    for file, sheet in logs:
        if sheet.rows and (
            day := parse_datetime(file["path"].split("/")[-1], "syslog_%Y-%m-%d.xlsx")
        ):
            day_files.setdefault((file["site_id"], day.date()), (file, sheet))
    archived_keys = {(row["site_id"], row["log_date"]) for row in login_log}
    for (site, day), (file, sheet) in sorted(day_files.items()):
        names = ["用户" if name == "账号" else name for name in sheet.header]
        if (
            (site, file["content"]) not in seen
            and (site, day) not in archived_keys
            and "用户" in names
        ):
            for row_no, cells in enumerate(sheet.rows, 1):
                values = dict(reversed([*zip(names, cells)]))
                values["时间"] = parse_datetime(values.get("时间"), "%Y-%m-%d %H:%M:%S")
                columns = map(values.get, ["用户", "操作", "时间", "终端", "备注"])
                yield from [(file["path"], row_no, site, day, *columns)] * any(cells)
        seen.add((site, file["content"]))


def merged_log(logs):
    columns, records = defaultdict(dict), []
    for file, sheet in logs:
        if sheet.rows and _log_day(file):
            names = _deduplicate_column_names(sheet.header)
            columns[file["site_id"]] |= dict.fromkeys(names)
            records += [
                (file, n, dict(zip(names, row))) for n, row in enumerate(sheet.rows, 1)
            ]
    return [
        (
            file["path"],
            n,
            site,
            _log_day(file),
            [*columns[site]],
            [*map(record.get, columns[site])],
        )
        for file, n, record in records
        for site in [file["site_id"]]
    ]


def reports(logs):
    users_by_site = defaultdict(list)
    for _, _, site, _, _, cells in merged_log(logs):
        users_by_site[site].append([*cells, None][1])
    lines = {}
    for site, names in users_by_site.items():
        counts = Counter(sorted(name for name in names if name is not None))
        lines[site] = [f"总数据行数: {len(names)}", f"登录涉及人数： {len(counts)}", ""]
        lines[site] += [f"{name} 出现次数: {n}" for name, n in counts.most_common()]
    return lines


def window_audit(logs):
    day_files = {
        (file["site_id"], _log_day(file)): (file, sheet) for file, sheet in logs[::-1]
    }
    for site in {file["site_id"] for file, _ in logs}:
        first_day_by_content = {}
        for day in LOG_DAYS:
            if (site, day) not in day_files:
                yield site, day, None, "absent", 0, None, True
                continue
            file, sheet = day_files[site, day]
            stale_of = first_day_by_content.get(file["content"]) if sheet.rows else None
            first_day_by_content.setdefault(file["content"], day)
            needs_refetch = sheet.status in ("corrupt", "error") or stale_of is not None
            yield site, day, file["path"], sheet.status, len(
                sheet.rows
            ), stale_of, needs_refetch


def header_drift(logs):
    previous = {}
    for file, sheet in logs:
        if sheet.rows:
            site, new = file["site_id"], sheet.header
            path, old = previous.get(site, (None, new))
            if new != old:
                added = sorted({*new} - {*old, None})
                removed = sorted({*old} - {*new, None})
                yield file["path"], site, path, added, removed, [*new, None][1] != [
                    *old,
                    None,
                ][1]
            previous[site] = file["path"], new


def _day_schedule(files, day, source):
    matching_files = [
        f
        for f in files
        if f["source"] == source and (source == "ledger" or f["day"] == day)
    ]
    if not matching_files:
        return "no_file", []
    latest_file = max(
        matching_files, key=lambda file: (file["modified_at"], file["path"])
    )
    sheet = read_sheet(
        latest_file["content"], f"{day:%m.%d}" if source == "ledger" else "Sheet1"
    )
    if sheet.status not in ("loaded", "empty"):
        return "no_sheet" if sheet.status == "no_sheet" else "unreadable", []
    if len(sheet.header) < 7:
        return "too_narrow", []
    return "ok", [row[6] for row in sheet.rows if row[6] is not None]


def day_schedules(files):
    """Return (status, locations), keyed by (site, day, source)."""
    return {
        (site, day, source): _day_schedule(
            [f for f in files if f["site_id"] == site], day, source
        )
        for site in {file["site_id"] for file in files}
        for day in PLANNING_DAYS
        for source in ("published", "ledger")
    }


def first_numbers(locations):
    return {
        match[0] for location in locations if (match := re.search(r"\d+", location))
    }


def room_numbers(locations):
    """Parse room numbers from ASCII and full-width digits only, though `int` accepts any script."""
    return {
        int(text)
        for text in first_numbers(locations)
        if re.fullmatch("[0-9０-９]+", text)
    }


def _docx_cell_text(cell):
    whitespace_by_tag = {"w:br": "\n", "w:tab": "\t"}
    return "\n".join(
        "".join(
            whitespace_by_tag.get(node.nodeName)
            or "".join(part.data for part in node.childNodes)
            for run in _children(paragraph, "w:r")
            for node in run.childNodes
        )
        for paragraph in _children(cell, "w:p")
    ).strip()


def read_docx_rows(content):
    """Return (table_no, row_no, cells) per table row, or None if the document is unreadable."""
    try:
        xml = minidom.parseString(
            ZipFile(io.BytesIO(content)).read("word/document.xml")
        )
    except Exception:
        return None
    rows = []
    for table_no, table in enumerate(
        _children(_descendants(xml, "w:body")[0], "w:tbl"), 1
    ):
        for row_no, row in enumerate(_children(table, "w:tr"), 1):
            cells = []
            for cell in _children(row, "w:tc"):
                properties = [
                    item
                    for group in _children(cell, "w:tcPr")
                    for item in group.childNodes
                ]
                layout = {
                    prop.nodeName: prop.getAttribute("w:val") for prop in properties
                }
                text = (
                    rows[-1][2][len(cells)]
                    if layout.get("w:vMerge") == ""
                    else _docx_cell_text(cell)
                )
                cells += [text] * int(layout.get("w:gridSpan", 1))
            rows.append((table_no, row_no, cells))
    return rows
