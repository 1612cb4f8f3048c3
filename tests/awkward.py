"""Small synthetic tables with nulls, duplicates, ties, Unicode edge cases and corrupt data.

Keys are drawn from tiny ranges so that every kind of key collision occurs.
"""

import json
import re
from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

from tests import samples
from tests.samples import (
    HEADER,
    comment,
    doc_rows,
    fetch_record,
    lesson,
    lookup,
    page_body,
)

# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [None, "", "NA", "ann", "Ann", " ann", "#ann", "甲", "ａｎｎ", "😀"]
MESSAGES = [
    None,
    "",
    " padded ",
    'say "hi", ok',
    '""',
    '"',
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    "tab\t",
    "#note",
    "null",
    "用户",
    "😀",
    "\ufeffmark",
    " ",
    "\r",
    "nul\x00",
    "\x00",
    '"quoted" first',
    'a",\n"b',
    "\u2028\x85",
    "long" * 9000,
]
LOCATIONS = [
    None,
    "",
    "教学楼",
    "教学楼101",
    "教学楼0102",
    "教学楼１０３",
    "综合楼101",
    "104、101",
    "教学102",
    "2号教学楼101",
    "教学楼١٠١",
    "教学楼" + "9" * 23,
    "教学楼" + "0" * 30 + "104",
    "教学楼105",
    "9223372036854775807",
    "9223372036854775808",
    "0",
]
DATES = [
    "3月30日",
    "30日",
    "30",
    "29号",
    "31日",
    "３月３０日",
    "003月30日",
    "3月30日（周日）",
    "",
    None,
    "2月30日",
    "13月1日",
    "٣月٣٠日",
    "2026年4月1-2日",
    " 3月29日\u3000",
    "月",
    "30日\n",
]
CONTENTS = [
    "课",
    "",
    "讲座 9:00-11:00",
    "10:00至14:00",
    "甲８：３０—９：００乙11:00～12:00",
    "2:15-3:15",
    "NA",
    "16:00-9:00",
    "24:00-25:61",
    "123:45-6:789",
    "8:30~10:00",
    "=1+1",
    "<a> & \x07b\r\nc",
    "_x0041_",
    "_x005F_x0041_",
]
SLOTS = ["上午", "下午", "早晚", "午夜", "夜", "", None, "15:00-17:00"]
TEACHERS = ["甲", "甲", "甲 乙", "甲\u3000乙", "甲\n乙", "", None]
PLACES = ["教学楼\n101", "教学楼101", "教学楼 102", "报告厅", ""]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "7",
    '{"data":',
    "{}",
    '{"data":null}',
    '{"data":[]}',
    '{"data":"{}"}',
    '{"data":{}}',
    '{"data":{"replies":null}}',
    '{"data":{"replies":[]}}',
    '{"data":{"replies":{}}}',
    '{"data":{"replies":"[]"}}',
    '{"data":{"replies":[null]}}',
    '{"data":{"replies":[1]}}',
    '{"data":{}} trailing',
    '{"data":{}},{}',
    '{"data":{}}]',
    "{'data':{}}",
    '{"Data":{}}',
    *(
        page_body([comment(1), comment(2) | override])
        for override in (
            {"like": "1"},
            {"like": 1.0},
            {"like": True},
            {"like": 2**63},
            {"count": None},
            {"rpid": "x"},
            {"member": None},
            {"member": {}},
            {"member": {"uname": 5}},
            {"content": "x"},
        )
    ),
]
LOOKUP_BODIES = [
    *BAD_BODIES[:9],
    '{"code":"0","data":{"aid":1}}',
    '{"code":false,"message":7}',
    '{"code":-404,"message":"gone"}',
    '{"code":1,"message":""}',
    '{"code":0.0,"data":{"aid":1}}',
    '{"code":0}',
    '{"code":0,"data":[1]}',
    '{"code":0,"data":{"aid":1}}x',
    *(
        json.dumps({"code": 0, "data": {"aid": aid}})
        for aid in (0, None, "1", 1.0, 2**63, -5, 99)
    ),
]

SITES = [1, 2, 3]
ROOMS = [101, 102, 103, 104]
DAYS = [date(2025, 3, 27) + timedelta(offset) for offset in range(7)]


def _random_timestamp(random, day, hours=(0, 2, 7, 21, 22, 23)):
    start = datetime.combine(day, time(random.choice(hours)))
    minutes = random.choice([0, 30, 60])
    microseconds = random.choice([0, 0, 1])
    return start + timedelta(minutes=minutes, microseconds=microseconds)


def _with_duplicates(random, rows):
    all_rows = (
        rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return random.sample(all_rows, len(all_rows))


def _login_log(random):
    log_dates = [date(2025, 4, day) for day in (6, 7, 16, 17, 20, 26, 27)]
    return [
        {
            "log_id": log_id,
            "site_id": random.choice(SITES),
            "user_name": random.choice(NAMES + ["ann"] * 5),
            "log_date": random.choice(log_dates),
            "logged_at": (
                _random_timestamp(random, random.choice(DAYS[2:4]))
                if log_id % 17
                else None
            ),
            "terminal": random.choice([None, "", "a", "b"]),
            "landed_at": _random_timestamp(random, random.choice(log_dates)),
        }
        for log_id in range(400)
    ] + [
        {
            "log_id": -1,
            "site_id": 9,
            "log_date": log_dates[4],
            "landed_at": datetime(2025, 5, 1),
        }
    ]


def _lesson_row(random):
    choices = (DATES, SLOTS, CONTENTS, TEACHERS, ["讲师", " ", ""], PLACES)
    cells = [random.choice(options) for options in choices]
    return random.choice(
        [cells] * 12 + [cells[:3], None, [], ["", None, "\x1c\xa0"], HEADER]
    )


def _doc_rows(random):
    valid_row = lesson("课", "3月30日")
    spaced_header = ["日 期", "时\n段", "教学内容", "教\u3000师", "身份", " 地点"]
    rows = [
        *doc_rows("blank", [None, [" "]]),
        *doc_rows("header only", [HEADER], [HEADER]),
        *doc_rows(
            "late header",
            [[""]],
            [None, HEADER, valid_row],
            [None, HEADER, valid_row],
            [spaced_header],
        ),
        *doc_rows("narrow table", [HEADER, valid_row], [["备注", "无"]]),
        *doc_rows("wide row", [HEADER, valid_row, [*valid_row, ""]]),
        *doc_rows(
            "missing", [["日期", "序号", "内容", "职务", "职称", "序 号"], valid_row]
        ),
        *doc_rows("ambiguous", [[*HEADER, "职称", "序号", None], valid_row]),
        *doc_rows("month elsewhere", [HEADER, lesson("5月6日", "五月六日")]),
        *doc_rows("../a/b: c", [spaced_header[::-1], valid_row[::-1]]),
        *doc_rows("长" * 200, [HEADER, valid_row]),
    ]
    for site_id, doc_id in product(SITES, NAMES[1:]):
        tables = [
            [_lesson_row(random) for _ in range(random.randrange(9))] for _ in range(3)
        ]
        rows += doc_rows(doc_id, [HEADER, *tables[0]], *tables[1:], site_id=site_id)
    # Sparse row numbers spread each document's rows across many blocks.
    return [{**row, "row_no": row["row_no"] * 400 - 2000} for row in rows]


def _bookings(random):
    return [
        {
            "booking_id": booking_id,
            "site_id": random.choice(SITES),
            "day": (day := random.choice(DAYS[:-1])),
            "source": random.choice(["ledger"] * 4 + ["published"] * 5 + ["Ledger"]),
            "row_no": random.randint(1, 5),
            "class_id": random.choice(["c0", "c1"] * 3 + ["c2", "C0", None]),
            "published": random.choice([True] * 5 + [False, None]),
            "location": random.choice(LOCATIONS),
            "landed_at": _random_timestamp(random, day, hours=(6, 7)),
        }
        for booking_id in range(500)
    ]


def _command_acks(random):
    return [
        {
            "ack_id": ack_id,
            "site_id": random.choice(SITES),
            "day": (day := random.choice(DAYS)),
            "room": random.choice(ROOMS[1:] * 30 + [ack_id]),
            "v": random.choice(["0", "1"] * 5 + ["2", "01"]),
            "ok": random.choice([True, True, False, None]),
            "response": random.choice(MESSAGES),
            "acked_at": _random_timestamp(
                random, day + timedelta(random.choice([-1, 0, 0, 0, 1]))
            ),
        }
        for ack_id in range(400)
    ]


def _page(random, fetch_id, n_items, **request):
    items = [
        comment(
            random.choice([None, *range(25)]),
            random.choice(NAMES),
            random.choice(MESSAGES),
            like=random.choice([None, -1, 0, 5, 5, 2**40]),
            ctime=random.choice(
                [None, -1, 0, 1_743_301_800, 1_743_379_199, 1_743_379_200]
            ),
            count=random.choice([-1, 0, 1, 3, 30]),
        )
        for _ in range(n_items)
    ]
    status = random.choice([200] * 25 + [399, 400, None])
    return fetch_record(
        fetch_id,
        items,
        status,
        _random_timestamp(random, DAYS[3], hours=[2]),
        **request,
    )


def _comment_pages(random):
    pages = list(product(range(1, 7), range(-1, 7))) * 2
    return [
        _page(random, n, random.randint(1, 6), video_id=video_id, page_no=page_no)
        for n, (video_id, page_no) in enumerate(random.sample(pages, 80))
    ] + [
        fetch_record(n, body, video_id=n, page_no=1)
        for n, body in enumerate(BAD_BODIES, 100)
    ]


def _reply_pages(random):
    roots = list(product(range(1, 7), range(25)))
    return [
        _page(
            random,
            n,
            random.choice([0, 1, 2, 22]),
            video_id=video,
            root_rpid=root,
            page_no=page,
        )
        for n, ((video, root), page) in enumerate(
            zip(random.choices(roots, k=180), [1, 1, 2] * 60)
        )
    ] + [
        fetch_record(n, body, video_id=video, root_rpid=root, page_no=1)
        for n, (body, (video, root)) in enumerate(
            zip(BAD_BODIES, random.sample(roots, 50)), 200
        )
    ]


def _random_file(random, file_no, name, content, **columns):
    """Build a landed file record, occasionally with corrupt content. Many tie on `modified_at`."""
    corrupt_contents = [
        b"",
        b"<html>",
        content[:-40],
        samples.zip_archive({"readme.txt": ""}),
    ]
    return {
        "path": f"{random.choice(NAMES[2:])}/{file_no}/{name}",
        "site_id": random.choice(SITES),
        "modified_at": datetime(2025, 5, random.randint(1, 2)),
        "content": random.choice([content] * 20 + corrupt_contents),
        **columns,
    }


def _log_files(random):
    def make_workbook():
        header = random.choices(
            ["id", "user", "User", "NA", "甲", "😀", None], k=random.randrange(5)
        )
        rows = [
            random.choices(NAMES, k=random.randrange(4))
            for _ in range(random.randrange(6))
        ]
        return samples.workbook(
            {"log": [header, *rows], "notes": [["other"], ["sheet"]]}
        )

    days = ["04-28", "04-29", "04-31", "5-01", "05-01", "05-02", "05-08", "05-09"]
    name_templates = ["syslog_2025-{}.xlsx"] * 8 + [
        "syslog_2025-{}.XLSX",
        "~$syslog_2025-{}.xlsx",
    ]
    workbooks = [make_workbook() for _ in range(12)]
    return [
        _random_file(
            random,
            n,
            random.choice(name_templates).format(random.choice(days)),
            random.choice(workbooks),
        )
        for n in range(70)
    ] + [_random_file(random, 70, "notes.txt", b"", site_id=9)]


def _timetable_files(random):
    def make_table(*header_rows):
        rows = [_lesson_row(random) or [] for _ in range(random.randrange(4))]
        sanitized_rows = [
            [re.sub("[\x07\x1c]", "", cell or "") for cell in row] for row in rows
        ]
        return samples.word_table(
            *header_rows, *sanitized_rows, *[lesson("课")] * random.randrange(3)
        )

    names = ["a.docx", "a.docx", "A.docx", "b.docx.docx", "_甲.docx", "a.DOCX"]
    headers = [HEADER] * 8 + [HEADER[1:], [*HEADER, "职称"]]
    documents = [
        samples.document(make_table(random.choice(headers)), make_table())
        for _ in range(45)
    ]
    return [
        _random_file(random, n, random.choice(names), content)
        for n, content in enumerate([*documents, samples.document()])
    ]


def _schedule_files(random):
    def make_sheet():
        locations = random.choices([*LOCATIONS, "NA"], k=random.randrange(9))
        return [
            [None] * random.choice([6] * 8 + [5, 7]) + [location]
            for location in locations
        ]

    tabs = ["Sheet1", "sheet1", "04.28", "4.28", "05.04", "05.05"]
    days = [None, date(2025, 4, 27), date(2025, 4, 28), date(2025, 5, 4)]
    return [
        _random_file(
            random,
            n,
            "schedule.xlsx",
            samples.workbook({tab: make_sheet() for tab in random.sample(tabs, 5)}),
            source=random.choice(["published"] * 4 + ["ledger", "Ledger"]),
            day=random.choice(days),
        )
        for n in range(50)
    ] + [_random_file(random, 50, "notes.txt", b"", site_id=4, source="other")]


def generate_edge_case_tables(seed=1):
    """Generate the rows of every table, keyed by table name."""
    random = Random(seed)
    lookups = [lookup(video_id) for video_id in (*range(1, 6), *range(100, 140))] + [
        fetch_record(n, body, video_key=f"Key-{n}")
        for n, body in enumerate(LOOKUP_BODIES, 200)
    ]
    tables_allowing_duplicates = {
        "login_log": _login_log(random),
        "doc_rows": _doc_rows(random),
        "bookings": _bookings(random),
        "command_acks": _command_acks(random),
        "comment_pages": _comment_pages(random),
        "reply_pages": _reply_pages(random),
        "video_lookups": [*lookups, fetch_record(999, "{}", 500, video_key="key-5")],
    }
    flags = [True, True, True, False]
    return {
        **{
            table: _with_duplicates(random, rows)
            for table, rows in tables_allowing_duplicates.items()
        },
        "log_files": _log_files(Random(seed)),
        "timetable_files": _timetable_files(Random(seed)),
        "schedule_files": _schedule_files(Random(seed)),
        "room_registry": [
            {
                "site_id": site,
                "room": room,
                "address": f"panel-{room % 3}",
                "denied": room == 103,
            }
            for site, room in product([1, 2, 4], ROOMS)
        ],
        "site_days": [
            {
                "site_id": site,
                "day": day,
                "published_ok": published_ok,
                "ledger_ok": ledger_ok,
            }
            for site, day in random.sample(list(product(SITES, DAYS)), 19)
            for published_ok, ledger_ok in [random.choices(flags, k=2)]
        ],
    }
