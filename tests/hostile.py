"""Randomly generated tracker tables in which nearly every value is an edge case.

All names, addresses and malformed strings are synthetic. The data is skewed: one issue has a third of the notes
and change events, and timestamps cluster around ties, month boundaries and daylight saving transitions.
"""

import random
from datetime import date, timedelta

from tests.support import parse_timestamp

NO_BREAK_SPACE, LINE_SEPARATOR, WIDE_SPACE, ARABIC_THREE = map(
    chr, (0xA0, 0x2028, 0x3000, 0x663)
)

TIMES = [
    parse_timestamp("2021-03-14 02:30"),
    parse_timestamp("2021-12-31 22:00"),
    parse_timestamp("2022-10-30 01:00"),
    parse_timestamp("2022-12-31 22:00"),
    parse_timestamp("2023-03-26 01:00"),
    parse_timestamp("2023-06-30 21:00"),
    parse_timestamp("2023-11-05 01:30"),
    parse_timestamp("2023-12-31 22:00"),
    parse_timestamp("2024-01-30 22:00"),
    parse_timestamp("2024-02-01 00:00"),
    parse_timestamp("2024-02-29 22:00"),
    parse_timestamp("2024-10-03 00:00"),
    parse_timestamp("2025-01-01 00:00"),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -0.000001, 0.0015, 600, 600.000001, -1800, 1200)
]
AUTHORS = ["Ilvane Torrusk"] * 4 + [
    "ilvane torrusk",
    " Bo Lund ",
    'Cy "C", Jr\\',
    "Zoë\r\nÄ",
    "#1",
    "",
    None,
]
LABELS = [
    *[
        "Unit::SCI:CS",
        "Unit::SCI",
        "Unit::ENG",
        "Unit::",
        "Unit:::X",
        "Unit::A::B",
        "Unit::::",
        "Unit:X",
        "unit::SCI",
    ],
    *["Size::0-G", "Size::1-S", "Size::3-L", "Size::x-NA", "Size::4-XL", "Size::"],
    *[
        "Funding::Grant",
        "Funding::Grant",
        "Funding::Unit",
        "Funding::unknown",
        "Funding::",
        "Funding::Base",
    ],
    *[
        "Status::6-Done",
        "Status::8-Cancelled",
        "Status::9-Special",
        "Status::",
        "Imp:1-Urgent",
        "Imp::1",
    ],
    *[
        "Task:Coding",
        "Task:WebApp",
        "Task:webapp",
        "Task:Data.Viz",
        "Task:",
        "Task::X",
        "Task:a:b",
        "Task:title",
    ],
    *[
        "a_NoReport",
        "Remote",
        "remote",
        "state",
        "v2.0",
        "it's `${env:HOME}` \\",
        "",
        ":",
        "::",
        None,
    ],
]
MESSAGES = [
    *[
        "added 1h of time spent",
        "added 1d 2h of time spent",
        "subtracted 1h of time spent",
    ]
    * 5,
    *[
        "added 1w of time spent at 2024-02-29",
        "subtracted 1w of time spent at 2024-02-29",
    ]
    * 2,
    *[
        "added 7h 15m of time spent at 2024-02-05",
        "added 1mo2w of time spent at 2023-01-01\n",
    ]
    * 2,
    *[
        "added 2h  of time spent",
        "added 0s of time spent",
        "added 007m of time spent at 2012-10-28",
    ],
    *[
        "added 1h of time spent at 2023-02-30",
        "added 5ms of time spent at 0000-01-01",
        "added 3hr of time spent",
    ],
    *[
        "added 99999999999999999999h of time spent",
        "added 9223372036854775807s 1s of time spent",
    ],
    *[
        "added 1.5h of time spent",
        "added 1h of time spent\r\n",
        "added 1h of time spent\n\n",
    ],
    "added  1h of time spent",
    *[
        "added 1d  1h of time spent",
        "added of time spent",
        f"added {ARABIC_THREE}h of time spent",
    ],
    *[
        "removed time spent",
        "removed time spent\n",
        "Closed",
        "assigned, I think",
        "changed",
        "unchanged",
    ],
    *["closed", "reopened"] * 5,
    *[
        f"marked this issue as a duplicate of #{iid}"
        for iid in (1, 2, 3, "04", 5, 999, "1" * 19, "2\n")
    ],
    *[
        f"{WIDE_SPACE}assigned{NO_BREAK_SPACE}to @bo",
        f"{NO_BREAK_SPACE}/spend 1h",
        " \t\n",
        "",
        None,
    ],
]
LINES = [
    *[
        "/timesaved 2w",
        "/timesaved: 4.1h",
        "time saved.5d or 3 months",
        "/timesaved -1.5s",
        "/timesaved 30m",
    ],
    *[
        "/timesaved 2 days",
        "/timesaved",
        "/timesaved 1-2w",
        "/timesaved 1.h",
        "/timesaved -h",
        "/timesaved 1e3s",
    ],
    *[
        "/Timesaved 2W",
        "/timesaved 2W",
        "/timesaved 9223372036854775808s",
        f"/timesaved{NO_BREAK_SPACE}1h\r",
    ],
    *[
        "/projects4",
        "/projects : 5",
        "/projects::5",
        "ongoing projects +3",
        "/projects -2",
        "/projects 1.0",
    ],
    *[
        "publications are due",
        "/publications: 2\r",
        "/software 99999999999999999999",
        f"/datasets {ARABIC_THREE}",
    ],
    *["/datasets 0", "/openoutputs 2", "open outputs 1", " /outputs 1"],
    *["see\r/outputs 7", f"a{LINE_SEPARATOR}/outputs 8"],
    *[
        "/contacts a@example.org, B@example.org,",
        "/contact b@example.org",
        "/contacts",
        "/contactsc@example.org",
    ],
    *[
        "/supervisor: Ä@example.org,a@example.org",
        "/supervisors x y@example.org, @example.org, a@b@example.org",
    ],
    *[
        '/summary Fast, "tidy" \\ 🙂',
        "/summary",
        "/grants A, B",
        "/grant: 7",
        "/keywords a,,a",
        "/trained 3x",
    ],
    *["/computesaved 1.5h", "Met the customer", ""],
]
ESTIMATES = ["1w 2d", "3h", "1mo", "0h", "2hr", "1.5d", "1d\n", "1d 4x", ""]


def generate_adversarial_tables(seed):
    """Generate rows for `trackers`, `issues`, `notes`, both change feeds, `issue_versions` and `estimate_notes`."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(TIMES) + choice(TIME_OFFSETS)

    def random_nullable_list(values, max_length):
        return (
            None
            if rng.random() < 0.1
            else rng.choices(values, k=rng.randint(0, max_length))
        )

    def random_text():
        return "\n".join(rng.choices(LINES, k=rng.randint(1, 5)))

    def random_issue_key():
        return (
            (1, 1) if rng.random() < 1 / 3 else (choice([1, 2, 3]), rng.randint(1, 24))
        )

    def make_issue(project_id, iid):
        durations = [None, 0, -5, 1800, 5400, 9000, 579_662]
        time_stats = {
            "time_estimate": choice(durations),
            "total_time_spent": choice(durations),
        }
        return {
            "issue_id": project_id * 1000 + iid,
            "project_id": project_id,
            "iid": iid,
            "title": choice(
                ["Plain", ' "Quoted", \\ ', "Two\r\nlines\r", "", "Ünï 🙂"]
            ),
            "state": choice(["opened", "opened", "closed", "closed", "Opened"]),
            "created_at": random_timestamp(),
            "updated_at": choice(TIMES[-4:]),
            "due_date": choice(
                [None, date(2024, 6, 30), date(2024, 12, 31), date(2025, 1, 1)]
            ),
            "time_stats": choice([time_stats] * 5 + [None]),
            "assignees": random_nullable_list(
                [
                    {"username": "ann"},
                    {"username": "bo"},
                    {"username": ""},
                    {"username": None},
                    None,
                ],
                3,
            ),
            "labels": random_nullable_list(LABELS, 10),
            "description": choice([None, random_text(), random_text()]),
        }

    def make_note(note_id):
        project_id, iid = random_issue_key()
        return {
            "note_id": note_id,
            "project_id": project_id,
            "iid": iid,
            "created_at": random_timestamp(),
            "author": choice(
                [{"name": choice(AUTHORS), "username": choice(["ilvane", "bo", None])}]
                * 9
                + [None]
            ),
            "body": choice([choice(MESSAGES), choice(MESSAGES), random_text()]),
        }

    def make_change_event(event_id, row, id_columns, updated_at):
        is_deleted = rng.random() < 0.2
        payload = {name: row[name] for name in id_columns} if is_deleted else row
        return {
            **payload,
            "event_id": event_id,
            "is_deleted": is_deleted,
            "updated_at": updated_at,
        }

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    issue_id_columns = ["issue_id", "project_id", "iid"]
    note_id_columns = ["note_id", "project_id", "iid", "created_at"]
    clean_issue = {
        **make_issue(4, 1),
        "labels": ["Size::1-S"],
        "description": "/projects 1",
    }
    tables = {
        "trackers": [
            {
                "project_id": 1,
                "name": "Desk",
                "path_with_namespace": "services/CENTRAL-Desk",
            },
            {
                "project_id": 2,
                "name": "central_desk",
                "path_with_namespace": "lab/central_desk",
            },
        ],
        "issues": [
            make_issue(project_id, iid)
            for project_id in (1, 2, 3)
            for iid in range(1, 21)
        ]
        + [clean_issue],
        "notes": add_duplicates_and_shuffle(
            [make_note(note_id) for note_id in range(-10, 2000)]
        ),
        "issue_updates": add_duplicates_and_shuffle(
            [
                make_change_event(
                    n,
                    make_issue(*random_issue_key()),
                    issue_id_columns,
                    random_timestamp(),
                )
                for n in range(-20, 100)
            ]
        ),
        "note_updates": add_duplicates_and_shuffle(
            [
                make_change_event(
                    n,
                    make_note(rng.randint(1950, 2030)),
                    note_id_columns,
                    choice(TIMES[-3:]),
                )
                for n in range(-20, 130)
            ]
        ),
    }
    estimate_notes = [
        make_note(n) | {"body": f"changed time estimate to {choice(ESTIMATES)}"}
        for n in range(3000, 3100)
    ]
    tables["notes"] += add_duplicates_and_shuffle(estimate_notes)
    extra_estimate_notes = [
        make_note(n) | {"body": f"changed time estimate to {choice(ESTIMATES)}"}
        for n in range(3100, 3200)
    ]
    issue_versions = [
        make_issue(*random_issue_key())
        | {"version_id": n, "updated_at": random_timestamp()}
        for n in range(-20, 300)
    ]
    return tables | {
        "estimate_notes": add_duplicates_and_shuffle(
            estimate_notes[:10] + extra_estimate_notes
        ),
        "issue_versions": add_duplicates_and_shuffle(issue_versions),
    }
