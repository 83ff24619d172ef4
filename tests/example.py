"""A synthetic tracker dataset small enough to compute every expected output by hand."""

from datetime import date

from tests.support import make_issue, make_note

ISSUES = [
    make_issue(
        1,
        "2021-01-10 08:00",
        estimate=144_000,
        spent=36_000,
        assignees=["ann", "bob"],
        state="closed",
        due_date=date(2021, 6, 30),
        labels=[
            *["Unit::SCI:CS", "Size::1-S", "Funding::Project", "Status::6-Done"],
            *["Task:SwDev", "Task:Workflow", "Imp:1-Urgent", "Customer:X"],
        ],
        description="/contacts a@example.org, b@example.org\n/summary Build it\n/timesaved 1d",
    ),
    make_issue(
        2,
        "2021-12-31 22:30",
        spent=7200,
        labels=[
            "Unit::ENG",
            "Unit::SCI",
            "Size::2-M",
            "Funding::Unit",
            "Funding::Grant",
            "a_Discuss",
        ],
    ),
    make_issue(3, "2021-05-01 12:00", description="/timesaved 2h"),
    make_issue(
        4,
        "2021-02-01 08:00",
        estimate=7200,
        spent=10_800,
        labels=["Unit::ENG", "Size::0-G", "Funding::Grant"],
    ),
]

NOTES = [
    make_note(101, 1, "2021-02-05 09:00", "added 1d of time spent at 2021-02-04"),
    make_note(102, 1, "2021-02-05 10:00", "subtracted 2h of time spent at 2021-02-04"),
    make_note(103, 1, "2021-02-28 22:30", "added 4h of time spent", "Bob"),
    make_note(
        104, 1, "2022-01-04 09:00", "/timesaved 1w\n/timesaved 2d\npublications: 2"
    ),
    make_note(105, 1, "2022-01-05 10:00", "closed"),
    make_note(201, 2, "2022-01-03 09:00", "added 3h of time spent", "Bob"),
    make_note(202, 2, "2022-01-04 09:00", "removed time spent", "Bob"),
    make_note(203, 2, "2022-01-05 09:00", "added 2h of time spent at 2022-01-02"),
    make_note(401, 4, "2021-02-04 12:00", "added 3h of time spent"),
    make_note(402, 4, "2021-02-10 12:00", "/timesaved 6h"),
]
