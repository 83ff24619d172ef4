"""Accounting constants shared by all data products."""

# Timestamps are stored in UTC. Reports use this time zone for month and year boundaries unless a job overrides it.
LOCAL_ZONE = "Europe/Helsinki"

# Seconds per work-time unit, largest first: 1mo = 4w, 1w = 5d, 1d = 8h.
UNIT_SECONDS = {"mo": 576_000, "w": 144_000, "d": 28_800, "h": 3_600, "m": 60, "s": 1}
HOUR = UNIT_SECONDS["h"]
WORK_DAY = UNIT_SECONDS["d"]

# Nominal effort in seconds for each size label value.
SIZE_SECONDS = {
    "0-G": 3_600,
    "1-S": 57_600,
    "2-M": 288_000,
    "3-L": 1_152_000,
    "x-NA": 0,
}

# Hours in a paid working day, which is shorter than the tracker's day. Used only for timesheets.
TIMESHEET_DAY_HOURS = 7.25

# Funding sources paid from the base budget. These are not itemised on timesheets.
BASE_FUNDING = ("Unit", "unknown")

# Labels that exclude a project from funder reports.
UNREPORTED_LABELS = ("a_NoReport", "Status::9-Special")

# Terminal values of a project's status label.
STATUS_DONE = "6-Done"
STATUS_CANCELLED = "8-Cancelled"
