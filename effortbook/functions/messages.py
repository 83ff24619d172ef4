"""Detection and parsing of tracker system messages in note bodies."""

from effortbook.functions.durations import parse_booked_seconds, unit_seconds
from effortbook.functions.sql import literal
from effortbook.functions.text import matches
from effortbook.functions.times import parse_date

# Exact bodies of the messages that reset all booked time, close an issue and reopen it.
RESET = "removed time spent"
CLOSED = "closed"
REOPENED = "reopened"

# Leading words of bookkeeping messages, which do not count as project activity.
BOOKKEEPING_WORDS = ("assigned", "changed", "subtracted")

# Matches a time entry such as `added 1d 2h of time spent at 2024-02-06`. Possessive quantifiers
# avoid backtracking and stack overflow on bodies with thousands of terms.
_TIME_ENTRY_PATTERN = r"(?:added|subtracted)(?= )(?: ?[0-9]++[a-z]{1,2}+)++ ? of time spent(?: at [0-9]{4}-[0-9]{2}-[0-9]{2})?\n?"

_DUPLICATE_MARK = "marked this issue as a duplicate of #"
_ESTIMATE_CHANGE = "changed time estimate to"

# Patterns for all tracker-generated messages, lenient enough to match manually typed variants.
_AMOUNT_PATTERN = r"(?: *+[0-9.,-]++ ?[a-z]*+)++ *+"
_SYSTEM_MESSAGE_PATTERNS = (
    rf"(?:added|subtracted){_AMOUNT_PATTERN}of time spent(?: at \S++)?",
    rf"deleted{_AMOUNT_PATTERN}of spent time from \S++",
    r"removed (?:time spent|time estimate|due date)",
    rf"{_ESTIMATE_CHANGE}{_AMOUNT_PATTERN}",
    r"changed (?:the description|due date to \S++)",
    r"(?:assigned to|unassigned)(?:,? (?:and )?@[\w.-]++)++",
    r"(?:mentioned in|closed via) (?:issue|commit|merge request) \S++",
    rf"{_DUPLICATE_MARK}[0-9]++",
    CLOSED,
    REOPENED,
)


def is_time_entry(body: str) -> str:
    """Check whether the entire body is a time entry. The prefix check skips the regex for ordinary comments."""
    return f"((startswith({body}, 'added ') OR startswith({body}, 'subtracted ')) AND {matches(body, _TIME_ENTRY_PATTERN)})"


def parse_entry_seconds(body: str) -> str:
    """Parse a time entry's duration to signed seconds, or null if it is invalid.

    Most entries add a single-digit amount of one unit, as in `added 2h of time spent`, and take a regex-free fast path.
    """
    digit = f"substring({body}, 7, 1)"
    unit = f"substring({body}, 8, 1)"
    duration = f"substring_index({body}, ' of ', 1)"
    return f"""IF(substring({body}, 9, 4) = ' of ',
        try_cast({digit} AS BIGINT) * {unit_seconds(unit)},
        IF(startswith({body}, 'subtracted'), -1, 1) * {parse_booked_seconds(duration)})"""


def has_entry_date(body: str, date_prefix: str = "") -> str:
    """Check whether a time entry has a work date, valid or not, that starts with `date_prefix` (e.g. `2024-`)."""
    return f"contains({body}, {literal(' at ' + date_prefix)})"


def parse_entry_date(body: str) -> str:
    """Parse a time entry's work date, or null if it is missing or invalid."""
    date_text = f"substring({body}, instr({body}, ' at ') + 4, 10)"
    return f"IF({has_entry_date(body)}, {parse_date(date_text)}, NULL)"


def is_activity(body: str) -> str:
    """Check whether a note counts as project activity: it is not blank, a command or a bookkeeping message."""
    pattern = rf"(?U)\A\s*+(?!/|(?:{'|'.join(BOOKKEEPING_WORDS)})(?!\S))\S"
    return f"({body} RLIKE {literal(pattern)})"


def is_system_message(body: str) -> str:
    """Check whether the entire body is a tracker system message, ignoring case."""
    return matches(body, rf"(?i)\s*+(?:{'|'.join(_SYSTEM_MESSAGE_PATTERNS)})[\s.]*+")


def is_estimate_change(body: str) -> str:
    """Whether the whole body sets the issue's estimate, as `changed time estimate to 1w 2d` does."""
    pattern = _ESTIMATE_CHANGE + "(?: [0-9]++[a-z]{1,2}+)++"
    return f"(startswith({body}, '{_ESTIMATE_CHANGE}') AND {matches(body, pattern)})"


def is_duplicate_mark(body: str) -> str:
    """Check whether the entire body is a message marking the issue as a duplicate."""
    return f"(startswith({body}, '{_DUPLICATE_MARK}') AND {matches(body, _DUPLICATE_MARK + '[0-9]{1,18}')})"


def parse_duplicate_target(body: str) -> str:
    """Parse the target issue number from a marked-as-duplicate message."""
    return f"try_cast(substring({body}, {len(_DUPLICATE_MARK) + 1}) AS BIGINT)"
