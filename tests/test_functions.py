"""Table-driven tests for the scalar parsing and formatting functions."""

import random
from datetime import date

import pyarrow as pa
import pytest

from effortbook.functions import messages
from effortbook.functions.commands import KPI_COMMANDS, METADATA_COMMANDS, Command
from effortbook.functions.durations import format_duration, round_to, typed_seconds
from effortbook.functions.sql import literal
from effortbook.functions.times import parse_instant
from effortbook.operators.commands import parse_commands
from effortbook.operators.durations import format_durations, normalize_durations
from effortbook.operators.labels import generate_flag_names
from tests.support import parse_timestamp, collect_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Yield a function that evaluates an expression over column `x`, with ANSI mode on or off."""

    def evaluate_expression(expression, inputs):
        return dict(
            collect_rows(
                spark.createDataFrame(pa.table({"x": list(inputs)})), "x", expression
            )
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def extract_expected_commands(spark, lines, commands, ignore_case=False):
    parsed_df = parse_commands(
        spark.createDataFrame(pa.table({"line": list(lines)})), commands, ignore_case
    )
    result = {line: [] for line in lines}
    for row in parsed_df.orderBy("name", "item_no").collect():
        result[row.line].append(
            (row.name, row.number_value if row.text_value is None else row.text_value)
        )
    return result


def test_parses_user_entered_durations(evaluate):
    expected = {
        "2s": 2,
        "1.5m": 90,
        ".5m": 30,
        "2.5mo": 1_440_000,
        "5mo 3w 20h 34s": 3_384_034,
        ".5h0.5m": 1830,
        "2m2mo": 1_152_120,
        "1s ": 1,
        "2 h": 7200,
        "2 months": 1_152_000,
        "5h 2021-02-04": 18_000,
        "-1.5s": -1,
        "4.1h": 14_759,
        "9" * 100_000 + "! 1d": 28_800,
        **dict.fromkeys(
            ["2x", "", "foo bar", "1W", "2 days", "5ms", "2dd", "1.2.3h", "1h 2x", None]
        ),
        **dict.fromkeys(
            ["9223372036854775808s", "-99999999999999999999h", "9" * 400 + "h"]
        ),
    }
    assert evaluate(typed_seconds("x"), expected) == expected


def test_formats_durations(evaluate):
    expected = {
        2: "2s",
        62: "1m2s",
        32_520: "1d1h2m",
        579_662: "1mo1h1m2s",
        0: "",
        -5: "",
        -600_000: "",
        None: None,
    }
    assert evaluate(format_duration("x"), expected) == expected


def test_rounds_half_to_even(evaluate):
    expected = {
        1799: 0,
        1800: 0,
        1801: 3600,
        5399: 3600,
        5400: 7200,
        9000: 7200,
        -1800: 0,
        -5400: -7200,
        None: None,
    }
    assert evaluate(round_to("x", 3600), expected) == expected


def test_duration_format_and_parse_round_trip(spark):
    rng = random.Random(3)
    amounts = [rng.randint(1, 10 ** rng.randint(1, 14)) for _ in range(2000)]
    formatted_df = format_durations(
        spark.createDataFrame(pa.table({"amount": amounts})), "amount"
    )
    signed_df = normalize_durations(
        formatted_df.selectExpr("*", "'subtracted' AS verb"), "text", direction="verb"
    )
    assert all(
        seconds == -amount
        for amount, seconds in collect_rows(signed_df, "amount", "seconds")
    )


def test_parses_time_entries(evaluate):
    expected = {
        "added 1s of time spent at 2021-02-04": (1, date(2021, 2, 4)),
        "subtracted 1s of time spent at 2021-02-04\n": (-1, date(2021, 2, 4)),
        "added 1w 2d 3h 1s of time spent": (212_401, None),
        "added 9d of time spent": (259_200, None),
        "added 9x of time spent": (None, None),
        "added 1mo of time spent": (576_000, None),
        "added 10m of time spent": (600, None),
        "added 1h1m  of time spent": (3660, None),
        "added 9223372036854775807s of time spent": (2**63 - 1, None),
        "added 9223372036854775807s 1s of time spent": (None, None),
        "added 5ms of time spent at 2021-02-29": (None, None),
        "added " + "1h " * 30_000 + "of time spent": (108_000_000, None),
        **dict.fromkeys(
            [
                "2d of time spent",
                "added 1.5h of time spent",
                "added 1h of time spent\r",
                None,
            ]
        ),
        "added " + "1h " * 30_000: None,
    }
    entry_expr = (
        f"struct({messages.parse_entry_seconds('x')}, {messages.parse_entry_date('x')})"
    )
    assert (
        evaluate(f"IF({messages.is_time_entry('x')}, {entry_expr}, NULL)", expected)
        == expected
    )


def test_normalizes_timestamps_to_utc(evaluate):
    expected = {
        "2023-03-12T02:30:00Z": parse_timestamp("2023-03-12 02:30"),
        "2023-11-05T06:30:00.25+00:00": parse_timestamp("2023-11-05 06:30:00.25"),
        "2023-01-01T00:00:00.1234567+05:30": parse_timestamp(
            "2022-12-31 18:30:00.123456"
        ),
        **dict.fromkeys(
            [
                "2023-02-30T10:00:00Z",
                "2023-01-01T10:00:00",
                "2023-01-01",
                "yesterday",
                "",
                None,
            ]
        ),
    }
    assert evaluate(parse_instant("x", "T"), expected) == expected


def test_parses_kpi_commands(spark):
    expected = {
        "/timesaved: 1s": [("timesaved", 1)],
        "/timesaved1m": [("timesaved", 60)],
        "time saved: 1": [("timesaved", None)],
        "/projects4": [("projects", 4)],
        "ongoing projects 4": [("projects", 4)],
        "/projects : 5": [("projects", None)],
        "/publications: 500": [("publications", 500)],
        "publications are due": [("publications", None)],
        "/software 1.5": [("software", None)],
        "/datasets -3": [("datasets", -3)],
        "/openoutputs 2": [("outputs", 2)],
        **dict.fromkeys(["/Timesaved 2d", " /projects 5", "foo bar"], []),
    }
    assert extract_expected_commands(spark, expected, KPI_COMMANDS) == expected


def test_parses_kpi_commands_case_insensitively(spark):
    expected = {
        "/Timesaved 1h 3m 1s": [("timesaved", 3781)],
        "/tiMesaVEd: 1W  ": [("timesaved", 144_000)],
    }
    assert (
        extract_expected_commands(spark, expected, KPI_COMMANDS, ignore_case=True)
        == expected
    )


def test_parses_metadata_commands(spark):
    expected = {
        "/contacts a@example.org, b@example.org": [
            ("contact", "a@example.org"),
            ("contact", "b@example.org"),
        ],
        "/contact a@example.org,": [("contact", "a@example.org"), ("contact", "")],
        "/supervisor: s@example.org": [("supervisor", "s@example.org")],
        "/summary Fast, tidy": [("summary", "Fast, tidy")],
    }
    assert extract_expected_commands(spark, expected, METADATA_COMMANDS) == expected


def test_literal_tag_is_not_treated_as_regex(spark):
    expected = {"$(it's.) 7": [("odd", 7)], "$(it'sX) 7": []}
    assert (
        extract_expected_commands(spark, expected, [Command("odd", "int", "$(it's.)")])
        == expected
    )


def test_unknown_command_type_raises_on_construction():
    with pytest.raises(TypeError, match="float"):
        Command("cost", "float", "/cost")


@pytest.mark.parametrize(
    "text",
    [
        "it's",
        "back\\slash\\",
        "\\u0041 \\% \\n",
        "${env:HOME}",
        "a\n\0b",
        "🙂",
        "-- /*",
    ],
)
def test_sql_literal_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_flag_names_avoid_collisions():
    names = generate_flag_names(
        ["Remote", "remote", "REMOTE", "v2.0", "state", "", "Remote"],
        "label",
        ["State"],
    )
    assert list(names.values()) == [
        "remote",
        "label_remote",
        "label_remote_2",
        "v2_0",
        "label_state",
        "label_",
    ]
