"""Commands: lines such as `/timesaved 2w` with which staff record facts in free text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from effortbook.functions.durations import typed_seconds
from effortbook.functions.sql import literal
from effortbook.functions.text import ascii_lower, parse_integer, strip
from effortbook.schemas import KPIS, LEDGER, PROJECTS, SNAPSHOT

NUMBER_PARSERS = {"time": typed_seconds, "int": parse_integer}
TEXT_TYPES = ("str", "list")


@dataclass(frozen=True)
class Command:
    """A command definition: a line starting with `tag` provides a value for `name`.

    `tag` is a literal string or a compiled pattern, whose source Spark evaluates as a Java regex.
    One optional `:` after the tag is ignored. `type` is `time` (a work duration, parsed to seconds),
    `int`, `str` or `list` (comma-separated text).
    """

    name: str
    type: str
    tag: str | re.Pattern

    def __post_init__(self) -> None:
        valid_types = (*NUMBER_PARSERS, *TEXT_TYPES)
        if self.type not in valid_types:
            raise TypeError(
                f"Command {self.name!r} has type {self.type!r}; use one of {', '.join(valid_types)}."
            )

    @property
    def pattern(self) -> str:
        """The tag as a non-capturing regex group."""
        if isinstance(self.tag, str):
            return f"(?:{re.escape(self.tag)})"
        return f"(?{'i' if self.tag.flags & re.IGNORECASE else ''}:{self.tag.pattern})"


# The six key performance indicators (KPIs) and the tags used to report them.
KPI_COMMANDS = (
    Command("timesaved", "time", "/timesaved"),
    Command("timesaved", "time", "time saved"),
    Command("projects", "int", "/projects"),
    Command("projects", "int", "ongoing projects"),
    Command("publications", "int", "/publications"),
    Command("publications", "int", "publications"),
    Command("software", "int", "/software"),
    Command("datasets", "int", "/datasets"),
    Command("outputs", "int", "/outputs"),
    Command("outputs", "int", "open outputs"),
    Command("outputs", "int", "/openoutputs"),
)

# Commands that record project and customer metadata.
METADATA_COMMANDS = (
    Command("contact", "list", re.compile("/contacts?")),
    Command("supervisor", "list", re.compile("/supervisors?")),
    Command("summary", "str", "/summary"),
)

BUILT_IN_COMMANDS = KPI_COMMANDS + METADATA_COMMANDS
KPI_NAMES = list(dict.fromkeys(command.name for command in KPI_COMMANDS))
METADATA_NAMES = [command.name for command in METADATA_COMMANDS]

# Column names used by the output schemas and the intermediate notes DataFrames.
_RESERVED_NAMES = {
    *LEDGER.names,
    *PROJECTS.names,
    *SNAPSHOT.names,
    "created_at",
    "spent_on",
    "spent_at",
    "last_reset",
}


@dataclass(frozen=True)
class Kpis:
    """KPI configuration: the commands to parse (one output column per name) and tag and unit case sensitivity."""

    commands: Sequence[Command] = KPI_COMMANDS
    ignore_case: bool = False

    def __post_init__(self) -> None:
        for command in self.commands:
            if (
                command.type not in NUMBER_PARSERS
                or command.type != self.named(command.name)[0].type
            ):
                raise TypeError(
                    f"The KPI {command.name!r} must have one type, time or int."
                )
            if not re.fullmatch(
                "[a-z][a-z0-9_]*", command.name
            ) or command.name in _RESERVED_NAMES - set(KPIS.names):
                raise ValueError(
                    f"{command.name!r} cannot name a KPI: use a lower-case word that is no other column."
                )

    @classmethod
    def with_own(cls, commands: Sequence[Command], ignore_case: bool = False) -> "Kpis":
        """Create a configuration with the built-in KPIs followed by a team's custom KPIs."""
        return cls((*KPI_COMMANDS, *commands), ignore_case)

    @property
    def names(self) -> list[str]:
        """The distinct KPI names, in definition order."""
        return list(dict.fromkeys(command.name for command in self.commands))

    def named(self, name: str) -> list[Command]:
        """Return the commands that report the KPI `name`."""
        return [command for command in self.commands if command.name == name]


STANDARD_KPIS = Kpis()


def get_commands_by_name(*names: str) -> list[Command]:
    """Return the built-in commands whose name is in `names`."""
    return [command for command in BUILT_IN_COMMANDS if command.name in names]


def _build_tag_pattern(commands: Sequence[Command], ignore_case: bool = False) -> str:
    return f"(?{'i' if ignore_case else ''}:{'|'.join(command.pattern for command in commands)})"


def starts_with_tag(line: str, command: Command, ignore_case: bool = False) -> str:
    """Check whether `line` starts with the command's tag."""
    if isinstance(command.tag, str) and not ignore_case:
        return f"startswith({line}, {literal(command.tag)})"
    return f"({line} RLIKE {literal('^' + _build_tag_pattern([command], ignore_case))})"


def extract_argument(line: str, command: Command, ignore_case: bool = False) -> str:
    """Extract the text after the tag and its optional colon, or null if `line` does not start with the tag."""
    tag = f"regexp_extract({line}, {literal('^' + _build_tag_pattern([command], ignore_case) + ':?')}, 0)"
    return f"IF({starts_with_tag(line, command, ignore_case)}, substring({line}, length({tag}) + 1), NULL)"


def has_command(
    text: str, commands: Sequence[Command], ignore_case: bool = False
) -> str:
    """Check whether any line of `text` starts with the tag of one of `commands`."""
    return f"({text} RLIKE {literal('(?dm)^' + _build_tag_pattern(commands, ignore_case))})"


def extract_kpi_values(text: str, name: str, kpis: Kpis = STANDARD_KPIS) -> str:
    """Extract one value per line of `text` that reports the KPI `name`, in order. Invalid values become null."""
    commands = kpis.named(name)
    line_pattern = literal(
        "(?dm)^" + _build_tag_pattern(commands, kpis.ignore_case) + ":?(.*)"
    )
    group_index = 1 + sum(
        command.tag.groups
        for command in commands
        if isinstance(command.tag, re.Pattern)
    )
    value = strip(ascii_lower("written") if kpis.ignore_case else "written")
    stripped_values = f"transform(regexp_extract_all({text}, {line_pattern}, {group_index}), written -> {value})"
    return f"transform({stripped_values}, written -> {NUMBER_PARSERS[commands[0].type]('written')})"
