"""Parsing of dimensions encoded in issue labels as `Scope::value` or `Key:value`."""

from effortbook.functions.sql import literal

# Maps each label kind to its prefix and the separator before its value.
LABEL_KINDS = {
    "unit": ("Unit", "::"),
    "size": ("Size", "::"),
    "funding": ("Funding", "::"),
    "status": ("Status", "::"),
    "task": ("Task", ":"),
    "imp": ("Imp", ":"),
}

# Fallback kind for all other labels, which use the full label as their value.
DEFAULT_LABEL_KIND = "other"


def _extract_value(label: str, kind: str) -> str:
    return f"substring({label}, {len(''.join(LABEL_KINDS[kind])) + 1})"


def _is_kind(label: str, kind: str) -> str:
    prefix, separator = LABEL_KINDS[kind]
    return f"(startswith({label}, '{prefix}{separator}') AND NOT contains({_extract_value(label, kind)}, '{separator}'))"


def label_kind(label: str) -> str:
    """Return the kind of `label`, falling back to `DEFAULT_LABEL_KIND`."""
    cases = " ".join(
        f"WHEN {_is_kind(label, kind)} THEN '{kind}'" for kind in LABEL_KINDS
    )
    return f"CASE {cases} ELSE '{DEFAULT_LABEL_KIND}' END"


def label_value(label: str, kind_expr: str) -> str:
    """Extract the value of `label`, given a SQL expression for its kind."""
    cases = " ".join(
        f"WHEN '{kind}' THEN {_extract_value(label, kind)}" for kind in LABEL_KINDS
    )
    return f"CASE {kind_expr} {cases} ELSE {label} END"


def is_malformed(label: str) -> str:
    """Check whether `label` splits into more than two parts (a key and a value)."""
    return f"size(IF(contains({label}, '::'), split({label}, '::'), split({label}, ':'))) > 2"


def label_values(labels: str, kind: str) -> str:
    """Extract the values of `kind` from a label array, preserving order and duplicates. Never returns null."""
    coalesced = f"coalesce({labels}, array())"
    if kind == DEFAULT_LABEL_KIND:
        return f"filter({coalesced}, label -> NOT ({' OR '.join(_is_kind('label', known) for known in LABEL_KINDS)}))"
    return f"transform(filter({coalesced}, label -> {_is_kind('label', kind)}), label -> {_extract_value('label', kind)})"


def has_any_label(labels: str, target_labels: tuple[str, ...]) -> str:
    """Check whether a label array contains any of `target_labels`. Never returns null."""
    return f"coalesce(arrays_overlap({labels}, array({', '.join(map(literal, target_labels))})), false)"
