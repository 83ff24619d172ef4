"""Tracker lookup and filtering."""

import re

from pyspark.sql import DataFrame, Row

from effortbook.functions.sql import literal
from effortbook.workspace import make_unique_checkpoint_path

# Above this limit, matching paths are written to a directory referenced in the error message.
_PATHS_IN_MESSAGE = 10_000


class TrackerLookupError(LookupError):
    """Raised when a search string matches no tracker or more than one."""


def find_tracker(trackers: DataFrame, search: str) -> Row:
    """Return the `project_id` and `path_with_namespace` of the tracker whose name or path contains `search`.

    Matching is case-insensitive. Raises `TrackerLookupError` unless exactly one tracker matches.
    If the search is ambiguous, the error reports all matching paths.
    """
    pattern = literal(f"(?iu){re.escape(search)}")
    matched_df = trackers.where(
        f"name RLIKE {pattern} OR path_with_namespace RLIKE {pattern}"
    )
    matched_df = matched_df.select("project_id", "path_with_namespace").orderBy(
        "path_with_namespace"
    )
    matched_rows = matched_df.take(_PATHS_IN_MESSAGE + 1)
    if not matched_rows:
        raise TrackerLookupError(f"No tracker has {search!r} in its name or path.")
    if len(matched_rows) > _PATHS_IN_MESSAGE:
        output_dir = make_unique_checkpoint_path(trackers.sparkSession)
        matched_df.select("path_with_namespace").write.text(output_dir)
        raise TrackerLookupError(
            f"{search!r} is ambiguous. It matches {matched_df.count()} trackers, listed in {output_dir}"
        )
    if len(matched_rows) > 1:
        paths = "".join(f"\n  {row.path_with_namespace}" for row in matched_rows)
        raise TrackerLookupError(
            f"{search!r} is ambiguous. It matches {len(matched_rows)} trackers:{paths}"
        )
    return matched_rows[0]


def filter_by_tracker(rows: DataFrame, project_id: int) -> DataFrame:
    """Filter rows to one tracker. Predicate pushdown lets the scan skip files and row groups."""
    return rows.where(f"project_id = {literal(project_id)}")
