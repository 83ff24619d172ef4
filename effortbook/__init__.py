"""Effort and impact accounting for teams that manage their projects in issue trackers."""

__version__ = "0.1.0"
