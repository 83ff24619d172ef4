"""Structured Streaming jobs that incrementally update stored results as notes and change events arrive.

A reset, an edit or a backdated entry can change results of any age, so no job uses a watermark and
late data is never dropped. History that a job may need to retract is stored in tables rather than in
per-issue state, so that a hot issue is never held by a single task.
"""
