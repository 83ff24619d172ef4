"""Readers and writers for input tables, JSON exports, CSV ledgers, snapshots and incrementally updated tables."""
