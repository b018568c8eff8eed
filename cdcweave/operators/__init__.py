"""DataFrame -> DataFrame operators.

``shred`` turns landed pages into typed rows, ``staging`` routes, maps and
casts them per declared table, ``merge`` collapses, folds and replays
events, ``audit`` builds the exactly-once audit, ``progress`` computes
offsets, heads and pending ranges, ``reports`` holds the operational
analytics, and ``scan`` the two-level ordered scans that keep hot keys
from landing in one task. Some operators have a DuckDB statement beside
them (``*.sql``) that restates their result for tests.
"""
