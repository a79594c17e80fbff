"""typestats: Spark-native analytics for keyed, timestamped result logs.

A result log is a history of finished typing tests, one row per test id, with a
speed metric (``wpm``), a restart counter and an epoch-millisecond timestamp.
The package merges overlapping export files into a deduplicated archive,
reports recent-window summaries and leaderboards per user, and re-encodes,
compacts and profiles the tables.  Every job is a DataFrame plan.
"""

__version__ = "0.1.0"
