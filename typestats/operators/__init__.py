"""Table operators: merge, rankings, summaries, reports, encodings and profiles."""
