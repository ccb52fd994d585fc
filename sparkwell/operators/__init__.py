"""DataFrame-to-DataFrame operators: record handling, summaries, latest-row
reduction and one-pass sketches."""
