"""Stream data into tables with exactly-once writes and late-row counts."""
