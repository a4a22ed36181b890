"""Data sources: the declared feeds, read from files or Kafka topics."""
