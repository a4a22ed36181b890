"""Output sinks: partitioned tables and outbox directories."""
