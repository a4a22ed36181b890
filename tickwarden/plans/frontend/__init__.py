"""Frontend clickstream analytics."""
