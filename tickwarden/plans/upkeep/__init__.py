"""Topic and table maintenance: health monitoring, replay, retention and export."""
