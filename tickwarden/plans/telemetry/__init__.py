"""Logs, traces and metrics of the systems that run the venue."""
