"""Continuous versions of the access-log controls over a stream of log files."""
