"""Typed scans of the stored tables and the file stores jobs write."""
