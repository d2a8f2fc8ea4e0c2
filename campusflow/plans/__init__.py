"""Queries: each reads the stored tables under a root folder, runs the
operators and performs the writes its job calls for.

Every query takes ``(spark, root)`` plus keyword parameters with defaults.
"""
