"""Access-log queries: address validity, rate limit, lockout, user resolution and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.functions.formats import IPV4_PATTERN, IPV6_PATTERN
from campusflow.operators import access as A
from campusflow.sources.tables import Tables


def ip_validity(spark: SparkSession, root: str) -> DataFrame:
    return A.ip_validity(Tables(spark, root).access_log)


def rate_limit(spark: SparkSession, root: str, limit: int = 100,
               window_seconds: int = 60) -> DataFrame:
    return A.rate_limit(Tables(spark, root).access_log, limit, window_seconds)


def login_lockout(spark: SparkSession, root: str, max_attempts: int = 3,
                  ttl_seconds: int | None = 1800) -> DataFrame:
    return A.login_lockout(Tables(spark, root).access_log, max_attempts, ttl_seconds)


def security_audit_trail_batch(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root).access_log
    return A.security_audit(A.login_lockout(log), A.rate_limit(log))


IP_VALIDITY_SQL = f"""
SELECT ip,
       coalesce(regexp_matches(ip, '{IPV4_PATTERN}') OR regexp_matches(ip, '{IPV6_PATTERN}'), false)
         AS valid,
       CASE WHEN regexp_matches(ip, '{IPV4_PATTERN}') THEN 4
            WHEN regexp_matches(ip, '{IPV6_PATTERN}') THEN 6 END::INTEGER AS version,
       count(*)::BIGINT AS count
FROM access_log GROUP BY ip
"""
