"""Client names, the container allowlist and the access audit.

The service names a client by its container header, falling back to the
caller's address (``localhost`` for loopback, else a reverse lookup).  Access
is granted when that name is on the allowlist of the environment; health and
metrics paths are exempt.  Here the same decisions are replayed over the
request log as an audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXEMPT_PATHS = ["/v1/healthz", "/v1/readyz", "/metrics", "/v1/metrics"]
LOOPBACK = ["127.0.0.1", "::1", "localhost"]

AUTHORIZED_PREFIX = "Authorized request from container: "
UNAUTHORIZED_PREFIX = "Unauthorized access attempt from container: "


def allowlist_names(setting: F.Column) -> F.Column:
    """Distinct non-blank names of a comma-separated setting, trimmed of spaces and tabs."""
    pieces = F.transform(F.split(setting, ","), lambda x: F.regexp_replace(x, r"^[ \t]+|[ \t]+$", ""))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def parse_allowlist(allowlist: DataFrame) -> DataFrame:
    return allowlist.select(
        "environment", "updated_at", F.explode(allowlist_names(F.col("container_whitelist"))).alias("name")
    )


def client_name(log: DataFrame, hosts: DataFrame) -> DataFrame:
    """``client_name`` of every request log row.

    The hosts table stands in for reverse DNS; it is joined on the address,
    and Spark broadcasts it only when its measured size is under the
    broadcast threshold.
    """
    h = hosts.select(F.col("ip").alias("_ip"), F.col("hostname").alias("_hostname"))
    j = log.join(h, log["client_host"] == h["_ip"], "left")
    name = (
        F.when(F.col("client").isNotNull() & (F.col("client") != ""), F.col("client"))
        .when(F.col("client_host").isNull(), F.lit(None).cast("string"))
        .when(F.col("client_host").isin(LOOPBACK), F.lit("localhost"))
        .when(F.col("_hostname").isNotNull(), F.col("_hostname"))
        .otherwise(F.col("client_host"))
    )
    return j.withColumn("client_name", name).drop("_ip", "_hostname")


def latest_setting(allowlist: DataFrame, environment: str = "prod") -> tuple[list[str], bool]:
    """Names and the security switch of the newest setting of one environment.

    The allowlist is a handful of configuration rows; only the newest row of
    one environment is fetched, never the data it is applied to.
    """
    row = (
        allowlist.where(F.col("environment") == environment)
        .orderBy(F.col("updated_at").desc())
        .select(F.coalesce(allowlist_names(F.col("container_whitelist")), F.array().cast("array<string>")).alias("names"), "security_enabled")
        .first()
    )
    if row is None:
        return [], True
    return list(row["names"]), bool(row["security_enabled"])


def access_outcome(names: list[str], enabled: bool) -> F.Column:
    """Whether a request with ``route`` and ``client_name`` is exempt, authorized or unauthorized."""
    return (
        F.when(F.lit(not enabled) | F.col("route").isin(EXEMPT_PATHS), F.lit("exempt"))
        .when(F.col("client_name").isin(names) if names else F.lit(False), F.lit("authorized"))
        .otherwise(F.lit("unauthorized"))
    )


def audit_access(named_log: DataFrame, names: list[str], enabled: bool) -> DataFrame:
    shown = F.when((F.col("outcome") == "unauthorized") & F.col("client_name").isNull(), F.lit("unknown")).otherwise(F.col("client_name"))
    audited = named_log.withColumn("outcome", access_outcome(names, enabled))
    return audited.select("container", "request_id", "ts", shown.alias("client_name"), "outcome")


def security_counts(audit: DataFrame) -> DataFrame:
    rows = audit.where(F.col("outcome").isin("authorized", "unauthorized"))
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour"), F.col("outcome").alias("event"), "client_name").agg(
        F.count(F.lit(1)).alias("n")
    )


def security_counts_from_messages(parsed: DataFrame) -> DataFrame:
    """Access events read back from the service's own messages, which name the client only in text."""
    msg = F.col("message")
    event = F.when(msg.startswith(AUTHORIZED_PREFIX), F.lit("authorized")).when(msg.startswith(UNAUTHORIZED_PREFIX), F.lit("unauthorized"))
    after_auth = F.substring(msg, len(AUTHORIZED_PREFIX) + 1, 1 << 30)
    after_unauth = F.substring(msg, len(UNAUTHORIZED_PREFIX) + 1, 1 << 30)
    unauth_client = F.when(F.locate(" (IP:", after_unauth) > 0, F.substring_index(after_unauth, " (IP:", 1)).otherwise(after_unauth)
    client = F.when(F.col("event") == "authorized", after_auth).otherwise(unauth_client)
    rows = parsed.where(F.col("parsed")).withColumn("event", event).where(F.col("event").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "log_ts").alias("hour"), "event", client.alias("client")).agg(F.count(F.lit(1)).alias("n"))
