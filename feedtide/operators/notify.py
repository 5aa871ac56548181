"""Build chat payloads and log lines from alerts. Webhook URLs are secrets and appear in neither."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.messages import discord_payload, slack_payload
from feedtide.functions.text import single_line
from feedtide.operators.skew import skew_join

PAYLOAD_BUILDERS = {"slack": slack_payload, "discord": discord_payload}
LOG_LEVEL = "INFO"

_ALERT_COLUMNS = ["feed", "scope", "poll_id", "subject", "alert_id"]


def live_routes(routes: DataFrame) -> DataFrame:
    """Return routes with a supported channel and a URL. A null or empty URL disables the route."""
    return routes.filter(
        F.col("channel").isin(*PAYLOAD_BUILDERS) & (F.col("url") != "")
    )


def build_outbox(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Build one ``payload`` per alert for each active ``channel`` in its scope."""
    channels = live_routes(routes).select("scope", "channel").distinct()
    payloads = [
        F.when(F.col("channel") == channel, build_payload(F.col("message")))
        for channel, build_payload in PAYLOAD_BUILDERS.items()
    ]
    routed = alerts.join(channels, "scope")
    return routed.select(
        *_ALERT_COLUMNS, "channel", F.coalesce(*payloads).alias("payload")
    )


def with_channel_count(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the number of ``channels`` each alert is routed to."""
    routes_by_scope = live_routes(routes).groupBy("scope")
    counts = routes_by_scope.agg(F.size(F.collect_set("channel")).alias("channels"))
    return skew_join(alerts, counts, ["scope"], "left").withColumn(
        "channels", F.zeroifnull("channels")
    )


def build_log(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Build one log ``line`` per alert, including alerts with no active route."""
    return with_channel_count(alerts, routes).select(
        *_ALERT_COLUMNS,
        F.col("polled_at").alias("logged_at"),
        F.lit(LOG_LEVEL).alias("level"),
        single_line("message").alias("line"),
        "channels",
    )
