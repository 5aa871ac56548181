"""Alert message formatting and chat webhook payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtide.feeds import (
    FOLLOWERS,
    FORKS,
    INSTALLS,
    ISSUES,
    RELEASES,
    STARGAZERS,
    WATCHERS,
)

# Alert template per feed. Arguments: 1 count, 2 plural suffix, 3 scope or file, 4 names, 5 total.
MESSAGE_FORMATS = {
    STARGAZERS: "⭐ %1$d new repo stargazer%2$s for %3$s (%4$s)\ntotal stargazers : %5$d",
    WATCHERS: "👀 %1$d new repo watcher%2$s for %3$s (%4$s)\ntotal repo watchers : %5$d",
    FORKS: "🍴 %1$d new repo fork%2$s for %3$s (%4$s)\ntotal repo forks : %5$d",
    ISSUES: "📊 %1$d new repo issue%2$s for %3$s (raised by %4$s)\ntotal repo issues : %5$d",
    FOLLOWERS: "🙋 %1$d new org follower%2$s for %3$s (%4$s)\ntotal org followers : %5$d",
    RELEASES: "📦 %1$d new GitHub release download%2$s for %3$s",
    INSTALLS: "🍺 %1$d new homebrew download%2$s for %3$s",
}
NAME_SEPARATOR = ", "

# Sender name and icon shown on Slack messages.
SLACK_USERNAME = "slackbot"
SLACK_ICON = ":chart_with_upwards_trend:"


def plural_suffix(count: Column) -> Column:
    """Return an empty string if ``count`` is 1, otherwise ``s``."""
    return F.when(count == 1, "").otherwise("s")


def format_truncated_names(names: Column, omitted_count: Column) -> Column:
    """Append "and N more" to a non-empty list of names if any were omitted."""
    is_truncated = (names != "") & (omitted_count > 0)
    return F.when(
        is_truncated, F.format_string("%s and %d more", names, omitted_count)
    ).otherwise(names)


def format_alert_message(
    feed: Column, count: Column, subject: Column, names: Column, total: Column
) -> Column:
    """Format the chat message for an alert. Counter feeds ignore ``names`` and ``total``."""
    formats = F.map_from_arrays(
        F.lit(list(MESSAGE_FORMATS)), F.lit(list(MESSAGE_FORMATS.values()))
    )
    return F.printf(formats[feed], count, plural_suffix(count), subject, names, total)


def stable_id(*columns: str) -> Column:
    """Return a deterministic SHA-256 hash of the column values."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def slack_payload(message: Column, icon: str = SLACK_ICON) -> Column:
    """Build the JSON payload for a Slack webhook."""
    return F.to_json(
        F.struct(
            message.alias("text"),
            F.lit(SLACK_USERNAME).alias("username"),
            F.lit(icon).alias("icon_emoji"),
            F.lit(True).alias("mrkdwn"),
        )
    )


def discord_payload(message: Column) -> Column:
    """Build the JSON payload for a Discord webhook."""
    return F.to_json(F.struct(message.alias("content")))
