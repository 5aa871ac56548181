"""The seven activity feeds and their key columns.

A *scope* is the entity a feed is polled for: ``owner/repo``, an owner or a formula name. A *series* is
one feed for one scope, a *poll* is one attempt to fetch a series in full, and the rows of a
successful poll are its *snapshot*. A *pair* is a poll and the earlier poll it is compared with.
"""

from __future__ import annotations

from collections.abc import Sequence

STARGAZERS = "stargazers"
WATCHERS = "watchers"
FORKS = "forks"
ISSUES = "issues"
FOLLOWERS = "followers"
RELEASES = "releases"
INSTALLS = "installs"

LOGIN_FEEDS = (STARGAZERS, WATCHERS, FOLLOWERS)
MEMBER_FEEDS = (*LOGIN_FEEDS, FORKS, ISSUES)
COUNTER_FEEDS = (RELEASES, INSTALLS)
ALL_FEEDS = (*MEMBER_FEEDS, *COUNTER_FEEDS)

# Maps each row table to the feeds it stores.
ROW_TABLES = {
    "login_rows": LOGIN_FEEDS,
    "fork_rows": (FORKS,),
    "issue_rows": (ISSUES,),
    "release_rows": (RELEASES,),
    "formula_rows": (INSTALLS,),
}

# Rolling windows for install counts.
INSTALL_PERIODS = ("30d", "90d", "365d")

# Join and grouping keys. The most selective column comes first to speed up Spark's sorts.
SERIES_KEYS = ["scope", "feed"]
POLL_KEYS = ["poll_id", *SERIES_KEYS]
PAIR_KEYS = [*POLL_KEYS, "prev_poll_id"]
ALERT_KEYS = [*POLL_KEYS, "subject"]


def group_feeds_by_table(feeds: Sequence[str]) -> dict[str, list[str]]:
    """Group ``feeds`` by the row table that stores them."""
    feeds_by_table = {
        table: [f for f in stored_feeds if f in feeds]
        for table, stored_feeds in ROW_TABLES.items()
    }
    return {
        table: table_feeds
        for table, table_feeds in feeds_by_table.items()
        if table_feeds
    }
