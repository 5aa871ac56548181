"""Generate random input tables with far more data quality issues than real data.

All data is synthetic, including the accounts, webhook URLs, keys and deliberately
corrupted JSON.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import timedelta

from feedtide.feeds import ALL_FEEDS, INSTALL_PERIODS, ROW_TABLES, group_feeds_by_table
from tests.tables import START

REPOS = ["acme/tool", "acme/Tool", "acme/lib.js", "zoë/𝒳", "bob/a/b", "ann", "/x"]
OWNERS = ["acme", "zoë", "bob", "ann", ""]
FORMULAS = ["tool", "tool@3.11", "c++", "ann"]
LOGINS = [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "acme",
    "zoë",
    "",
    "a, b",
    'q"\\',
    "two\nlines",
    "%s",
    "￮",
    "𝒳",
]
LOGINS += [f"user{number}" for number in range(9)]
FILES = ["v1/a.zip", "v2/a.zip", "v1/b.zip?x=1", "v1/", "bare", "v1/é%20.tgz"]
MALFORMED_COUNTS = [
    None,
    "",
    "n/a",
    "1,204",
    "3.7",
    3.7,
    -2.5,
    4.0,
    "1_000",
    "\t5",
    True,
    [1],
    2**70,
]
RESOURCE_TYPES = [
    "resource_group",
    "storage_account",
    "log_analytics_workspace",
    "file_share",
    "container_instance",
    "container_registry",
    "dns_zone",
    "bastion",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for all input tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    generator.add_polls()
    generator.add_projects()
    generator.add_resources()
    for rows in generator.rows.values():
        generator.shuffle(rows)
    return generator.rows


class _MessyDataGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def mostly(self, default, *alternatives):
        return self.choice(alternatives or [None]) if self.chance(0.12) else default

    def add(self, table: str, row: dict) -> None:
        self.rows[table] += [row] * self.mostly(1, 2, 3)

    def text(self, value) -> str | None:
        """Serialize the value as JSON, occasionally corrupting the result."""
        serialized = json.dumps(
            value, ensure_ascii=self.chance(0.5), indent=self.mostly(None, 1)
        )
        truncated = serialized[: self.randrange(len(serialized))]
        return self.mostly(
            serialized,
            None,
            truncated,
            f" {serialized}\n",
            serialized + "]",
            serialized + " x",
            "{}",
            "[]",
            "7",
        )

    def count(self, value: int):
        return self.mostly(
            value, str(value), f" +{value} ", 0, self.choice(MALFORMED_COUNTS)
        )

    def account(self, login: str):
        user_id = self.mostly(LOGINS.index(login) // 2)
        return self.mostly(
            {"login": login, "id": user_id}, None, {}, {"login": None, "id": 1}, 5
        )

    def items(self, feed: str, scope: str, step: int) -> list:
        """Generate the items for one poll in the API response format."""
        if feed == "installs":
            periods = {
                period: {
                    f"{scope} --edge": 1,
                    scope: self.count(base_count + self.randint(-3, 3) + step),
                }
                for base_count, period in zip((10, 50, 200), INSTALL_PERIODS)
                if self.chance(0.97)
            }
            return [{"analytics": {"install": periods}}]
        if feed == "releases":
            return [
                self.release(release_id, step)
                for release_id in range(3)
                if self.chance(0.85)
            ]
        sample_rate = self.mostly(0.05 * step + 0.1, 0, 0.95)
        logins = [login for login in LOGINS if self.chance(sample_rate)]
        if feed == "forks":
            names = [*REPOS, "far/fork", "other/fork", None]
            return [
                {"id": 1, "full_name": self.choice(names), "owner": self.account(x)}
                for x in logins[:4]
            ]
        if feed == "issues":
            return [
                {
                    "id": self.mostly(LOGINS.index(login)),
                    "user": self.account(self.mostly(login, "bob")),
                }
                for login in logins
            ]
        return [self.account(login) for login in logins]

    def release(self, release_id: int, step: int) -> dict:
        assets = [
            {
                "browser_download_url": self.mostly(url),
                "download_count": self.count(
                    2**33 * (release_id == 2) + 2 * step + self.randint(0, 3)
                ),
            }
            for url in FILES[release_id::2]
        ]
        assets = [self.mostly(asset, None, 5, {}, [asset]) for asset in assets]
        tag_name = self.mostly(f"v{release_id}", None, "v9")
        return {"id": self.mostly(release_id), "tag_name": tag_name, "assets": assets}

    def add_polls(self) -> None:
        scopes = {"followers": OWNERS, "installs": FORMULAS, "comments": REPOS[:1]}
        series = [
            (feed, scope)
            for feed in (*ALL_FEEDS, "comments")
            for scope in scopes.get(feed, REPOS)
        ]
        for series_index, (feed, scope) in enumerate(series):
            run_id, num_steps = 1, self.mostly(12, 0, 1, 2)
            for step in range(num_steps):
                key = {
                    "poll_id": 100 * step + series_index - 150,
                    "feed": feed,
                    "scope": scope,
                }
                run_id = self.mostly(run_id, 1, 2, 3)
                polled_at = START + timedelta(
                    hours=24 * step + self.mostly(2.5, 0, 23, -30, 60)
                )
                landed_at = polled_at + timedelta(
                    hours=self.mostly(0, 6, 7, 24, 30, 72, -20)
                )
                timestamps = {"polled_at": polled_at, "landed_at": landed_at}
                if self.chance(0.93):
                    self.rows["polls"].append(
                        {**key, **timestamps, "run_id": run_id, "ok": self.chance(0.8)}
                    )
                self.add_stored(key, feed, self.items(feed, scope, step))
                if self.chance(0.1):
                    other_feed = self.choice(ALL_FEEDS)
                    unmatched_key = self.choice(
                        [{**key, "scope": "gone/away"}, {**key, "feed": "mislabelled"}]
                    )
                    if "installs" not in (feed, other_feed) and group_feeds_by_table(
                        [feed]
                    ) != group_feeds_by_table([other_feed]):
                        self.add_stored(
                            self.choice([key, unmatched_key]),
                            other_feed,
                            self.items(other_feed, scope, step),
                        )
            for step in self.sample(range(num_steps - 2, num_steps + 4), 3):
                key = {
                    "poll_id": 100 * step + series_index - 150,
                    "feed": feed,
                    "scope": scope,
                }
                self.add_pages(key, self.items(feed, scope, max(step, 0)))

    def add_stored(self, key: dict, feed: str, items: list) -> None:
        table = next(
            (name for name, feeds in ROW_TABLES.items() if feed in feeds), "login_rows"
        )
        for item in items:
            item = item if isinstance(item, dict) else {}
            nested_json = self.text(
                item.get(
                    "owner", item.get("user", item.get("assets", item.get("analytics")))
                )
            )
            row = {
                **dict.fromkeys(
                    ["user_id", "fork_id", "issue_id", "release_id"], item.get("id")
                ),
                **dict.fromkeys(
                    ["owner_json", "user_json", "assets_json", "analytics_json"],
                    nested_json,
                ),
                "created_at": self.mostly(
                    START + timedelta(hours=self.randint(-50, 300))
                ),
            }
            self.add(table, {**item, **row, **key})

    def add_pages(self, key: dict, items: list) -> None:
        page_count = self.choice([1, 1, 2, 3])
        polled_at = START + timedelta(days=14)
        for page in range(self.mostly(1, 0, 1, 2), page_count + 1):
            body = (
                items[0]
                if key["feed"] == "installs"
                else items[page % page_count :: page_count]
            )
            for delay_hours in self.sample(range(48), self.choice([1, 1, 2])):
                page_row = {
                    "page": page,
                    "page_count": self.mostly(
                        page_count, page_count, page_count + 1, 0
                    ),
                    "http_status": self.mostly(200, 200, 500, None),
                    "polled_at": polled_at,
                    "landed_at": polled_at + timedelta(hours=delay_hours),
                    "body": self.text(body),
                }
                self.add("raw_pages", {**key, **page_row})

    def add_projects(self) -> None:
        for project_id, scope in enumerate([*REPOS, "never/polled"] * 4):
            owner, _, repo = scope.partition("/")
            project = {
                "project_id": project_id,
                "owner": self.mostly(owner, None, ""),
                "repo": self.mostly(repo),
                "formula_name": self.choice([*FORMULAS, None, ""]),
                "sleep_interval": self.mostly(
                    self.choice(["86400", " +3600 ", "0", str(2**63 - 1)]),
                    "-5",
                    "5s",
                    "1.0",
                    "5\n",
                    None,
                ),
                "log_level": self.mostly(
                    self.choice(["INFO", "warn", None]), "INFO ", "", "loud"
                ),
                "subscription_id": self.mostly("sub0", None, "", "sub1"),
                "stack_prefix": self.mostly(self.choice(["a-b", "ab", "%s"]), None, ""),
                "new_envs": self.mostly(
                    self.choices(["dev", "Dev", "prd", "", None], k=self.randint(0, 3))
                ),
            }
            self.rows["projects"].append(project)
        urls = [
            "https://hooks.test/1",
            "https://hooks.test/2",
            "https://gone.test/",
            "x",
            " ",
            "",
            None,
        ]
        for _ in range(50):
            scope = self.choice(REPOS + OWNERS + FORMULAS)
            channel = self.mostly(self.choice(["slack", "discord"]), "Slack", "email")
            self.add(
                "routes", {"scope": scope, "channel": channel, "url": self.choice(urls)}
            )

    def add_resources(self) -> None:
        groups = [
            f"{prefix}-rg-{env}"
            for prefix in ("a-b", "ab")
            for env in ("dev", "prd", "qa")
        ]
        for subscription_id, group in [
            (sub, group) for sub in ("sub0", "sub1") for group in groups
        ]:
            for resource_type in RESOURCE_TYPES:
                names = (
                    [group]
                    if resource_type == "resource_group"
                    else ["abdev", "filesharedev"]
                )
                for name in names:
                    identity = {
                        "resource_type": resource_type,
                        "subscription_id": subscription_id,
                        "resource_group": group,
                        "parent": (
                            "abdev"
                            if resource_type == "file_share"
                            else self.mostly("", "p")
                        ),
                        "name": name,
                    }
                    self.add_resource(identity)

    def add_resource(self, identity: dict) -> None:
        if self.chance(0.75):
            placeholders = self.sample(
                ["workspace_id", "workspace_key", "storage_key", "other"], 2
            )
            template = self.mostly(
                json.dumps(["{{" + name + "}}" for name in placeholders * 2])
            )
            self.add(
                "desired_resources",
                {**identity, **self.attributes(), "properties": template},
            )
        for _ in range(self.choice([0, 1, 1, 2, 3])):
            endpoint = self.mostly(
                f"https://{identity['name']}.blob.test//", identity["name"], None
            )
            file_share = {
                "shareName": self.mostly("filesharedev"),
                "storageAccountName": self.mostly("abdev", ""),
            }
            properties = {
                "provisioningState": self.mostly("Succeeded", "succeeded", None),
                "primaryEndpoints": {"blob": endpoint},
                "customerId": self.mostly("ws1", "{{storage_key}}", None),
                "accessTier": self.mostly("TransactionOptimized", "Hot"),
                "shareQuota": self.count(5120),
                "adminUserEnabled": self.mostly(True, "true", False, "yes", 1),
                "diagnostics": {
                    "logAnalytics": {"workspaceId": self.mostly("ws1", "ws2", None)}
                },
                "volumes": self.mostly(
                    [{"file": file_share}], [], [{}, {"file": file_share}]
                ),
            }
            is_storage = identity["resource_type"] == "storage_account"
            listing = {
                "name": None if is_storage else self.mostly(identity["name"]),
                "properties": self.text(properties),
                "listed_at": START + timedelta(hours=self.randint(0, 3)),
            }
            self.add("observed_resources", {**identity, **self.attributes(), **listing})
        for _ in range(self.choice([0, 1, 2])):
            access_key = self.mostly(f"made-up-$1-{self.randint(1, 3)}")
            keys_json = self.text(
                [
                    {"keyName": "key2", "value": access_key},
                    {"keyName": "key1", "value": "second"},
                ]
            )
            self.add(
                "resource_keys",
                {**identity, "keys_json": keys_json, "primary_shared_key": access_key},
            )

    def attributes(self) -> dict:
        sku = {
            "name": self.choice(["Standard", "Standard_LRS"]),
            "tier": self.mostly("Standard", "Basic"),
        }
        return {
            "location": self.mostly("eastus", "EastUS", None),
            "kind": self.mostly("StorageV2", "Storage", None),
            "sku": self.text(sku),
        }
