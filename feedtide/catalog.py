"""Registry of jobs by name. Each job takes a SparkSession and the input table directory."""

from feedtide.models import anomalies, departures, downloads, installs, recommendations
from feedtide.plans.alerting import backfill, monitors, notifications, repair
from feedtide.plans.audience import networks, overlap, summaries
from feedtide.plans.changes import counters, members
from feedtide.plans.ingestion import pages, retention, snapshots
from feedtide.plans.inventory import (
    audits,
    changes,
    coverage,
    exports,
    provision,
    requests,
)
from feedtide.plans.reports import activity, collectors, stars
from feedtide.streaming import drift, failures, live
from feedtide.streaming import monitors as live_monitors
from feedtide.streaming import pages as live_pages

_JOBS = (
    monitors.stargazer_alerts,
    monitors.watcher_alerts,
    monitors.fork_alerts,
    monitors.issue_alerts,
    monitors.follower_alerts,
    monitors.release_alerts,
    monitors.install_alerts,
    monitors.all_alerts,
    monitors.baseline_report,
    monitors.watch_list_load,
    monitors.monitor_watch_list,
    monitors.capped_digests,
    notifications.route_alerts,
    notifications.deliver_alerts,
    notifications.delivery_retries,
    notifications.alert_log,
    backfill.late_poll_backfill,
    repair.truncated_poll_repair,
    pages.ingest_raw_pages,
    pages.scan_member_pages,
    pages.scan_release_pages,
    pages.scan_formula_pages,
    pages.scan_stargazers,
    pages.scan_watchers,
    pages.scan_followers,
    pages.scan_forks,
    pages.scan_issues,
    pages.scan_releases,
    pages.scan_formula,
    pages.malformed_readings,
    retention.history_expiry,
    snapshots.snapshot_create,
    snapshots.snapshot_refresh,
    snapshots.counter_snapshot_refresh,
    snapshots.landed_counters,
    snapshots.snapshot_read,
    snapshots.monitor_cycle,
    members.snapshot_members,
    members.new_members,
    members.new_logins,
    members.new_fork_owners,
    members.new_issues,
    members.new_member_digest,
    members.departed_members,
    members.member_totals,
    members.member_churn,
    members.member_intervals,
    members.new_login_causes,
    counters.release_assets,
    counters.asset_totals,
    counters.asset_deltas,
    counters.net_download_gate,
    counters.ungated_growth,
    counters.install_readings,
    counters.install_deltas,
    counters.unreported_downloads,
    counters.lenient_int,
    counters.release_adoption,
    collectors.watched_polls,
    collectors.poll_pairs,
    collectors.poll_health,
    collectors.stale_feeds,
    collectors.missed_by_restart,
    activity.project_scoreboard,
    activity.daily_member_totals,
    activity.owner_rollup,
    activity.approx_growth_quantiles,
    activity.issue_turnaround,
    stars.trending_repos,
    stars.star_bursts,
    stars.star_retention,
    stars.engagement_funnel,
    stars.follower_star_overlap,
    requests.resource_names,
    requests.desired_inventory_upsert,
    audits.scan_resources,
    audits.resource_exists,
    audits.resource_conforms,
    audits.resource_drift_details,
    audits.stack_test,
    audits.container_wiring_audit,
    exports.workspace_exports,
    exports.storage_key_exports,
    changes.changes_create,
    changes.changes_upsert,
    changes.changes_delete,
    changes.stack_build,
    provision.stack_provision,
    coverage.collector_coverage,
    overlap.shared_audience,
    overlap.audience_clusters,
    overlap.approx_similar_repos,
    networks.follower_influence,
    networks.fork_lineage,
    networks.star_ring_core,
    summaries.approx_audience_reach,
    summaries.approx_new_members,
    live.live_monitor,
    live_monitors.stream_alerts,
    live_monitors.stream_new_members,
    live_monitors.stream_counter_growth,
    live_monitors.stream_restart,
    live_monitors.stream_rebaseline,
    live_monitors.stream_bootstrap,
    live_pages.stream_page_assembly,
    failures.stream_poll_failures,
    drift.stream_resource_drift,
    departures.unstar_risk,
    downloads.download_forecast,
    recommendations.repo_recommendations,
    anomalies.activity_anomaly_scores,
    installs.daily_install_estimate,
)

JOBS = {job.__name__: job for job in _JOBS}
