"""Anomaly scores for each poll's activity, relative to its project's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import FOLLOWERS, INSTALLS, PAIR_KEYS, POLL_KEYS, SERIES_KEYS
from feedtide.functions.text import scope_owner
from feedtide.functions.times import days_between
from feedtide.operators.alerts import count_alerts
from feedtide.operators.frames import fill_nulls_with_zero
from feedtide.operators.polls import with_poll_sequence
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint
from feedtide.sources.readings import read_polls, read_readings
from feedtide.sources.tables import Tables

# A poll is anomalous if it is at least this many standard deviations above its expected value.
ANOMALY_THRESHOLD = 3.0
# Prior weights, in polls, for shrinking a series' rate toward the project prior and its variance toward the feed's.
LEVEL_PRIOR_POLLS = 1
SPREAD_PRIOR_POLLS = 5
# Lower bounds that keep a very short poll interval or a constant series from producing huge scores.
MIN_GAP_DAYS = 1 / 86_400
MIN_VARIANCE = 0.05


def activity_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerted ``activity``, ``expected`` activity and ``score`` of each poll with a predecessor.

    Sending alerts only for polls flagged as ``surprising`` reduces noise in a busy project's channel.
    """
    tables = Tables(spark, data_dir)
    pairs = with_poll_sequence(read_polls(tables)).filter(F.isnotnull("prev_poll_id"))
    alerts = count_alerts(read_readings(tables), pairs.select(*PAIR_KEYS))
    activity = alerts.groupBy(*POLL_KEYS).agg(F.try_sum("new_count").alias("activity"))
    gap_days = days_between(F.col("prev_polled_at"), F.col("polled_at"))
    polls = pairs.select(*POLL_KEYS, gap_days.alias("days")).join(
        activity, POLL_KEYS, "left"
    )
    return score_activity(fill_nulls_with_zero(polls, "activity"))


def score_activity(polls: DataFrame) -> DataFrame:
    """Compute a log-scale z-score for each poll's ``activity`` over ``days``.

    A series' baseline rate and variance are leave-one-out estimates, so a spike cannot mask itself by
    inflating its own baseline. For short series, the rate shrinks toward the project prior (the feed's
    mean rate, adjusted for activity in the project's other feeds) and the variance toward the feed's.
    """
    gap_days = F.greatest("days", F.lit(MIN_GAP_DAYS))
    polls = checkpoint(polls.withColumn("pace", F.log1p(F.col("activity") / gap_days)))

    priors = _with_prior_rate(_series_totals(polls, "pace"))
    baseline_log_rate = _leave_one_out_mean("pace", F.col("prior"), LEVEL_PRIOR_POLLS)
    expected = F.expm1(F.greatest(baseline_log_rate, F.lit(0.0))) * gap_days
    residual = F.log1p("activity") - F.log1p("expected")
    fitted = checkpoint(
        skew_join(polls, priors, SERIES_KEYS)
        .select(*POLL_KEYS, "activity", expected.alias("expected"))
        .withColumn("square", residual * residual)
    )

    variance = _leave_one_out_mean("square", F.col("feed_mean"), SPREAD_PRIOR_POLLS)
    score = residual / F.sqrt(F.greatest(variance, F.lit(MIN_VARIANCE)))
    return skew_join(fitted, _series_totals(fitted, "square"), SERIES_KEYS).select(
        "feed",
        "scope",
        "poll_id",
        "activity",
        "expected",
        score.alias("score"),
        (score >= ANOMALY_THRESHOLD).alias("surprising"),
    )


def _with_prior_rate(series: DataFrame) -> DataFrame:
    """Add the ``prior`` log rate: the feed mean plus the average offset of related series from their feed means.

    A repository's project consists of its own five feeds and its owner's followers. For an owner's
    followers, the related series are those of all the owner's repositories. Polls do not link a formula
    to its source repository, so installs use only the feed mean.
    """
    feed = F.col("feed")
    offset = F.col("total") / F.col("polls") - F.col("feed_mean")
    series = checkpoint(
        series.withColumns({"lead": offset, "owner": scope_owner("scope")})
    )
    is_repo = ~feed.isin(FOLLOWERS, INSTALLS)
    repos = (
        series.filter(is_repo)
        .groupBy("scope")
        .agg(F.sum("lead").alias("leads"), F.count("*").alias("feeds"))
    )
    owners = series.groupBy("owner").agg(
        F.max(F.when(feed == FOLLOWERS, F.col("lead"))).alias("followers_lead"),
        F.avg(F.when(is_repo, F.col("lead"))).alias("repos_lead"),
    )
    offset_sum = F.col("leads") - F.col("lead") + F.zeroifnull("followers_lead")
    offset_count = F.col("feeds") - F.isnull("followers_lead").cast("int")
    mean_offset = F.when(is_repo, F.try_divide(offset_sum, offset_count)).when(
        feed == FOLLOWERS, F.col("repos_lead")
    )
    joined = skew_join(skew_join(series, repos, ["scope"], "left"), owners, ["owner"])
    return joined.select(
        *SERIES_KEYS,
        "polls",
        "total",
        (F.col("feed_mean") + F.zeroifnull(mean_offset)).alias("prior"),
    )


def _series_totals(polls: DataFrame, column: str) -> DataFrame:
    """Return each series' poll count and sum of ``column``, along with the feed-wide mean."""
    series = polls.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("polls"), F.sum(column).alias("total")
    )
    return skew_join(
        series, polls.groupBy("feed").agg(F.avg(column).alias("feed_mean")), ["feed"]
    )


def _leave_one_out_mean(column: str, prior: Column, prior_weight: int) -> Column:
    return (F.col("total") - F.col(column) + prior * prior_weight) / (
        F.col("polls") - 1 + prior_weight
    )
