"""URL filtering with curated rules, falling back to boosted trees for URLs that match no rule.

Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.boosting import BoostingParams
from feedtide.llm.columns import ascii_lower
from feedtide.llm.rows import unwrap_rows, wrap_rows
from feedtide.operators.skew import broadcast_if_small
from feedtide.sinks.scratch import ScratchTables, materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate common blocklist categories.
UNWANTED_HOST_WORDS = (
    *("adult", "escort", "escorts", "porn", "porno", "sex", "xxx"),
    *("bet", "bets", "betting", "casino", "casinos", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "spam"),
    *("keygen", "malware", "phishing", "warez"),
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Host suffix depths, in DNS labels, to compute statistics for: top-level and second-level domains.
_SUFFIX_LABELS = (1, 2)
# Pseudocount of URLs that smooths a suffix's block rate towards 0.5.
_PRIOR_URLS = 2.0
# Hosts are hashed into this many folds. Statistics are out-of-fold, so a host's own labels cannot leak in.
_FOLDS = 4


class Rule(NamedTuple):
    """A verdict on a host and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Add the ``host, path, rule, block_score`` and ``verdict`` columns for each ``url``.

    The longest matching rule determines the verdict, and ties go to the earlier rule. An unmatched URL
    is blocked if its ``block_score`` is above 0.5. The scoring model is trained on all ``labelled``
    rows of ``url, verdict``, which default to the pages as labelled by :func:`label_by_host`.

    A null URL, or one without ``://``, has an empty host and path, matches no rule and is scored like any
    other. Without training data, the score is 0.5 and the URL is allowed. Every row is kept, including
    duplicates, and the new columns replace any of the same name.
    """
    if labelled is None:
        labelled = label_by_host(pages, rules)
    examples = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (F.col("verdict") == BLOCK).alias("blocked")
    )
    examples = examples.withColumns(_parse_host_and_path())
    suffix_stats = [
        broadcast_if_small(materialize(_suffix_counts(examples, depth)))
        for depth in _SUFFIX_LABELS
    ]
    with ScratchTables(pages.sparkSession) as scratch:
        training_data = scratch.store(
            _with_features(examples, suffix_stats).select("blocked", "_features.*")
        )
        model = boosting.fit(training_data, training_data.columns[1:], "blocked")

    prediction = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    classified = (
        _with_features(
            apply_rules(wrap_rows(pages, url=F.col("url")), rules), suffix_stats
        )
        .select("*", "_features.*")
        .withColumn("block_score", model.probability())
        .withColumn("verdict", F.coalesce("verdict", prediction))
    )
    return unwrap_rows(
        classified,
        **{
            name: F.col(name)
            for name in ("host", "path", "rule", "block_score", "verdict")
        },
    )


def label_by_host(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted_words: Collection[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Generate weakly labelled ``url, verdict`` training rows for when no manual labels are available.

    A host is blocked if its name contains one of the ``unwanted_words`` as a whole word, or if a host-wide
    rule blocks it. Other hosts default to allowed, the majority class, and URLs without a host are dropped.
    Path-specific rules are ignored: they target a section of a site, and trees trained on them would
    learn to block every lexically similar site.
    """
    with_verdicts = apply_rules(
        pages.select("url"), [rule for rule in rules if rule.path in ("", "/")]
    )
    is_unwanted = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(unwanted_words)).cast("array<string>")
    )
    verdict = F.when(is_unwanted, BLOCK).otherwise(F.coalesce("verdict", F.lit(ALLOW)))
    return with_verdicts.filter(F.col("host") != "").select(
        "url", verdict.alias("verdict")
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if none matches)."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return pages.withColumns(_parse_host_and_path()).withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical features of a non-null URL, keyed by name."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, r"[^&]+"),
        "tracking_parameters": _count_matches(
            query, r"(?:^|&)(?:utm_\w+|ref|gclid|fbclid)="
        ),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w{1,8})\z", 1)),
    }


def _parse_host_and_path() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    return {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character frequencies, in bits per character."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    frequencies = F.transform(
        characters, lambda c: 1 - F.length(F.replace(text, c)) / F.length(text)
    )
    return F.aggregate(
        frequencies, F.lit(0.0), lambda acc, p: acc - F.zeroifnull(p * F.log2(p))
    )


def _host_suffix(depth: int) -> Column:
    return F.substring_index("host", ".", -depth)


def _fold_id() -> Column:
    return F.pmod(F.hash("host"), F.lit(_FOLDS))


def _suffix_counts(examples: DataFrame, depth: int) -> DataFrame:
    """Compute the out-of-fold ``urls`` and ``blocked`` counts for each host suffix and fold."""
    fold_counts = [
        F.struct(
            F.count_if(out_of_fold).alias("urls"),
            F.count_if(out_of_fold & F.col("blocked")).alias("blocked"),
        )
        for out_of_fold in (_fold_id() != fold for fold in range(_FOLDS))
    ]
    return examples.groupBy(_host_suffix(depth).alias("_suffix")).agg(
        F.array(*fold_counts).alias(f"_seen{depth}")
    )


def _with_features(df: DataFrame, suffix_stats: Sequence[DataFrame]) -> DataFrame:
    """Add a ``_features`` struct of lexical features and host suffix statistics."""
    features = lexical_features(
        F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    )
    for depth, counts in zip(_SUFFIX_LABELS, suffix_stats):
        df = df.withColumn("_suffix", _host_suffix(depth)).join(
            counts, "_suffix", "left"
        )
        fold_counts = F.get(f"_seen{depth}", _fold_id())
        url_count = F.zeroifnull(fold_counts.urls)
        blocked_count = F.zeroifnull(fold_counts.blocked)
        features[f"suffix{depth}_block_rate"] = (blocked_count + _PRIOR_URLS / 2) / (
            url_count + _PRIOR_URLS
        )
        features[f"suffix{depth}_urls"] = url_count
    feature_struct = F.struct(
        *(value.cast("double").alias(f"_{name}") for name, value in features.items())
    )
    return df.withColumn("_features", feature_struct).drop(
        "_suffix", *(f"_seen{n}" for n in _SUFFIX_LABELS)
    )
