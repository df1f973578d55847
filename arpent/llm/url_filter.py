"""Allow and block URLs by host and path rules, with a sort-merge range join in pure Spark SQL.

A rule's key is its reversed host followed by its path. The keys with that prefix form an interval,
and any two such intervals are either nested or disjoint. A sweep line processes URLs and interval
endpoints in sorted order: a start pushes its rule onto a stack, an end pops it, and a URL takes the
top rule, which is the longest prefix match. A URL is probed once for each of its parent domains.

The key space is range-partitioned into roughly equal loads, so hosts with many URLs or many rules
do not cause skew, and the rules need not fit in memory.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.frames import with_lookup_columns
from arpent.llm.urls import ascii_lower, reversed_labels, url_host, url_path
from arpent.operators.scratch import materialize
from arpent.operators.skew import max_group_rows, get_shuffle_partitions

VERDICTS = ("allow", "block")

# Range boundaries are embedded in the query plan, so their count and length are capped. Past
# those limits, ranges just get larger; the sweep spills to disk like any sort.
_MAX_RANGES = 20_000
_MAX_BOUNDARY_BYTES = 512
_SAMPLES_PER_RANGE = 16


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best-matching `rule`, and its `verdict`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Duplicate pages are preserved.
    A rule with a null path matches every path, one with a null host or verdict is ignored, and
    conflicting verdicts resolve to block. Existing columns of `pages` with the same names as the
    four outputs are overwritten.
    """
    if default not in VERDICTS:
        raise InputError(f"the default verdict must be one of {VERDICTS}")
    intervals = materialize(_build_rule_intervals(rules))
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    url_parts = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    probes = materialize(
        _build_probe_keys(
            pages.select(*url_parts.values()).toDF(*url_parts).distinct(), depths
        )
    )
    best_matches = (
        _match_intervals(probes, intervals)
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
        .select("host", "path", "match.rule", "match.verdict")
    )
    output_cols = {name: F.col(name) for name in ("host", "path", "rule")}
    output_cols["verdict"] = F.coalesce("verdict", F.lit(default))
    return with_lookup_columns(pages, materialize(best_matches), url_parts, output_cols)


def _build_match_key(labels: Column, path: Column) -> Column:
    """Build a binary sort key. Hosts have no slashes, so `/` prevents partial host matches."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build each rule's key interval [`start`, `stop`) and a `match` struct (best sorts last)."""
    validated_verdict = F.when(
        F.col("verdict").isin(*VERDICTS), F.col("verdict")
    ).otherwise(
        F.raise_error(F.concat(F.lit("a rule has the unknown verdict "), "verdict"))
    )
    deduplicated_rules = (
        rules.dropna(subset=["host", "verdict"])
        .select(
            ascii_lower(F.col("host")), F.coalesce("path", F.lit("")), validated_verdict
        )
        .toDF("host", "path", "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    labels = reversed_labels(F.col("host"))
    rule = F.concat("host", "path")
    start_key = _build_match_key(labels, F.col("path"))
    return deduplicated_rules.select(
        start_key.alias("start"),
        # UTF-8 never uses this byte, so it sorts after everything that can follow the prefix.
        F.concat(start_key, F.lit(b"\xff")).alias("stop"),
        F.size(labels).alias("depth"),
        F.struct(
            F.length(rule).alias("rule_length"),
            F.length("host").alias("host_length"),
            rule.alias("rule"),
            "verdict",
        ).alias("match"),
    )


def _build_probe_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build a `key` for each URL host or parent domain whose label count is in `depths`."""
    labels = reversed_labels(F.col("host"))
    return (
        urls.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
        .filter(F.col("depth") <= F.size(labels))
        .select(
            "host",
            "path",
            _build_match_key(F.slice(labels, 1, "depth"), F.col("path")).alias("key"),
        )
    )


def _match_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the probes that fall in an interval, each with the `match` of the innermost one."""
    boundaries = _range_boundaries(
        probes.select("key").union(intervals.select("start"))
    )
    # Replicate each rule's endpoints to every range it overlaps, so each range has a full stack.
    interval_ranges = _with_range_id(intervals, "start", boundaries, "first")
    interval_ranges = _with_range_id(interval_ranges, "stop", boundaries, "last")
    endpoint_events = interval_ranges.withColumn(
        "range", F.explode(F.sequence("first", "last"))
    ).select(
        "range",
        F.stack(
            F.lit(2), "start", F.lit(1), "match", "stop", F.lit(-1), F.lit(None)
        ).alias("key", "push", "match"),
    )
    probe_events = _with_range_id(probes, "key", boundaries, "range").withColumn(
        "push", F.lit(0)
    )

    def build_running_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy("key", F.desc("push"))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # At any stack height, the top rule is the one most recently pushed to that height.
    return (
        endpoint_events.unionByName(probe_events, allowMissingColumns=True)
        .withColumn("height", F.sum("push").over(build_running_window("range")))
        .filter((F.col("height") > 0) & (F.col("push") >= 0))
        .withColumn(
            "match",
            F.last("match", ignorenulls=True).over(
                build_running_window("range", "height")
            ),
        )
        .filter(F.col("push") == 0)
        .select("host", "path", "match")
    )


def _range_boundaries(keys: DataFrame) -> list[bytes]:
    """Sample the keys to estimate boundaries for range partitions of roughly equal size."""
    spark, n_keys = keys.sparkSession, keys.count()
    n_target_ranges = max(
        4 * get_shuffle_partitions(spark), math.ceil(n_keys / max_group_rows(spark))
    )
    sample_fraction = (
        min(n_target_ranges, _MAX_RANGES) * _SAMPLES_PER_RANGE / max(n_keys, 1)
    )
    sample_df = keys.sample(min(sample_fraction, 1.0), seed=0).select(
        F.substring("key", 1, _MAX_BOUNDARY_BYTES)
    )
    sampled_keys = sorted(bytes(key) for (key,) in sample_df.collect())
    return sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _with_range_id(
    df: DataFrame, key: str, boundaries: list[bytes], name: str
) -> DataFrame:
    """Add column `name`: the number of boundaries at or below `key`, by unrolled binary search."""
    literals = ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries)
    boundary_array = F.expr(f"array({literals})")
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = F.col(name) + (1 << bit)
        is_at_or_above = F.get(boundary_array, candidate_id - 1) <= F.col(key)
        df = df.withColumn(
            name, F.when(is_at_or_above, candidate_id).otherwise(F.col(name))
        )
    return df
