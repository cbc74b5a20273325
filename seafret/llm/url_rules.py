"""Allow and block rules for URLs, applied by a sort-merge range join in plain Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is a prefix of
its subpaths. Keys that share a prefix form an interval, and such intervals are nested or disjoint.
One sweep-line pass matches each URL to rule hosts, and a second to rule paths under those hosts.
"""

import base64

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from seafret.functions.expressions import count_at_most
from seafret.llm.tables import materialise

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This character never appears in a host or path, so it is a safe delimiter for composite keys.
_KEY_SEPARATOR = "?"
_SAMPLES_PER_PARTITION = 32
_MAX_BOUNDARY_CHARS = 500


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns for each page's ``url``.

    A rule (host, path, verdict) matches its host and all subdomains if the URL's path starts with
    the rule's. The longest rule takes precedence, with ties broken by the longer host and then by
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Hosts are
    compared with A-Z lower-cased and include the port. A URL that is null or lacks ``://`` has an
    empty host and path. A null rule path is treated as empty; rules without a host or verdict are
    ignored. Each input row appears exactly once, and existing columns with these four names are
    replaced. Neither side is broadcast, and a host with most of the pages does not cause skew.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    distinct_urls = materialise(pages.select("host", "path").distinct())
    rules = materialise(_canonicalise_rules(rules))

    points = distinct_urls.withColumn(
        "key", concat_ws(_KEY_SEPARATOR, _reverse_host(col("host")), "path")
    )
    host_prefixes = rules.select(col("site").alias("prefix")).distinct()
    host_matches = _join_by_prefix(points, host_prefixes).select(
        "host", "path", inline("stack")
    )

    # Append the host so that keys stay distinct when many hosts share a path.
    key = concat_ws(_KEY_SEPARATOR, "prefix", "path", "host").alias("key")
    points = materialise(host_matches.select("host", "path", key))
    matches = _join_by_prefix(points, rules.select("ruling", "prefix"))
    best_matches = matches.groupBy("host", "path").agg(
        F.max(array_max("stack.ruling")).alias("ruling")
    )
    best_matches = materialise(
        best_matches.select("host", "path", "ruling.rule", "ruling.verdict")
    )
    # Force a sort-merge join: URLs compress so well that file size would trigger a huge broadcast.
    joined = pages.join(best_matches.hint("merge"), ["host", "path"], "left")
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. A greater ``ruling`` struct means higher precedence."""
    host = _ascii_lower(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    valid_rules = rules.select(host, path, "verdict").filter(
        col("host").rlike(r"\A[^/?#]+\z") & ~col("path").rlike("[?#]")
    )
    rule = concat("host", "path")
    reversed_host = _reverse_host(col("host"))
    precedence = length(rule).alias("length"), length("host").alias("host_length")
    return (
        valid_rules.dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            reversed_host.alias("site"),
            concat_ws(_KEY_SEPARATOR, reversed_host, "path").alias("prefix"),
            struct(*precedence, rule.alias("rule"), "verdict").alias("ruling"),
        )
    )


def _join_by_prefix(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array of the ``prefixes`` rows that match the start of each point's ``key``.

    Points and interval endpoints are range-partitioned and sorted together, and each interval is
    replicated to every partition that it overlaps. The sweep pushes an interval at its start and
    pops it at its end, so level ``n`` of the stack is the last interval that was pushed at height
    ``n``.
    """
    intervals = prefixes.select(
        struct("*").alias("interval"),
        col("prefix").cast("binary").alias("low"),
        # UTF-8 never uses this byte, so it sorts after anything that can follow the prefix.
        concat(col("prefix").cast("binary"), lit(b"\xff")).alias("high"),
    )
    bounds = _cuts(points.select("key").union(prefixes.select("prefix")))
    partition_ids = sequence(
        _range_partition_id(col("low"), bounds),
        _range_partition_id(col("high"), bounds),
    )
    start_event = struct(col("low").alias("at"), lit(1).alias("change"))
    end_event = struct(col("high").alias("at"), lit(-1).alias("change"))
    interval_events = intervals.withColumn("slice", explode(partition_ids)).select(
        "interval", "slice", inline(array(start_event, end_event))
    )
    key = col("key").cast("binary")
    point_events = points.withColumns(
        {"slice": _range_partition_id(key, bounds), "at": key, "change": lit(0)}
    )

    sweep_window = Window.partitionBy("slice").orderBy("at", desc("change"))
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    height = F.sum("change").over(running_window).cast("int").alias("height")
    max_height = interval_events.select(height).agg(F.max("height")).first()[0] or 1
    pushed = when(col("change") == 1, col("interval"))
    levels = [
        last(when(col("height") == level, pushed), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_height + 1)
    ]
    return (
        point_events.unionByName(interval_events, allowMissingColumns=True)
        .select("*", height)
        .withColumn("stack", F.slice(array(*levels), 1, col("height")))
        .filter(col("change") == 0)
        .select(*points.columns, "stack")
    )


def _cuts(keys: DataFrame) -> list[str]:
    """Sample ascending range bounds, in Base64, that roughly balance the shuffle partitions."""
    n_samples = _SAMPLES_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = keys.orderBy(xxhash64("key")).limit(n_samples)
    prefixes = sample.select(substring("key", 1, _MAX_BOUNDARY_CHARS)).collect()
    bounds = sorted({key.encode() for (key,) in prefixes})[
        _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
    ]
    return [base64.b64encode(bound).decode() for bound in bounds]


def _range_partition_id(key: Column, bounds: list[str]) -> Column:
    return count_at_most(bounds, "binary", key)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
