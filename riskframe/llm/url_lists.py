"""Classify web captures against the blocklists and allowlists in effect at fetch time.

A list *pattern* is a domain with an optional path, and also matches subdomains and subpaths. Each
entry is valid until it expires or is superseded by the next entry for the same pattern.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.corpus import materialize
from riskframe.operators.joins import lookup_join

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

_OPEN_END_MICROS = sys.maxsize
_MICROS_PER_DAY = 86_400_000_000
_BITS_PER_LEVEL = 4
# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][\w+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^/?#:\s]*+)(?::\d*)?(/[^?#]*|)(?:[?#]|\s*$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into non-overlapping validity intervals for each pattern.

    ``entries`` has a ``pattern``, an ``action`` of 'block', 'allow' or 'remove', ``listed_at`` and
    a nullable ``expires_at``. Entries are deduplicated, and those without a host, a known action
    or a date are ignored. Returns ``pattern``, ``action``, ``valid_from`` and the exclusive
    ``valid_to``, which is null for open-ended intervals.
    """
    labels, segments = _location(F.col("pattern"))
    events = entries.filter(F.size(labels) > 0).select(
        _build_pattern(labels, segments).alias("pattern"),
        _to_unix_micros("listed_at").alias("start"),
        F.array_position(F.lit(ACTIONS), F.lower("action")).cast("int").alias("rank"),
        F.coalesce(_to_unix_micros("expires_at"), F.lit(_OPEN_END_MICROS)).alias(
            "expiry"
        ),
    )
    events = events.filter("start IS NOT NULL AND rank > 0").groupBy("pattern", "start")
    events = events.agg(F.max(F.struct("rank", "expiry")).alias("entry"))
    events = events.withColumn("day", F.floor(F.col("start") / _MICROS_PER_DAY))

    # Find the next entry within each day, then across days, so no task gets a pattern's full history.
    next_day_start = F.lead(F.min("start")).over(
        Window.partitionBy("pattern").orderBy("day")
    )
    days = events.groupBy("pattern", "day").agg(next_day_start.alias("next_day"))
    next_start_in_day = F.lead("start").over(
        Window.partitionBy("pattern", "day").orderBy("start")
    )
    events_with_stop = events.join(days, ["pattern", "day"]).withColumn(
        "stop", F.least(next_start_in_day, "next_day", "entry.expiry")
    )
    intervals = events_with_stop.filter("start < stop").select(
        "pattern",
        F.element_at(F.lit(ACTIONS), F.col("entry.rank")).alias("action"),
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif("stop", F.lit(_OPEN_END_MICROS))).alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``verdict`` and ``kept`` flag.

    The verdict is the action of the most specific interval valid at fetch time, ranked by longest
    domain and then longest path. That interval's ``pattern``, ``valid_from`` and ``valid_to`` are
    also returned. Unmatched captures are 'unlisted', and URLs that are null or have no host are
    'invalid'. ``kept`` is false for invalid and blocked captures. Captures without a fetch time
    are matched against open-ended intervals. Duplicate rows and null ids are preserved, and either
    input may be empty.
    """
    labels, segments = _location(F.col("url"))
    df = captures.select("page_id", "url", "fetched_at").withColumns(
        {
            "location": F.when(F.size(labels) > 0, _build_pattern(labels, segments)),
            "instant": F.coalesce(
                _to_unix_micros("fetched_at"), F.lit(_OPEN_END_MICROS - 1)
            ),
        }
    )
    df = materialize(df, "captures")
    intervals = materialize(intervals, "intervals")
    matches = _as_of_join(_explode_covering_patterns(df, intervals), intervals)
    best_entry = F.max_by(
        F.struct("action", "pattern", "valid_from", "valid_to"), "specificity"
    )
    best_matches = materialize(
        matches.groupBy("location", "instant").agg(best_entry.alias("entry")), "rulings"
    )

    action = F.coalesce("entry.action", F.lit("unlisted"))
    verdict = F.when(F.isnull("location"), "invalid").otherwise(action)
    return lookup_join(
        df, best_matches, ["location", "instant"], "page_id", "left"
    ).select(
        "page_id",
        "url",
        "fetched_at",
        verdict.alias("verdict"),
        verdict.isin("allow", "unlisted").alias("kept"),
        "entry.pattern",
        "entry.valid_from",
        "entry.valid_to",
    )


def _to_unix_micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def _location(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments, dropping empty ones."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    segments = F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/")
    return F.array_remove(labels, ""), F.array_remove(segments, "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _pattern_depths(pattern_col: str) -> tuple[Column, Column]:
    """Return the number of domain labels and path segments in a pattern."""
    n_dots = F.regexp_count(F.substring_index(pattern_col, "/", 1), F.lit(r"\."))
    return n_dots + 1, F.regexp_count(pattern_col, F.lit("/"))


def _explode_covering_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into its candidate patterns, up to the maximum depths in ``intervals``."""
    max_depths = intervals.agg(*map(F.max, _pattern_depths("pattern"))).first()
    n_labels, n_segments = (
        F.least(depth, F.lit(1 if max_depth is None else max_depth))
        for depth, max_depth in zip(
            _pattern_depths("location"), max_depths, strict=True
        )
    )
    exploded = (
        captures.filter(F.isnotnull("location"))
        .withColumn("n_labels", F.explode(F.sequence(F.lit(1), n_labels)))
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), n_segments)))
        .withColumn("host", F.substring_index("location", "/", 1))
    )
    return exploded.selectExpr(
        "page_id",
        "location",
        "instant",
        "struct(n_labels, n_segments) AS specificity",
        "substring_index(host, '.', -n_labels)"
        " || substr(substring_index(location, '/', n_segments + 1), length(host) + 1) AS pattern",
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the interval for its ``pattern`` that contains its ``instant``.

    Each interval is assigned to one or two time buckets that are 1 to 16 times its length. A probe
    looks up one bucket for each width its pattern uses, so it has few candidate intervals however
    long the pattern's history is. Both joins are equi-joins that salt their hot keys.
    """
    start = _to_unix_micros("valid_from")
    last = F.coalesce(_to_unix_micros("valid_to"), F.lit(_OPEN_END_MICROS)) - 1
    level = F.ceil(F.log2(last.cast("double") - start + 1) / _BITS_PER_LEVEL)
    bucketed_intervals = intervals.withColumns(
        {
            "start": start,
            "last": last,
            "bits": F.least(level * _BITS_PER_LEVEL, F.lit(63)),
        }
    )
    bucketed_intervals = bucketed_intervals.withColumn(
        "cell", F.explode(F.sequence(_time_bucket("start"), _time_bucket("last")))
    )
    bucketed_intervals = materialize(bucketed_intervals, "interval-cells")
    widths = materialize(
        bucketed_intervals.groupBy("pattern").agg(F.collect_set("bits").alias("bits")),
        "widths",
    )

    matched_probes = lookup_join(probes, widths, ["pattern"], "page_id")
    bucketed_probes = matched_probes.withColumn("bits", F.explode("bits")).withColumn(
        "cell", _time_bucket("instant")
    )
    candidates = lookup_join(
        bucketed_probes, bucketed_intervals, ["pattern", "bits", "cell"], "page_id"
    )
    return candidates.filter("instant BETWEEN start AND last")


def _time_bucket(micros_col: str) -> Column:
    return F.expr(f"shiftright({micros_col}, int(bits))")
