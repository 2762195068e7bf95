"""Evaluate crawled pages against the blocklists and allowlists in effect at fetch time.

A list entry is valid from its date until it expires or is superseded by the list's next entry for the same
pattern. A pattern is a domain, which also matches its subdomains, with an optional path prefix. URLs and
patterns are both normalized by percent-decoding and resolving ``.`` and ``..``, so these alternative
spellings can neither bypass a block rule nor wrongly match an allow rule.

The as-of join is an equi-join, so Spark can split a skewed host and never sorts captures by time. Each
interval is assigned to the one or two time buckets it overlaps, with the bucket size scaled to its length.
A capture probes its own bucket at each scale present for its host. Because a pattern's intervals never
overlap, each probe matches only a few of them, however long the list's history is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    timestamp_millis,
    transform,
    trim,
    try_url_decode,
    unix_millis,
    when,
)

from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import with_preceding_aggregates
from storepulse.session import materialize

# Actions in ascending precedence, used to break ties between entries with the same date or specificity.
ACTIONS = ("remove", "allow", "block")
# Sentinel for open-ended intervals: the year 10000 in epoch milliseconds.
MAX_VALID_TO_MS = 253_402_300_800_000
MAX_HOST_LENGTH = 253

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#:\\]*)(?::[0-9]*)?([^?#]*)"


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, leaving the text unchanged if they are malformed or not valid UTF-8."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(
        text.contains("%") & ~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded
    ).otherwise(text)


def host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or trailing dot; null if missing or invalid."""
    hostname = lower(
        btrim(_percent_decode(regexp_extract(url, _URL_PATTERN, 1)), lit(". \t\r\n"))
    )
    return when(hostname.rlike(rf"^\S{{1,{MAX_HOST_LENGTH}}}\z"), hostname)


def _split_path(url: Column) -> Column:
    path = btrim(regexp_extract(url, _URL_PATTERN, 2), lit(" \t\r\n"))
    return F.filter(
        transform(split(path, r"[/\\]"), _percent_decode),
        lambda segment: ~segment.isin("", "."),
    )


def _resolve_dot_segments(segments: Column, max_depth: Column) -> Column:
    """Resolve ``..`` segments and return the first ``max_depth`` segments of the result.

    Deeper segments are counted but not stored, so the cost stays linear even for very long paths.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        level = greatest(acc["level"] + when(segment == "..", -1).otherwise(1), lit(0))
        head = F.slice(array_append(acc["head"], segment), 1, least(level, max_depth))
        return struct(level.alias("level"), head.alias("head"))

    initial_state = expr("struct(0 AS level, CAST(array() AS ARRAY<STRING>) AS head)")
    resolved = aggregate(segments, initial_state, apply_segment)["head"]
    return when(array_contains(segments, ".."), resolved).otherwise(
        F.slice(segments, 1, max_depth)
    )


def extract_top_directory(url: Column) -> Column:
    """Return the top-level directory of a URL's path, or an empty string for a page at the root."""
    return regexp_extract(regexp_extract(url, _URL_PATTERN, 2), r"^/+([^/]+)/", 1)


def _to_epoch_millis(col_name: str) -> Column:
    return unix_millis(col(col_name).try_cast("timestamp"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals from ``entries`` (list_name, pattern, action, listed_at, optionally expires_at).

    Returns list_name, ``domain``, ``prefix`` (the path segments), action, and ``valid_from`` and the
    exclusive ``valid_to`` in epoch milliseconds. Entries without a date, a host or a known action are
    dropped. A null list name becomes an empty string. Duplicate entries are merged, keeping the latest expiry.
    """
    expiry = (
        _to_epoch_millis("expires_at")
        if "expires_at" in entries.columns
        else lit(MAX_VALID_TO_MS)
    )
    parsed = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        host(regexp_replace("pattern", r"^\s*\*\.", "")).alias("domain"),
        _split_path(col("pattern")).alias("segments"),
        _to_epoch_millis("listed_at").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower(trim("action")))
        .cast("int")
        .alias("rank"),
        least(expiry, lit(MAX_VALID_TO_MS)).alias("expiry"),
    ).withColumn("prefix", _resolve_dot_segments(col("segments"), size("segments")))
    rule_keys = ["list_name", "domain", "prefix"]
    valid_entries = parsed.filter(
        "domain IS NOT NULL AND valid_from IS NOT NULL AND rank > 0"
    )
    deduplicated = valid_entries.groupBy(*rule_keys, "valid_from").agg(
        F.max(struct("rank", "expiry")).alias("entry")
    )
    # In descending time order (in buckets of about five hours), the minimum preceding date is the next entry's.
    descending_time = -col("valid_from")
    with_next = with_preceding_aggregates(
        deduplicated,
        rule_keys,
        [descending_time],
        shiftright(descending_time, 24),
        next=(F.min, col("valid_from")),
    )
    action = element_at(lit(list(ACTIONS)), col("entry.rank")).alias("action")
    intervals = with_next.select(
        *rule_keys,
        action,
        "valid_from",
        least("next", "entry.expiry").alias("valid_to"),
    )
    return intervals.filter("action <> 'remove' AND valid_from < valid_to")


def _join_active_intervals(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join ``fetches`` (host, segments, ms) to every matching interval that was active at fetch time."""
    scaled = intervals.withColumn(
        "scale", expr("4 * length(hex(valid_to - valid_from))")
    )
    time_buckets = expr(
        "sequence(shiftright(valid_from, scale), shiftright(valid_to - 1, scale))"
    )
    bucketed = materialize(scaled.withColumn("stretch", explode(time_buckets)))
    probe_specs = bucketed.select(
        "domain", size("prefix").alias("depth"), "scale"
    ).distinct()

    label_counts = sequence(lit(1), size(split("host", r"\.")))
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", "host", lit("."), -count),
    )
    domains = when(col("host").rlike(r"^(\[.*|[0-9.]+)$"), array("host")).otherwise(
        suffixes
    )
    domain_matches = fetches.withColumn("domain", explode(domains)).join(
        probe_specs, "domain"
    )
    probe_keys = {
        "prefix": _resolve_dot_segments(col("segments"), col("depth")),
        "stretch": expr("shiftright(ms, scale)"),
    }
    probes = domain_matches.withColumns(probe_keys).filter("size(prefix) = depth")
    return probes.join(bucketed, ["domain", "prefix", "scale", "stretch"]).filter(
        "valid_from <= ms AND ms < valid_to"
    )


def evaluate_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Evaluate ``captures`` (page_id, url, fetched_at) against the output of ``build_validity_intervals``.

    Returns these columns, the ``decision``, whether the page is ``kept``, the number of matching entries
    active at fetch time (``n_active``), and the winning entry's list_name, pattern, valid_from and valid_to
    (null if open-ended). Precedence is longest domain, then longest path, then ``block`` over ``allow``, then
    the list name that sorts last. The decision is the winning entry's action, ``unlisted`` if none matches,
    or ``invalid`` for a URL without a host, which is not kept. Timestamps are compared at millisecond
    precision. Captures without a timestamp are evaluated against open-ended entries. Duplicate rows and
    null ids are evaluated like any other row.
    """
    url = col("url").cast("string")
    join_keys = {
        "host": host(url),
        "segments": _split_path(url),
        "ms": least(_to_epoch_millis("fetched_at"), lit(MAX_VALID_TO_MS - 1)),
    }
    parsed = captures.select("page_id", "url", "fetched_at").withColumns(join_keys)
    matches = _join_active_intervals(
        parsed.select(*join_keys).dropna().distinct(), intervals
    )
    precedence = [length("domain").alias("reach"), "depth", "action", "list_name"]
    pattern = concat_ws("/", "domain", "prefix").alias("pattern")
    winning_entry = F.max(struct(*precedence, pattern, "valid_from", "valid_to")).alias(
        "entry"
    )
    evaluated = join_aggregated(
        parsed,
        matches.groupBy(*join_keys).agg(F.count("*").alias("n_active"), winning_entry),
        list(join_keys),
        "left",
    )
    decision = when(isnull("host"), "invalid").otherwise(
        coalesce("entry.action", lit("unlisted"))
    )
    return evaluated.select(
        *("page_id", "url", "fetched_at"),
        decision.alias("decision"),
        decision.isin("allow", "unlisted").alias("kept"),
        coalesce("n_active", lit(0)).alias("n_active"),
        *("entry.list_name", "entry.pattern"),
        timestamp_millis("entry.valid_from").alias("valid_from"),
        timestamp_millis(nullif("entry.valid_to", lit(MAX_VALID_TO_MS))).alias(
            "valid_to"
        ),
    )
