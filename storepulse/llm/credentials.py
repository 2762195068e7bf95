"""Detect credentials in a corpus and classify them by ownership, using only DataFrame functions.

A regex cannot distinguish a leaked key from a documentation example, but corpus frequency can: examples
appear across many repositories and owners, while a real key is confined to its owner. Candidates are
hashed to SHA-256 fingerprints before leaving their task, so no shuffle file or finding contains a secret.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from storepulse.operators.keyed import join_aggregated
from storepulse.session import ScratchStore, materialize


@dataclass(frozen=True)
class Detector:
    """A detection rule that finds non-overlapping matches of ``pattern`` from left to right.

    Capture group ``group`` contains the secret and must end the match. Matches are dropped if the secret
    does not match the ``demand`` regex.
    """

    kind: str
    pattern: str
    group: int = 0
    demand: str = ""


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector("assign", ASSIGNMENT, group=2, demand=".{8}"),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
    # These two would produce too many false positives without the ownership-based classification.
    Detector(
        "opaque",
        r"(?<![A-Za-z0-9_+-])[A-Za-z0-9_+-]{24,}",
        demand="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)

# Words that indicate a placeholder rather than a real credential.
PLACEHOLDER_WORDS = (
    "example",
    "changeme",
    "placeholder",
    "dummy",
    "your",
    "xxxx",
    "redacted",
    "password",
)
MIN_DISTINCT_CHARACTERS = 5

# Statuses of credentials that may be active.
REDACTED_STATUSES = ("live", "shared")


@dataclass(frozen=True)
class ExampleThresholds:
    """Minimum owner and repository counts for classifying a candidate as a widely copied example."""

    owners: int = 3
    repositories: int = 10


def row_key() -> Column:
    """Build the join key between findings and their source rows, allowing for null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _find_candidates(
    documents: DataFrame, owner: Column, repository: Column
) -> DataFrame:
    """Return the offsets and fingerprint of each match whose secret passes its detector's ``demand`` regex."""

    def extract_matches(detector: Detector) -> Column:
        text = col("text")
        pattern = lit(detector.pattern)
        parts = arrays_zip(
            split(text, detector.pattern).alias("gap"),
            regexp_extract_all(text, pattern, 0).alias("match"),
            regexp_extract_all(text, pattern, detector.group).alias("secret"),
        )
        return struct(
            lit(detector.kind).alias("kind"),
            when(rlike(text, pattern), parts).alias("parts"),
        )

    key_cols = ["key", "owner", "repository", "kind"]
    ownership_cols = [
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    ]
    scanned_df = documents.select(
        row_key(), *ownership_cols, inline(array(*map(extract_matches, DETECTORS)))
    )
    matches_df = scanned_df.select(*key_cols, posexplode("parts")).filter(
        "col.match IS NOT NULL"
    )

    secret = col("col.secret")
    passes_validation = coalesce(
        *(
            when(col("kind") == detector.kind, secret.rlike(detector.demand))
            for detector in DETECTORS
        )
    )
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    features_df = matches_df.select(
        *key_cols,
        "pos",
        *(length(f"col.{part}").alias(part) for part in ("gap", "match", "secret")),
        sha2(secret, 256).alias("fingerprint"),
        (
            has_enough_distinct_chars
            & ~secret.rlike(f"(?i){'|'.join(PLACEHOLDER_WORDS)}")
        ).alias("plausible"),
        passes_validation.alias("passes"),
    )
    # A match's end offset is the running total of gap and match lengths.
    end_offset = F.sum(col("gap") + col("match")).over(
        Window.partitionBy(*key_cols).orderBy("pos")
    )
    spans_df = features_df.distinct().withColumn("end", end_offset).filter("passes")
    return spans_df.selectExpr(
        *key_cols,
        "`end` - `match` AS start",
        "`end` - secret AS secret_start",
        "`end`",
        "fingerprint",
        "plausible",
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per fingerprint, aggregating in stages to avoid skew from hot keys."""
    repositories_df = candidates_df.select(
        "fingerprint", "owner", "repository"
    ).distinct()
    counts_by_owner_df = repositories_df.groupBy("fingerprint", "owner").count()
    return counts_by_owner_df.groupBy("fingerprint").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def scan(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return one row per candidate credential in ``documents`` (doc_id, text).

    Each row has doc_id, the ``row_key``, the detector's ``kind``, the match's ``start``, ``secret_start``
    and ``end`` offsets, ``fingerprint``, ``n_owners``, ``n_repositories`` and a ``verdict``. In order of
    precedence, the verdict is ``example`` if both ``thresholds`` are met, ``placeholder`` if the secret is
    implausible, ``live`` for a single owner, or ``shared`` for several. Null owners count as one owner, and
    an owner's null repositories as one repository. Findings are deduplicated across rows with the same ID and text.
    """
    with ScratchStore() as scratch:
        candidates_df = scratch.keep(_find_candidates(documents, owner, repository))
        is_example = (col("n_owners") >= thresholds.owners) & (
            col("n_repositories") >= thresholds.repositories
        )
        status = when(is_example, "example").when(~col("plausible"), "placeholder")
        status = status.when(col("n_owners") == 1, "live").otherwise("shared")
        enriched_df = join_aggregated(
            candidates_df.drop("owner", "repository").distinct(),
            _count_owners_and_repositories(candidates_df),
            "fingerprint",
        )
        finding_cols = (
            "kind",
            "start",
            "secret_start",
            "end",
            "fingerprint",
            "n_owners",
            "n_repositories",
        )
        return materialize(
            enriched_df.select(
                "key.doc_id", "key", *finding_cols, status.alias("verdict")
            )
        )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]


def redact(
    documents: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Return all rows of ``documents`` with live and shared secrets replaced by ``replacement``.

    Overlapping or adjacent secrets are merged into one replacement. Other texts, including nulls, are unchanged.
    """
    window = Window.partitionBy("key").orderBy("secret_start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    secrets_df = findings.filter(col("verdict").isin(*REDACTED_STATUSES)).withColumn(
        "covered", previous_max_end
    )
    # Retain the text span before each secret that neither overlaps nor adjoins an earlier one.
    preceding_span = expr(
        "struct(int(nvl(covered, 0)) AS start, int(secret_start - nvl(covered, 0)) AS length)"
    )
    retained_spans = sort_array(
        collect_list(
            when(expr("covered IS NULL OR covered < secret_start"), preceding_span)
        )
    )
    spans_df = secrets_df.groupBy("key").agg(
        retained_spans.alias("kept"), F.max("end").cast("int").alias("rest")
    )

    def extract_retained_spans(characters: Column) -> Column:
        return transform(
            "kept",
            lambda span: array_join(
                F.slice(characters, span["start"] + 1, span["length"]), ""
            ),
        )

    # Slice a character array for random access; each substring call would scan from the start of the text.
    text = col("row.text")
    segments = array_append(
        _let(split(text, ""), extract_retained_spans), substr(text, col("rest") + 1)
    )
    redacted_text = when(
        isnotnull("rest"), array_join(segments, replacement)
    ).otherwise(text)
    joined_df = join_aggregated(
        documents.select(row_key(), struct("*").alias("row")), spans_df, "key", "left"
    )
    return joined_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
