"""Detect credentials and classify them by prevalence, using only built-in DataFrame functions.

Regex rules produce candidates, and the distinct repositories and owners of each value hash are
counted across the corpus. A value with many owners was copied from documentation, while a
random-looking value with only one or two is probably live. Base rule matches and private keys are
always reported. The heuristic rules are too noisy for that, so their matches are reported only when
live. Classification shuffles only hashes and positions, never the secret values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from linkloom.llm.corpus import (
    skew_join_with_counts,
    bind_once,
    null_to_empty,
    store,
    with_row_ids,
)
from linkloom.runtime.workspace import scratch_scope

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A regex whose ``value_group`` is a candidate if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Line breaks in a key may be escaped, as in JSON.
_LINE_BREAKS_PATTERN = r"(?:\s|\\[rn])*+"
# Matches the BEGIN line, any headers, the full Base64 lines and, unless the key is truncated, a short
# line, a checksum and the END line. Possessive quantifiers avoid backtracking, so any length is safe.
PRIVATE_KEY_RULE = SecretRule(
    "private_key",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{_LINE_BREAKS_PATTERN}[A-Za-z-]{{1,30}}+: [^\n\\]{{0,200}}+)*+"
    rf"((?:{_LINE_BREAKS_PATTERN}[A-Za-z0-9+/=]{{20,}}+)++)"
    rf"(?:(?:{_LINE_BREAKS_PATTERN}[A-Za-z0-9+/=]++){{0,2}}+{_LINE_BREAKS_PATTERN}-----END [A-Z ]{{1,40}}-----)?",
    value_group=1,
)
HIGH_CONFIDENCE_RULES = (*BASE_RULES, PRIVATE_KEY_RULE)
HEURISTIC_RULES = (
    # A long token that mixes uppercase, lowercase and digits, like most vendors' API keys.
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[A-Z]{2})(?=[\w-]*[a-z])[\w-]+",
    ),
    SecretRule(
        "login", r"(?<=://)[^\s:/@]+:([^\s:/@]+)(?=@)", value_group=1, min_length=6
    ),
)
RULES = (*HIGH_CONFIDENCE_RULES, *HEURISTIC_RULES)

# Common placeholders for a real value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|password|your|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6

_FINDING_SCHEMA = (
    "STRUCT<start: BIGINT, rule: INT, end: BIGINT, kind: STRING, verdict: STRING>"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The ``owner`` and ``repository`` column names, and the thresholds for classifying a value.

    A value is an ``example`` if it has at least ``example_owners`` owners and
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it does not look
    random, ``live`` with up to ``live_owners`` owners, and ``shared`` with more. Null counts as one
    owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    live_owners: int = 2
    example_owners: int = 5
    example_repositories: int = 10

    def verdict(self) -> Column:
        """Classify a value from its ``n_owners``, ``n_repositories`` and ``looks_random`` columns."""
        is_example = (col("n_owners") >= self.example_owners) & (
            col("n_repositories") >= self.example_repositories
        )
        return (
            when(is_example, "example")
            .when(~col("looks_random"), "placeholder")
            .when(col("n_owners") <= self.live_owners, "live")
            .otherwise("shared")
        )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add a ``findings`` column with each row's matches, sorted by start and then ``RULES`` order.

    A finding has the ``start`` and exclusive ``end`` of the full match in code points, its ``rule``
    index, its ``kind`` and its ``verdict``. Null and empty texts have no findings. Duplicate rows
    each get their findings but do not increase the owner or repository counts. An existing
    ``findings`` column is replaced, and empty input returns no rows.
    """
    annotated = col("doc").withField("findings", col("findings"))
    return (
        _with_findings(docs, ownership).select(annotated.alias("doc")).select("doc.*")
    )


def summarize_secret_prevalence(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return the hash, prevalence counts and verdict of each candidate value, for triage."""
    return _compute_prevalence(_candidates(with_row_ids(docs), ownership), ownership)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    *,
    keep_examples: bool = False,
) -> DataFrame:
    """Replace the findings in each ``text`` with ``MASK``. Overlapping findings share one mask.

    Examples are also masked unless ``keep_examples`` is set, because a real key can become widespread
    when its document is mirrored. All rows and columns are preserved, and null texts stay null.
    """
    findings = col("findings")
    if keep_examples:
        findings = F.filter(findings, lambda finding: finding["verdict"] != "example")
    text = col("doc.text")
    masked = when(size(findings) > 0, _mask_findings(text, findings)).otherwise(text)
    redacted = col("doc").withField("text", masked)
    return _with_findings(docs, ownership).select(redacted.alias("doc")).select("doc.*")


def _with_findings(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return each input row as a ``doc`` struct, along with its ``findings``."""
    rows = with_row_ids(docs)
    kind = lit([rule.kind for rule in RULES])[col("rule")].alias("kind")
    findings_agg = collect_list(struct("start", "rule", "end", kind, "verdict")).alias(
        "found"
    )
    with scratch_scope(docs.sparkSession) as retain:
        candidates = store(_candidates(rows, ownership))
        classified = skew_join_with_counts(
            candidates, store(_compute_prevalence(candidates, ownership)), "value_hash"
        )
        is_high_confidence = col("rule") < len(HIGH_CONFIDENCE_RULES)
        reported = classified.filter(is_high_confidence | (col("verdict") == "live"))
        findings_by_row = retain(store(reported.groupBy("row_id").agg(findings_agg)))
    findings = coalesce(sort_array("found"), array().cast(f"ARRAY<{_FINDING_SCHEMA}>"))
    return rows.join(findings_by_row, "row_id", "left").select(
        "doc", findings.alias("findings")
    )


def _candidates(rows: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per match, with its offsets and the hash of its value.

    Spark does not expose match offsets, so they come from a running sum of match and gap lengths.
    """
    text = null_to_empty("doc.text")
    matches = rows.select(
        "row_id",
        col("doc")[ownership.owner].alias("owner"),
        col("doc")[ownership.repository].alias("repository"),
        inline(
            concat(
                *[
                    _find_rule_matches(text, rule_index)
                    for rule_index in range(len(RULES))
                ]
            )
        ),
    )
    cumulative_window = Window.partitionBy("row_id", "rule").orderBy("place")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    )
    return with_offsets.filter("long_enough").select(
        "row_id",
        "owner",
        "repository",
        "rule",
        (col("end") - col("length")).alias("start"),
        "end",
        "value_hash",
        "looks_random",
    )


def _find_rule_matches(text: Column, rule_index: int) -> Column:
    """Return all matches of one rule, including too-short ones, which are needed to compute offsets."""
    rule = RULES[rule_index]

    def to_match_struct(entry: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("place"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            (F.length(entry["value"]) >= rule.min_length).alias("long_enough"),
            sha2(entry["value"], 256).alias("value_hash"),
            _looks_random(entry["value"]).alias("looks_random"),
        )

    def with_gaps(matches: Column) -> Column:
        values = regexp_extract_all(text, lit(rule.pattern), rule.value_group)
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        entries = arrays_zip(
            matches.alias("match"), values.alias("value"), gaps.alias("gap")
        )
        return when(size(matches) > 0, transform(entries, to_match_struct)).otherwise(
            array()
        )

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), with_gaps)


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike(r"\d|.[A-Z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _compute_prevalence(candidates: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Aggregate by repository, then by owner, then by value, so that no stage has a hot key."""
    total_rows = F.sum("n_rows").alias("n_rows")
    value_columns = ["value_hash", "looks_random"]
    repository_counts = candidates.groupBy(*value_columns, "owner", "repository").agg(
        count("*").alias("n_rows")
    )
    owner_counts = repository_counts.groupBy(*value_columns, "owner").agg(
        total_rows, count("*").alias("n_repositories")
    )
    value_counts = owner_counts.groupBy(*value_columns).agg(
        total_rows,
        F.sum("n_repositories").alias("n_repositories"),
        count("*").alias("n_owners"),
    )
    return value_counts.withColumn("verdict", ownership.verdict()).drop("looks_random")


def _mask_findings(text: Column, findings: Column) -> Column:
    """Return ``text`` with its findings replaced by ``MASK``.

    With starts and ends sorted independently, the unmasked text lies exactly between each end and
    the next start. The text is sliced as a character array to avoid a linear scan to each offset.
    """
    ends = array_prepend(sort_array(findings["end"]), lit(0).cast("long"))
    starts = array_append(findings["start"], F.length(text).cast("long"))
    gaps = F.filter(
        arrays_zip(ends.alias("first"), starts.alias("stop")),
        lambda gap: gap["first"] <= gap["stop"],
    )

    def extract_unmasked_segments(characters: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            start = gap["first"] + 1
            length = gap["stop"] - gap["first"]
            return array_join(
                F.slice(characters, start.cast("int"), length.cast("int")), ""
            )

        return transform(gaps, extract_segment)

    return array_join(bind_once(split(text, ""), extract_unmasked_segments), MASK)
