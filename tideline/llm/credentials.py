"""Detect secrets and link the identifier, secret and endpoint that make up a credential.

Uses only built-in Spark SQL functions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tideline.functions.columns import any_of, column, let
from tideline.llm.spread import with_row_ids
from tideline.llm.texts import passthrough_columns, sanitize_text
from tideline.session import checkpoint_df


@dataclass(frozen=True)
class CredentialPattern:
    """A regex rule for one credential component, using leftmost, non-overlapping matches.

    The value comes from capture group ``group``, which must end the match and satisfy the ``shape``
    regex. A ``weak`` match is not reported on its own. If ``marks`` is set, every match contains one
    of those substrings, so they are used as a prefilter to skip the regex search.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    shape: str = ""
    weak: bool = True
    marks: tuple[str, ...] = ()


def _make_assignment_pattern(
    kind: str, role: str, key_regex: str, value_regex: str, **options
) -> CredentialPattern:
    pattern = rf"""(?i)({key_regex})["']?\x20*[:=]\x20*["']?({value_regex})"""
    return CredentialPattern(kind, role, pattern, group=2, marks=(":", "="), **options)


SECRET_NAMES = "password|passwd|secret|token|api_?key"
KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"
STRONG_PATTERNS = (
    _make_assignment_pattern(
        "assign",
        "secret",
        SECRET_NAMES,
        f"{KEY_CHARACTER}+",
        shape="^.{12}",
        weak=False,
    ),
    CredentialPattern(
        "access", "identifier", "AKIA[A-Z0-9]{14,}", weak=False, marks=("AKIA",)
    ),
    CredentialPattern("hex", "secret", "[0-9a-f]{16,}", weak=False),
)
WEAK_PATTERNS = (
    _make_assignment_pattern(
        "password",
        "secret",
        rf"{SECRET_NAMES}|\bpwd|\bpass",
        r"""[^\s"',;&]{4,}""",
        shape=f"^(?!{KEY_CHARACTER}{{12}})(?![$<{{%])",
    ),
    CredentialPattern(
        "bare_key",
        "secret",
        "[A-Za-z0-9+/_-]{32,}+={0,2}",
        shape="^(?!/)(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "url_password",
        "secret",
        r"://[^\s/:@]++:([^\s/@]++)(?=@)",
        group=1,
        marks=("://",),
    ),
    CredentialPattern(
        "session_id", "identifier", r"\bASIA[A-Z0-9]{16}\b", marks=("ASIA",)
    ),
    _make_assignment_pattern(
        "account",
        "identifier",
        "user(?:_?name|_?id)?|login|(?:client|account|app|key)_?s?id",
        "[A-Za-z0-9_.@-]{3,}",
    ),
    CredentialPattern(
        "url", "endpoint", r"""\b[a-z][a-z0-9+:]{1,24}://[^\s"'<>]+""", marks=("://",)
    ),
    _make_assignment_pattern(
        "host",
        "endpoint",
        "host(?:name)?|server|endpoint",
        "[a-z0-9.-]{3,}+(?::[0-9]+)?(?!://)",
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends at an empty line, a "---" line or a "[section]" line.
SCOPE_END = CredentialPattern(
    "scope_end", "", r"\n[\x20\t]*+(?:-{3,}+|\[[^\]\n]*+\])?[\x20\t\r]*+(?=\n)"
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``keep`` columns and ``findings``, sorted by start, then pattern order.

    Each finding has a ``kind``, ``role``, ``start`` and ``end`` (code points, end exclusive),
    ``value`` and ``scope``. Its ``linked_roles`` lists the other roles in the same scope within
    ``reach`` characters. Strong matches are always reported. A weak secret must be linked to an
    identifier or endpoint, and a weak identifier or endpoint must be linked to a secret.

    Null and empty texts have no findings, and long texts are never truncated. Duplicate rows and
    null IDs are scanned independently. Empty input returns no rows. ``findings`` replaces a
    ``keep`` column of the same name.
    """
    keep_cols = passthrough_columns(keep, ["findings"])
    aliases = [f"_{i}" for i in range(len(keep_cols))]
    matches = let(
        sanitize_text(text), lambda content: _find_all_matches(content, patterns)
    )
    scanned = with_row_ids(
        docs.select(*map(column, keep_cols), matches).toDF(*aliases, "matches")
    )

    linked = _link_nearby_matches(checkpoint_df(_locate_matches(scanned)), reach)
    has_required_link = when(
        col("role") == "secret", size("linked_roles") > 0
    ).otherwise(array_contains("linked_roles", "secret"))
    finding = struct(
        "kind", "role", "start", "end", "value", "scope", "weak", "linked_roles"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "part", finding.alias("finding")))
    )
    doc_findings = (
        linked.filter(~col("weak") | has_required_link)
        .groupBy("_row")
        .agg(sorted_findings.alias("found"))
    )
    findings = coalesce("found.finding", array())
    return (
        scanned.join(doc_findings, "_row", "left")
        .select(*aliases, findings)
        .toDF(*keep_cols, "findings")
    )


def _find_all_matches(text: Column, patterns: Sequence[CredentialPattern]) -> Column:
    all_matches = concat(
        *[_find_pattern_matches(text, rule, i) for i, rule in enumerate(patterns)]
    )
    scope_ends = _find_pattern_matches(text, SCOPE_END, len(patterns))
    return let(
        all_matches,
        lambda matches: when(size(matches) > 0, concat(matches, scope_ends)),
    )


def _find_pattern_matches(
    text: Column, rule: CredentialPattern, rule_index: int
) -> Column:
    """Return a rule's matches, each with its end offset relative to the end of the previous match."""
    pattern = lit(rule.pattern)

    def build_match_struct(match: Column, match_index: Column, gaps: Column) -> Column:
        return struct(
            lit(rule_index).alias("part"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.weak).alias("weak"),
            match_index.alias("number"),
            (length(gaps[match_index]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("length"),
            when(match["value"].rlike(rule.shape), match["value"]).alias("value"),
        )

    def build_match_array(full_matches: Column) -> Column:
        values = (
            regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        pairs = arrays_zip(full_matches, values).cast(
            "array<struct<whole:string,value:string>>"
        )
        match_structs = let(
            split(text, rule.pattern),
            lambda gaps: transform(
                pairs, lambda match, i: build_match_struct(match, i, gaps)
            ),
        )
        return when(size(full_matches) > 0, match_structs)

    passes_prefilter = any_of(text.contains(marker) for marker in rule.marks or ("",))
    matches = let(regexp_extract_all(text, pattern, 0), build_match_array)
    return coalesce(when(passes_prefilter, matches), array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match that satisfies its ``shape`` regex, with its offsets and scope ID."""
    doc_window = Window.partitionBy("_row").orderBy("start")
    pattern_window = Window.partitionBy("_row", "part").orderBy("number")
    is_scope_end = col("kind") == SCOPE_END.kind
    return (
        scanned.select("_row", inline("matches"))
        .repartition("_row")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(~is_scope_end & col("value").isNotNull())
        .drop("number", "advance", "length")
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_roles`` using a range join with bins of ``reach`` characters.

    A match's search range is wider than a bin, so it overlaps one of a role's matches in a bin
    exactly when it overlaps their combined extent. Each match therefore joins only a few rows,
    regardless of match density.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        bin_size = max(reach, 1)
        return explode(sequence(floor(start / bin_size), floor(end / bin_size)))

    start, end = col("start"), col("end")
    extents = (
        matches.withColumn("cell", explode_bins(start, end))
        .groupBy("_row", "scope", "cell", col("role").alias("other_role"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    is_nearby = (col("first") <= end + reach) & (col("last") >= start - reach)
    linked_role = when(
        is_nearby & (col("other_role") != col("role")), col("other_role")
    )
    linked_roles_df = (
        matches.select("_row", "scope", "part", "role", "start", "end")
        .withColumn("cell", explode_bins(start - reach, end + reach))
        .join(extents, ["_row", "scope", "cell"])
        .groupBy("_row", "part", "start")
        .agg(sort_array(collect_set(linked_role)).alias("linked_roles"))
    )
    return matches.join(linked_roles_df, ["_row", "part", "start"])
