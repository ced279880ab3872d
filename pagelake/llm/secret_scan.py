"""Detect credentials and distinguish leaks from examples by their distribution across the corpus.

A tutorial key appears under many unrelated owners, whereas a leaked key is confined to one owner,
however many of their repositories contain it. Only native Spark expressions are used. Each secret
is hashed in the task that reads it, so the extracted value is never shuffled or persisted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.documents import (
    document_key,
    aggregate_for_skew_join,
    join_document_results,
)
from pagelake.workspace import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex that captures the secret in ``group``. Texts without ``marker`` are skipped."""

    name: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 0


# Generic patterns shared by many credential types.
GENERIC_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Credential formats documented by a provider or a standard.
KNOWN_FORMAT_PATTERNS = (
    SecretPattern("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}", "_"),
    SecretPattern("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretPattern("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretPattern("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretPattern("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretPattern("npm", r"\bnpm_[A-Za-z0-9]{36}", "npm_"),
    SecretPattern("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", ".eyJ"),
    SecretPattern("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", "Bearer ", group=1),
    SecretPattern(
        "url_password", r"(?<=://)[^\s:/@]++:([^\s/@]{6,}+)(?=@)", "://", group=1
    ),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,}+)"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "PRIVATE KEY-----",
        group=1,
    ),
)

# Substrings common in placeholder values.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|123456"
)


@dataclass(frozen=True)
class SecretRules:
    """Patterns to scan for and thresholds for classifying the matches."""

    kinds: tuple[SecretPattern, ...] = GENERIC_PATTERNS + KNOWN_FORMAT_PATTERNS
    example_owners: int = 3
    example_repositories: int = 5
    min_distinct_chars: int = 6


def find_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    rules: SecretRules = SecretRules(),
) -> DataFrame:
    """Add ``secrets``: each pattern's leftmost non-overlapping matches, sorted by start, then rule.

    ``repository`` and ``owner`` are column names. Each match has its ``kind``; ``start`` and
    exclusive ``end`` offsets in code points; the SHA-256 ``fingerprint`` of the value; that value's
    corpus-wide distinct counts ``n_owners`` and ``n_repositories``; and a ``verdict``. The verdict
    is ``example`` if the value is widely copied, otherwise ``placeholder`` if it does not look
    random, otherwise ``live``.

    Null owners count as one owner, and an owner's null repositories count as one repository.
    Duplicate rows are counted once. Null or empty text produces an empty array.
    """
    candidates = materialize(_find_candidates(documents, repository, owner, rules))
    distinct_locations = candidates.select(
        "fingerprint", "owner", "repository"
    ).distinct()
    fingerprint_counts = aggregate_for_skew_join(
        distinct_locations.groupBy("fingerprint", "owner").count(),
        "fingerprint",
        F.count("*").alias("n_owners"),
        F.sum("count").alias("n_repositories"),
    )
    is_example = (F.col("n_owners") >= rules.example_owners) & (
        F.col("n_repositories") >= rules.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("looks_random"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    secret = F.struct(
        F.lit([pattern.name for pattern in rules.kinds])[F.col("rule")].alias("kind"),
        *("start", "end", "fingerprint", "n_owners", "n_repositories"),
        verdict.alias("verdict"),
    )
    sorted_secrets = F.sort_array(
        F.collect_set(F.struct("start", "rule", secret.alias("secret")))
    )
    by_document = candidates.join(fingerprint_counts, "fingerprint").groupBy("key")
    document_secrets = by_document.agg(sorted_secrets["secret"].alias("secrets"))
    return join_document_results(documents, document_secrets).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def _find_candidates(
    documents: DataFrame, repository: str, owner: str, rules: SecretRules
) -> DataFrame:
    """Return one row per regex match.

    Spark does not return match offsets, so they come from a running sum of gap and match lengths.
    """
    partition_cols = ["key", "repository", "owner", "rule"]
    searches = F.array(
        *(
            _build_search_struct(rule_index, pattern)
            for rule_index, pattern in enumerate(rules.kinds)
        )
    )
    matched_documents = documents.select(
        document_key().alias("key"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        "text",
        F.inline(F.filter(searches, lambda search: F.size(search["values"]) > 0)),
    )
    match_parts = F.arrays_zip(
        F.split("text", F.col("pattern")).alias("gap"),
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("match"),
        F.col("values").alias("value"),
    )
    value = F.col("piece.value")
    looks_random = ~value.rlike(_PLACEHOLDER_PATTERN) & (
        F.size(F.array_distinct(F.split(value, ""))) >= rules.min_distinct_chars
    )
    matches = (
        matched_documents.select(
            *partition_cols,
            "min_length",
            F.posexplode(match_parts).alias("number", "piece"),
        )
        .filter(value.isNotNull())
        .select(
            *partition_cols,
            "number",
            F.length("piece.gap").alias("gap"),
            F.length("piece.match").alias("length"),
            (F.length(value) >= F.col("min_length")).alias("long_enough"),
            F.sha2(value, 256).alias("fingerprint"),
            looks_random.alias("looks_random"),
        )
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(partition_cols).orderBy("number")
    )
    return (
        matches.withColumns({"start": end_offset - F.col("length"), "end": end_offset})
        .filter("long_enough")
        .select(*partition_cols, "start", "end", "fingerprint", "looks_random")
    )


def _build_search_struct(rule_index: int, secret_pattern: SecretPattern) -> Column:
    values = F.regexp_extract_all(
        "text", F.lit(secret_pattern.pattern), secret_pattern.group
    )
    return F.struct(
        F.lit(rule_index).alias("rule"),
        F.lit(secret_pattern.pattern).alias("pattern"),
        F.lit(secret_pattern.min_length).alias("min_length"),
        F.when(F.col("text").contains(secret_pattern.marker), values).alias("values"),
    )
