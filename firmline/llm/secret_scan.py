"""Detection and redaction of credentials in text.

Rules with required trigrams run only on candidate documents from the trigram index; other rules run on every
document. All logic uses native column expressions, with no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.arrays import let, prefix_sums
from firmline.llm.frames import broadcast_if_small
from firmline.llm.trigrams import (
    MATCH_ALL,
    bit_of,
    block_of,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from firmline.sources.scratch import materialise

PLACEHOLDER = "[REDACTED]"
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A Java regular expression that detects one `kind` of secret. It must not match an empty string.

    Matches are found left to right without overlap. The secret is the capture group `group`, which must end where the
    match ends; use a lookahead for trailing context. Secrets shorter than `min_length` are dropped, and their matches
    are not rescanned. The span covers the secret, or the entire match if `whole_match` is set (for example, an
    assignment including its variable name).
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to sensitive variable names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Other credentials with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer ((?=[A-Za-z._~+/-]*+[0-9])[\w.~+/-]+=*)", 1, 24),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array of spans, each with a `kind`, sorted by `start` and then `rule` (the index into `rules`).

    Offsets are zero-based code points, and `end` is exclusive. Spans from different rules may overlap. Null or empty
    texts have no spans, duplicate rows are preserved, and an existing `secrets` column is replaced. `index` is the
    stored output of `build_trigram_index` for these documents; if omitted, the required postings are built first.
    """
    findings = _find_secrets(documents, rules, index)
    return findings.select(
        F.col("row").withField("secrets", F.col("secrets")).alias("row")
    ).select("row.*")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each contiguous range of secrets in `text` with `placeholder`. Other texts and nulls are unchanged."""
    findings = _find_secrets(documents, rules, index)
    text = F.col("row.text")
    redacted = let(
        F.col("secrets"),
        lambda spans: F.when(
            F.size(spans) > 0, _redact_spans(text, spans, placeholder)
        ),
    )
    return findings.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def _find_secrets(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document's `secrets`, with its input columns nested in a `row` struct to avoid name collisions."""
    rule_queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    postings = build_trigram_index(documents) if index is None else index
    candidate_blocks = materialise(
        search_index(postings, list(rule_queries.values())), "candidates"
    )
    rows = documents.select(
        F.struct("*").alias("row"), block_of(F.col("doc_id")).alias("block")
    )
    rows = rows.join(
        broadcast_if_small(candidate_blocks, 16 + 8 * len(rule_queries)),
        "block",
        "left",
    )
    empty_spans = F.array().cast(_SPANS_TYPE)

    def apply_rule(rule_idx: int, rule: Rule) -> Column:
        spans = _match_spans(F.col("row.text"), rule_idx, rule)
        if rule in rule_queries:
            candidate_bitmap = F.col("candidates")[list(rule_queries).index(rule)]
            spans = F.when(
                candidate_bitmap.bitwiseAND(bit_of(F.col("row.doc_id"))) != 0, spans
            )
        return F.coalesce(spans, empty_spans)

    secrets = F.concat(
        empty_spans,
        *(apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules)),
    )
    return rows.select("row", F.sort_array(secrets).alias("secrets"))


def _match_spans(text: Column, rule_idx: int, rule: Rule) -> Column:
    """Return a rule's spans, or null if it has no matches.

    Spark doesn't expose match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        if rule.whole_match:
            spans = F.zip_with(
                F.zip_with(ends, matches, build_span), secrets, null_if_too_short
            )
        else:
            spans = F.zip_with(
                ends,
                secrets,
                lambda end, secret: null_if_too_short(build_span(end, secret), secret),
            )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        )

    def null_if_too_short(span: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    def build_span(end: Column, matched_text: Column) -> Column:
        start = end - F.length(matched_text)
        fields = {
            "start": start,
            "rule": F.lit(rule_idx),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), compute_spans)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with `placeholder`, merging overlapping and adjacent ones.

    With starts and ends sorted independently, a gap exists if and only if an end precedes the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans.start, F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size(spans))
    )

    def extract_gap_text(characters: Column) -> Column:
        return F.transform(
            retained_gaps,
            lambda gap: F.concat_ws("", F.slice(characters, gap.start + 1, gap.size)),
        )

    # Slice a character array, because `substring` would rescan the text from the start for every gap.
    return F.concat_ws(placeholder, let(F.split(text, ""), extract_gap_text))
