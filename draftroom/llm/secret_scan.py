"""Detect and redact credentials in text.

Three kinds of finding come from fixed regex patterns. A fourth, `novel`, detects keys in any
format: strings that appear in a sensitive context and that a primed compressor cannot compress.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from draftroom.llm.batches import cache_per_worker
from draftroom.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from draftroom.llm.novelty import IDENTIFIER_WORDS, NoveltyScorer

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# Substrings of names that typically hold credentials, and prefixes of well-known token formats.
_SENSITIVE_NAMES = (
    "auth|bearer|cookie|cred|key|pass|private|pwd|salt|secret|session|sig|token"
)
_TOKEN_PREFIXES = (
    "gh[opsur]_|github_pat_|glpat-|xox[abpsr]-|[sr]k_(?:live|test)_|sk-|AIza|eyJ"
)

_TOKEN = r"[A-Za-z0-9+/_~-][A-Za-z0-9+/_.~!@#$%^*-]*[A-Za-z0-9+/_~!#$%*-]=*"

_SENSITIVE_NAME_PATTERN = rf"(?i:{_SENSITIVE_NAMES})[\w.-]{{0,32}}"

# The syntax between a name and a string literal: an assignment (optionally with a type annotation
# or to an XML value attribute), a call's opening parenthesis, or the comma after a quoted name.
_ASSIGNMENT_PATTERN = (
    r"""(?:["'\]]{0,2}(?:: *\w{1,32}| value)?[ \t]*(?:=>|:=|[:=])|\(|["'],)\s*"""
)

# The start of a line that sets a password in a shell script or a configuration file.
_CONFIG_KEY_PATTERN = (
    r"(?m)^[ \t]*(?:export +)?[\w.-]{0,32}?(?i:pass|pwd|secret)[\w.-]{0,32} ?[:=] ?"
)

# Values that are quoted or indirect: a variable, template, URL or function call.
_INDIRECT_VALUE_PATTERN = (
    r"""[bfru]?["'`]|[$%<{\[(]|\w+://|[\w.]+[(\[]\S*[)\]][,;]?[ \t\r]*$|[\w.]+\(\r?$"""
)

# Patterns for sensitive contexts. The last capture group of each is the candidate secret.
_CONTEXT_PATTERNS = (
    rf"""{_SENSITIVE_NAME_PATTERN}{_ASSIGNMENT_PATTERN}(?=[bru]?["'`]([^\s"'`]+)["'`])""",
    rf"{_CONFIG_KEY_PATTERN}(?!{_INDIRECT_VALUE_PATTERN})(\S*[^\s.,;])[.,;]?[ \t\r]*$",
    rf"""{_SENSITIVE_NAME_PATTERN}["'\]]{{0,2}}[ \t]*(?:=>|:=|[:=>])[ \t]*["']?({_TOKEN})""",
    rf"""\b(?i:bearer|basic|credentials?|key|password|secret|token)(?: is)? +["']?({_TOKEN})""",
    r"://[^\s:/@]{1,64}:([^\s/@]+)@",
    rf"\b((?:{_TOKEN_PREFIXES}){_TOKEN})",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)",
)

# Every pattern above except `hex` requires one of these lowercase substrings. Most texts have none.
_PREFILTER_KEYWORDS = (
    *_SENSITIVE_NAMES.split("|"),
    *("basic", "://", "_", "glpat-", "xox", "sk-", "aiza", "eyj", "akia"),
)

# Unquoted plain words and dotted names are treated as prose or code, not as secret values.
_WORD = "(?:[A-Z]?[a-z]{1,20}|[A-Z]{1,20})"
_BARE_WORDS = re.compile(rf"""(?<!["'`]){_WORD}(?:[-_./]{_WORD})*[.!#$%*]*""")

# A sensitive keyword that precedes a value in the same sentence.
_SENSITIVE_PREFIX = re.compile(
    rf"(?i:(?:{_SENSITIVE_NAMES})(?:word|wd|phrase|ential|nature|ori[sz]ation)?s?)(?![a-z])"
    r"(?:[^.!?]|[.!?](?!\s))*\Z"
)
_CONTEXT_LENGTH = 48

_RESULT_SCHEMA = "secrets array<struct<kind string, start long, end long, novelty double>>, redacted string"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


def scan_secrets(
    documents: DataFrame,
    *,
    marker: str | None = None,
    redact_bare_hex: bool = True,
    whole_matches: bool = False,
    min_length: int = 12,
    min_novelty: float = 0.88,
    identifiers: Iterable[str] = IDENTIFIER_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column with all findings in the text, sorted by start, then `KINDS` order.

    Each finding has a `kind`, a `start` and an exclusive `end` in code points, and a `novelty`
    score. All pattern matches are reported, leftmost first and non-overlapping within a kind. A
    candidate they do not cover is reported as `novel` if it meets `min_length` and `min_novelty`.

    Null or empty text has no findings and is left unchanged. Rows are scanned independently and
    keep their columns, except that an existing `secrets` column is overwritten. Empty input
    produces empty output. Does not shuffle.

    Args:
        marker: If set, replaces each finding in the text. Overlapping findings share one marker.
        redact_bare_hex: Whether to also redact `hex` findings with no sensitive keyword shortly
            before them. These are often harmless, such as a commit hash or the digits of pi.
        whole_matches: Whether an `assign` finding spans the full match, starting at the name,
            instead of just the value.
        identifiers: Words that occur in harmless identifiers. Extend with words from your codebase.
    """
    scanner_args = (list(identifiers), min_length, min_novelty)
    get_scanner = cache_per_worker(documents.sparkSession, SecretScanner, *scanner_args)

    def scan_text(text: str) -> tuple[list[Finding], str | None]:
        findings = get_scanner().findings(text, whole_matches)
        to_redact = [
            f for f in findings if redact_bare_hex or not _is_bare_hex(text, f)
        ]
        should_redact = to_redact and marker is not None
        return findings, (
            _redact_findings(text, to_redact, marker) if should_redact else None
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], result_type)

    result_type = to_arrow_type(scan.returnType)
    result_col = unique_column_name(documents, "_outcome")
    scanned = with_struct_fields(
        documents, F.struct(scan(text_or_empty(text_column)).alias(result_col))
    )
    text = F.coalesce(F.col(result_col)["redacted"], text_column)
    return scanned.withColumns(
        {"secrets": F.col(result_col)["secrets"], text_column: text}
    ).drop(result_col)


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(self, identifiers: Iterable[str], min_length: int, min_novelty: float):
        self._meter = NoveltyScorer(identifiers)
        self._min_length = min_length
        self._min_novelty = min_novelty

    def findings(self, text: str, whole_matches: bool = False) -> list[Finding]:
        lower_text = text.lower()
        has_keyword = any(keyword in lower_text for keyword in _PREFILTER_KEYWORDS)
        findings, value_spans = [], []
        for kind in PATTERNS if has_keyword else ["hex"]:
            for match_start, start, end in _iter_matches(text, *PATTERNS[kind]):
                novelty = self._meter.novelty(text, start, end)
                findings.append(
                    Finding(kind, match_start if whole_matches else start, end, novelty)
                )
                value_spans.append((start, end))
        if has_keyword:
            findings += self._novel_findings(text, value_spans)
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _novel_findings(
        self, text: str, known_spans: list[tuple[int, int]]
    ) -> list[Finding]:
        covered, findings = bytearray(len(text)), []
        for start, end in known_spans:
            covered[start:end] = b"\1" * (end - start)
        for pattern in _CONTEXT_PATTERNS:
            for _, start, end in _iter_matches(text, pattern, self._min_length):
                if all(covered[start:end]) or _BARE_WORDS.fullmatch(text, start, end):
                    continue
                novelty = self._meter.novelty(text, start, end)
                if novelty >= self._min_novelty:
                    findings.append(Finding(NOVEL, start, end, novelty))
                    covered[start:end] = b"\1" * (end - start)
        return findings


def _is_bare_hex(text: str, finding: Finding) -> bool:
    context_span = max(0, finding.start - _CONTEXT_LENGTH), finding.start
    return finding.kind == "hex" and not _SENSITIVE_PREFIX.search(text, *context_span)


def _redact_findings(text: str, findings: list[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _iter_matches(
    text: str, pattern: str, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each match's start and last group's span, skipping groups shorter than `min_length`."""
    for match in re.finditer(pattern, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if end - start >= min_length:
            yield match.start(), start, end
