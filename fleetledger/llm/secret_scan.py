"""Credential detection using known patterns and tokenizer compression ratio.

A vocabulary trained on ordinary text encodes words in tokens of three or more characters, but
needs a token for every one or two characters of a random string.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fleetledger.llm.documents import temp_column_name, sanitize_text, expand_struct
from fleetledger.llm.tasks import map_values, distribute_file
from fleetledger.llm.vocabulary import WORD_PATTERN

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"
Span = tuple[str, int, int, int]

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 12
_BARE_KEYS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Allowlist of high-entropy formats that are meant to be public.
_PUBLIC = re.compile(
    r"""
      (0x)? ([0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64})  # MD5 to SHA-256
    | [0-9a-f]{96} | [0-9a-f]{128}                                       # SHA-384, SHA-512
    | (md5 | sha1 | sha256 | sha384 | sha512) - .+                       # integrity attribute
    | (.*[-_/])? [0-9a-f]{8} (-[0-9a-f]{4}){3} - [0-9a-f]{12} (/.*)?     # UUID, also in a path
    | (?-i: [0-7][0-9A-HJKMNP-TV-Z]{25})                                 # ULID
    | (?-i: Qm[1-9A-HJ-NP-Za-km-z]{44})                                  # content address
    """,
    re.IGNORECASE | re.VERBOSE,
)
# Labels that mark the following value as a digest, identifier or embedded file, in any format.
_PUBLIC_LABEL = re.compile(
    r"""
    ( (?<![a-z]) (md5 | sha-?\d+ | checksum | digest | commit | etag | [gu]uid) (sum)?
    | (request | trace | span | order | build) [-_\x20]? id
    | ;base64
    ) [\x20"':=,]{1,4} \Z
    """,
    re.IGNORECASE | re.VERBOSE,
)
_LABEL_CHARS = 20
# One segment of an identifier or path: a word, camelCase phrase, number, date or serial number.
_NAME_PART = re.compile(
    r"([A-Z]++|[A-Z]?[a-z]*+([A-Z]{1,5}[a-z]{2,}+)*+)\d*+|\d++(T\d++)?[A-Za-z]{0,2}"
)
_NAME_SEPARATOR = re.compile("[-_/+=]")
# A single-case run this long is enough for the token count to distinguish a word from a key.
_LONG_LETTER_RUN = re.compile("[a-z]{32}|[A-Z]{32}")


def find_secrets(
    docs: DataFrame,
    ranks_file: str,
    min_chars: int = 20,
    max_chars_per_token: float = 1.9,
    mask: str | None = None,
) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start``, ``end`` and ``value_start``, sorted by start.

    Offsets are in code points, and ends are exclusive. Spans of different kinds may overlap:

    - ``assign``: a password, secret, token or API key assigned a value of 12 or more characters.
      The span begins at the name, and ``value_start`` at the value.
    - ``access``: a cloud access key id.
    - ``hex``: 16 or more lower-case hexadecimal digits.
    - ``random``: any other string of ``min_chars`` or more Base64 characters with at most
      ``max_chars_per_token`` under the tiktoken vocabulary in ``ranks_file``, unless its format or
      a preceding label, such as ``sha256:``, marks it as a digest or an identifier.

    Null or empty text has no spans. If ``mask`` is set, it replaces each secret value in ``text``,
    merging overlaps. Offsets still refer to the original text, and text without spans is unchanged.
    """
    ranks_name = distribute_file(
        docs.sparkSession, Path(ranks_file).read_bytes(), ".tiktoken"
    )
    candidate_pattern = re.compile(f"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}")

    def scan_and_redact(text: str) -> tuple[list[Span], str | None]:
        spans = _scan(ranks_name, candidate_pattern, max_chars_per_token, text)
        return spans, _redact(text, spans, mask) if spans and mask is not None else None

    redacted_col = temp_column_name()
    schema = f"struct<secrets: {_SPANS_SCHEMA}, {redacted_col}: string>"
    scanned = expand_struct(docs, map_values(scan_and_redact, sanitize_text(), schema))
    return scanned.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def _redact(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan(
    ranks_name: str, pattern: re.Pattern, max_chars_per_token: float, text: str
) -> list[Span]:
    spans = list(_find_pattern_spans(text))
    matched_ranges = {(value_start, end) for _, _, end, value_start in spans}
    for match in pattern.finditer(text):
        if match.span() in matched_ranges or _is_allowlisted(match):
            continue
        if len(match[0]) <= max_chars_per_token * _count_tokens(ranks_name, match[0]):
            spans.append((RANDOM_KIND, *match.span(), match.start()))
    return sorted(spans, key=lambda span: span[1])


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span(), match.start(2)
    for kind, pattern in _BARE_KEYS.items():
        for match in pattern.finditer(text):
            yield kind, *match.span(), match.start()


def _is_allowlisted(match: re.Match) -> bool:
    label = _PUBLIC_LABEL.search(
        match.string, max(match.start() - _LABEL_CHARS, 0), match.start()
    )
    return bool(label or _PUBLIC.fullmatch(match[0])) or _is_identifier(match[0])


def _is_identifier(text: str) -> bool:
    parts = _NAME_SEPARATOR.split(text)
    return all(map(_NAME_PART.fullmatch, parts)) and not _LONG_LETTER_RUN.search(text)


def _count_tokens(ranks_name: str, text: str, chunk_size: int = 1024) -> int:
    """Count tokens in chunks, because BPE merging is quadratic in the length of a single word."""
    encode = _load_encoding(ranks_name).encode_ordinary
    return sum(
        len(encode(text[i : i + chunk_size])) for i in range(0, len(text), chunk_size)
    )


@lru_cache(maxsize=2)
def _load_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(SparkFiles.get(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
