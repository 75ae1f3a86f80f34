"""Secret detection using three fixed patterns, plus a token-efficiency test for other random strings.

A BPE vocabulary encodes words and identifiers at three or more characters per token, but random strings at fewer than
two. Long strings with such low token efficiency are reported, unless they are formatted like a digest or an identifier.
Single-case letter sequences always look like identifiers, so they are classified by token efficiency alone. No shuffle
is required.
"""

import base64
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from seedcast.llm.corpus import apply_text_udf, sanitize_text
from seedcast.llm.vocabularies import BYTE_RANKS, read_vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 8
# One pattern per kind of secret, in tie-breaking order for spans. Patterns must be valid in both Python and RE2.
_CANDIDATE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (0x)?([0-9a-fA-F]{8}){4,16}                               # MD5, SHA-1 and SHA-2 digests
    | (md5|sha1|sha256|sha384|sha512)-.*                        # subresource integrity
    | .*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}.*    # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                               # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                # content identifier
    """,
    re.VERBOSE,
)
# One segment of a path or snake_case name: a word, an acronym or camelCase words, with an optional numeric suffix.
_NAME_PART = re.compile(r"([A-Z]+|[a-z]*([A-Z][a-z]{2,})*)[0-9]*")
# A single-case segment. Minimum lengths apply because one or two letters tokenize poorly even in a real identifier,
# and a few short segments may do so by chance.
_ONE_CASE_PART = re.compile(r"([a-z]{3,}|[A-Z]{3,})[0-9]*")
MIN_ONE_CASE_LETTERS = 15
_ALLOWLIST_LABEL_PATTERN = re.compile(
    r"(md5|sha-?\d+|checksum|digest|etag|commit|base64,)\W{0,4}$", re.IGNORECASE
)
_LABEL_LOOKBEHIND = 16
# The regex that the rank files' vocabularies use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class SecretScanner:
    """Scans batches of texts for secrets within a task."""

    def __init__(self, rank_file: bytes, max_chars_per_token: float):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secrets",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._max_chars_per_token = max_chars_per_token

    def _tokenize_badly(self, strings: list[str]) -> bool:
        n_tokens = sum(
            len(self._encoding.encode_ordinary(string)) for string in strings
        )
        return sum(map(len, strings)) < self._max_chars_per_token * n_tokens

    def _is_random(self, match: re.Match) -> bool:
        candidate = match[0].rstrip("=")
        label_start = max(match.start() - _LABEL_LOOKBEHIND, 0)
        if _ALLOWLIST_PATTERN.fullmatch(candidate) or _ALLOWLIST_LABEL_PATTERN.search(
            match.string, label_start, match.start()
        ):
            return False
        parts = re.split("[+/_-]", candidate)
        if not all(map(_NAME_PART.fullmatch, parts)):
            return self._tokenize_badly([candidate])
        letter_runs = [
            part_match[1]
            for part_match in map(_ONE_CASE_PART.fullmatch, parts)
            if part_match
        ]
        # The vocabulary has few uppercase words, so lowercase possible constant names before tokenizing.
        letter_runs = (
            [run.lower() for run in letter_runs] if "_" in candidate else letter_runs
        )
        return sum(
            map(len, letter_runs)
        ) >= MIN_ONE_CASE_LETTERS and self._tokenize_badly(letter_runs)

    def _is_secret(self, kind: str, match: re.Match) -> bool:
        if kind == "assign":
            return len(match[2]) >= MIN_ASSIGNED_LENGTH
        return kind != "random" or self._is_random(match)

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return (kind, start, end) for the secrets in each text. RE2 prefilters to the few texts with a candidate."""
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
                spans_by_row[row] += [
                    (kind, *match.span())
                    for match in matches
                    if self._is_secret(kind, match)
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def scan(
    docs: DataFrame, ranks_path: str | None = None, max_chars_per_token: float = 1.9
) -> DataFrame:
    """Scan each document's full text and return `doc_id` and `spans`, the `kind`, `start` and `end` of each secret.

    Kinds are `assign` (a keyword assigned a value of eight or more characters; the span covers both), `access`
    (an access key id), `hex` (32 or more hex digits) and `random`. Offsets are in code points and `end` is exclusive.
    Spans are sorted by start, then by kind in the order above; spans of different kinds may overlap. Null or empty
    text yields no spans. Null and duplicate `doc_id` values pass through.
    """
    rank_file = read_vocabulary(ranks_path, BYTE_RANKS)

    def make_scan_fn() -> Callable[[pa.Array], pa.Array]:
        scanner = SecretScanner(rank_file, max_chars_per_token)
        return lambda texts: pa.array(scanner.spans(texts), pa.list_(_SPAN))

    spans = apply_text_udf(
        make_scan_fn,
        "array<struct<kind: string, start: bigint, end: bigint>>",
        sanitize_text(),
    )
    return docs.select("doc_id", spans.alias("spans"))
