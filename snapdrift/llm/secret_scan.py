"""Credential detection using three simple regex patterns and by decoding candidate keys.

Encoded candidates are reported only if their structure parses, which excludes checksums, images,
certificates and public keys. Each text is scanned in full by the task that reads it.
"""

import re
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapdrift.llm.batches import make_text_udf
from snapdrift.llm.key_formats import (
    HEAD_BYTES,
    declared_key_length,
    from_base64,
    is_signed_jwt,
    detect_private_key_format,
)

# Secret kinds reported without confirmation: (regex, capture group to check, its minimum length).
PATTERN_KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:[ \t]*\r?\n[ \t]*|(?:\\r)?\\n)"
# Base64 prefixes of a DER sequence that could be a key, and of an OpenSSH key file.
_KEY_PREFIX = rf"M[A-H]{_BASE64_CHAR}[Cw]|MI[G-Q]|b3Bl"
_KEY_START = re.compile(rf"(?={_KEY_PREFIX})(?:(?<![A-Za-z0-9])|(?<=\\[rnt]))")
# Splits a key into tokens: escaped whitespace, a key terminator, or a run of base64 characters.
_KEY_FRAGMENT = re.compile(rf"\\[rnt]|(=|-----)|((?:(?!-----){_BASE64_CHAR})++)")
_SYMBOL_RUN = re.compile(r"[+/_-]{1,3}")
_LINE = re.compile(r"[^\n]+")
_PADDING = re.compile(r"={0,2}")
_BASE64 = re.compile(
    rf"(?<![\\A-Za-z0-9]){_BASE64_CHAR}(?:{_LINE_BREAK}?{_BASE64_CHAR}){{39,}}+={{0,2}}"
)
_BASE64_LINE = re.compile(rf"(?<!\\){_BASE64_CHAR}++={{0,2}}")
_HEX = re.compile(rf"[0-9A-Fa-f]{{2}}(?::?{_LINE_BREAK}?[0-9A-Fa-f]{{2}}){{29,}}+")
_HEX_LINE = re.compile(r"[0-9A-Fa-f]{2}(?::?[0-9A-Fa-f]{2})*+")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{14,}+)\.[\w-]*+\.([\w-]{40,}+)", re.ASCII)

# Every finding contains a match for this, so Arrow can skip most texts far faster than Python.
_PREFILTER_PATTERN = (
    rf"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{{24}}|{_KEY_PREFIX}"
    rf"|(?:[A-Za-z0-9+/_:-]{_LINE_BREAK}?){{40}}"
)

Finding = tuple[str, int, int]

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confirmed": pa.bool_(),
        }
    )
)


def _iter_key_lines(text: str, start: int, skip_signs: bool) -> Iterator[re.Match]:
    """Yield base64 runs from `start`, ignoring separators, until padding or a PEM boundary.

    With `skip_signs`, runs such as `+` or `//` are treated as surrounding source code and skipped.
    """
    for fragment in _KEY_FRAGMENT.finditer(text, start):
        terminator, chars = fragment.groups()
        if terminator:
            return
        if chars and not (skip_signs and _SYMBOL_RUN.fullmatch(chars)):
            yield fragment


def _iter_base64_runs(text: str, start: int, end: int) -> Iterator[re.Match]:
    fragments = _KEY_FRAGMENT.finditer(text, start, end)
    return (
        match for match in fragments if match[2] and not _SYMBOL_RUN.fullmatch(match[2])
    )


def _iter_embedded_key_lines(text: str, start: int) -> Iterator[re.Match]:
    """Yield one base64 run per line for a key embedded in other text, as in logs and scripts.

    On each line, select the run with the same number of trailing runs as the key's first run.
    Only the last run may differ in width.
    """
    first_run = next(_iter_base64_runs(text, start, len(text)))
    width = len(first_run[0])
    if 3 * width // 4 < HEAD_BYTES:
        return
    yield first_run
    lines = (
        list(_iter_base64_runs(text, *line.span()))
        for line in _LINE.finditer(text, start)
    )
    _, *trailing_runs = next(lines)
    if any(len(run[0]) == width for run in trailing_runs):
        return
    for runs in takewhile(lambda runs: len(runs) > len(trailing_runs), lines):
        yield (run := runs[-1 - len(trailing_runs)])
        if len(run[0]) != width:
            return


def _parse_key_at(
    text: str, start: int, candidate_lines: Iterator[re.Match], is_exact: bool = False
) -> Finding | None:
    """Parse the key at `start`, consuming lines until its declared length is reached.

    Unless `is_exact` is set, the last line may extend past the end of the key.
    """
    lines, n_chars, expected_bytes = [], 0, HEAD_BYTES
    for line in candidate_lines:
        lines.append(line[0])
        n_chars += len(line[0])
        if 3 * n_chars // 4 < expected_bytes:
            continue
        data = from_base64("".join(lines))
        expected_bytes = declared_key_length(data)
        if 4 * expected_bytes > 3 * (len(text) - start):
            break
        if expected_bytes <= len(data):
            # Text following a truncated key matches neither the declared length nor the line width.
            is_aligned = all(len(other) >= len(line[0]) for other in lines)
            is_complete = expected_bytes == len(data) or (is_aligned and not is_exact)
            kind = (
                detect_private_key_format(data)
                if expected_bytes and is_complete
                else None
            )
            return (
                (kind, start, _PADDING.match(text, line.end()).end()) if kind else None
            )
    return None


def _find_base64_keys(text: str) -> Iterator[Finding]:
    pos = 0
    while match := _KEY_START.search(text, pos):
        start = match.start()
        finding = (
            _parse_key_at(
                text, start, _iter_embedded_key_lines(text, start), is_exact=True
            )
            or _parse_key_at(text, start, _iter_key_lines(text, start, skip_signs=True))
            or _parse_key_at(
                text, start, _iter_key_lines(text, start, skip_signs=False)
            )
        )
        if finding:
            yield finding
        pos = finding[2] if finding else start + 1


def _decode_hex(text: str) -> bytes:
    return bytes.fromhex("".join(_HEX_LINE.findall(text)).replace(":", ""))


def _iter_decoded_spans(
    run: re.Match, line_pattern: re.Pattern, decode: Callable[[str], bytes]
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the decoded bytes and span of a line-wrapped text or key, then of each remaining line.

    The total decoded output is shorter than the run, so recursive decoding terminates quickly.
    """
    lines = [line.span() for line in line_pattern.finditer(run.string, *run.span())]
    # The first and last lines may be words from the surrounding text.
    for payload_lines in (lines, lines[:-1], lines[1:], lines[1:-1]):
        if len(payload_lines) > 1:
            data = decode(run.string[payload_lines[0][0] : payload_lines[-1][1]])
            if data.isascii() or declared_key_length(data) == len(data):
                yield data, payload_lines[0][0], payload_lines[-1][1]
                lines = sorted({*lines} - {*payload_lines})
                break
    yield from ((decode(run.string[start:end]), start, end) for start, end in lines)


def _detect_secret_kind(data: bytes) -> str | None:
    """Return the kind of the first confirmed secret if `data` is ASCII text, such as a key file."""
    return (
        next((kind for kind, *_ in _confirmed(data.decode())), None)
        if data.isascii()
        else None
    )


def _confirmed(text: str) -> Iterator[Finding]:
    yield from _find_base64_keys(text)
    for run in _BASE64.finditer(text):
        for data, *span in _iter_decoded_spans(run, _BASE64_LINE, from_base64):
            if kind := _detect_secret_kind(data):
                yield kind, *span
    for run in _HEX.finditer(text):
        for data, *span in _iter_decoded_spans(run, _HEX_LINE, _decode_hex):
            if kind := _detect_secret_kind(data) or detect_private_key_format(data):
                yield kind, *span
    for match in _JWT.finditer(text):
        if is_signed_jwt(*match.groups()):
            yield "signed_token", *match.span()


def secrets_in(text: str) -> list[tuple[str, int, int, bool]]:
    """Return (kind, start, end, confirmed) for each finding in a text, sorted by start."""
    findings = [
        (kind, *match.span(), False)
        for kind, (pattern, group, min_length) in PATTERN_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    findings += [(*finding, True) for finding in _confirmed(text)]
    return sorted(findings, key=lambda finding: finding[1])


def scan_for_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end, confirmed) in code points, end exclusive.

    Unconfirmed findings are full matches of `PATTERN_KINDS`, leftmost and non-overlapping within
    each kind. Confirmed findings are private keys (PKCS #1, PKCS #8, SEC 1, DSA, OpenSSH) in base64
    or hex, and signed JSON Web Tokens. Keys are detected with or without PEM armor, and when
    quoted, commented out, logged, appended line by line, or re-encoded any number of times.

    Findings are sorted by start. On ties, pattern kinds come first, in `PATTERN_KINDS` order. A
    null or empty text gets an empty array, and texts are never truncated. Duplicate rows get
    identical results, and an existing `secrets` column is overwritten. An empty input produces an
    empty output.
    """

    def find_secrets(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        findings = (
            secrets_in(text.as_py()) if matched else []
            for text, matched in zip(texts, mask)
        )
        return pa.array(findings, _FINDINGS_TYPE)

    return docs.withColumn(
        "secrets", make_text_udf(find_secrets, _FINDINGS_TYPE)("text")
    )
