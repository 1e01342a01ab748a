"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapdrift.llm import queries
from snapdrift.llm.key_formats import detect_private_key_format
from snapdrift.llm.secret_scan import scan_for_secrets, secrets_in
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose

FILLER_BYTES = random.Random(0).randbytes(200)
LINE_BREAKS = [
    "\n",
    " ",
    " \n",
    "\n> ",
    "\n# ",
    "\n// ",
    "\n-- ",
    '\\n" +\n  "',
    '"\n  "',
]


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2, "big").lstrip(b"\0")
    length_field = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length_field + content


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def make_rsa_key(error: int = 0) -> bytes:
    p, q = 2**521 - 1, 2**607 - 1
    return encode_der(0x30, integers(0, p * q + error, 65_537, 7, p, q, 11, 13, 17))


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def token(header: object, n_signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        FILLER_BYTES[:n_signature_bytes],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def wrap_base64(data: bytes, line_break: str = "\n", width: int = 64) -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), width))


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, is_confirmed in secrets_in(text)
        if is_confirmed
    ]


PRIVATE_KEYS = {
    "rsa_private_key": make_rsa_key(),
    "dsa_private_key": encode_der(
        0x30, integers(0, 2**300 * (2**127 - 1) + 1, 2**127 - 1, 2, 3, 5)
    ),
    "ec_private_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, FILLER_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, FILLER_BYTES[:32])),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, FILLER_BYTES),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(FILLER_BYTES[:51], FILLER_BYTES),
}


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_confirms_key_in_every_encoding(kind):
    key = PRIVATE_KEYS[kind]
    pem = f"-----BEGIN TEST DATA-----\n{wrap_base64(key)}\n-----END TEST DATA-----\n"
    assert confirmed(pem) == [(kind, wrap_base64(key))]
    for encoded in (
        *(wrap_base64(key, line_break) for line_break in ("", "\r\n", "\\n", "\n    ")),
        base64.urlsafe_b64encode(key).decode().rstrip("="),
        wrap_base64(pem.encode(), ""),
        key.hex(),
        key.hex(":").upper(),
    ):
        assert confirmed(f'\U0001f600 key: "{encoded}"') == [(kind, encoded)]
    key_line = wrap_base64(key, "")
    noise = wrap_base64(FILLER_BYTES[:60], "")
    assert (
        confirmed(f"{noise}\n{key_line}\n{key_line}\nregards") == [(kind, key_line)] * 2
    )
    assert [
        detected_kind for detected_kind, _ in confirmed(json.dumps({"key": pem}))
    ] == [kind]


@pytest.mark.parametrize("width", [8, 32, 64, 70])
@pytest.mark.parametrize("between", LINE_BREAKS)
def test_confirms_key_with_web_email_and_code_line_wrapping(between, width):
    for kind, key in PRIVATE_KEYS.items():
        body = wrap_base64(key, between, width)
        pem = between.join(
            ["-----BEGIN TEST DATA-----", body, "-----END TEST DATA-----"]
        )
        for text in (pem, f"Here it is{between}{body}{between}and regards"):
            assert confirmed(text) == [(kind, body)]


@pytest.mark.parametrize("width", [20, 32, 64, 70])
@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("2025-03-04T10:15:00Z INFO [worker-3] loader: ", ""),
        ('key += "', '\\n";'),
        ('    text.append("', '").append(NEWLINE);\r'),
        ("echo '", "' >> /etc/app/key.pem"),
        ('{"level":"debug","line":"', '","pid":4711}'),
        ('<span class="line">', "</span><br>"),
    ],
)
def test_confirms_key_with_prefix_and_suffix_on_each_line(before, after, width):
    separator = f"{after}\n{before}"
    for kind, key in PRIVATE_KEYS.items():
        body = wrap_base64(key, separator, width)
        pem = separator.join(
            ["-----BEGIN TEST DATA-----", body, "-----END TEST DATA-----"]
        )
        assert confirmed(f"{before}{pem}{separator}{body}{after}") == [(kind, body)] * 2
    assert (
        confirmed(
            f"{before}{wrap_base64(make_rsa_key(error=2), separator, width)}{after}"
        )
        == []
    )


def test_single_line_keys_are_not_joined_across_lines():
    for kind, key in PRIVATE_KEYS.items():
        for width in (32, 64):
            body = wrap_base64(key, " ", width)
            assert confirmed("\n".join([body] * 20)) == [(kind, body)] * 20


def test_confirms_key_with_nested_encodings_or_deeply_nested_der():
    text = wrap_base64(make_rsa_key())
    for width in (32, 76, 20, 10_000, 64, 48):
        text = wrap_base64(text.encode(), width=width)
        assert confirmed(f"see below\n{text}\n.") == [("rsa_private_key", text)]
    hex_dump = "\n    ".join(textwrap.wrap(make_rsa_key().hex(":"), 45))
    assert confirmed(hex_dump) == [("rsa_private_key", hex_dump)]
    attributes = b""
    for _ in range(3_000):
        attributes = encode_der(0xA0, attributes)
    nested_key = encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, FILLER_BYTES[:32])),
        attributes,
    )
    assert confirmed(wrap_base64(nested_key)) == [
        ("pkcs8_private_key", wrap_base64(nested_key))
    ]


def test_pattern_columns_match_reference_regex_scan(spark, sample_dir):
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    docs = in_order(queries.read_table(spark, sample_dir, "documents"))
    rows = in_order(queries.secret_spans(spark, sample_dir))
    assert any(row.spans for row in rows)
    for doc, row in zip(docs, rows, strict=True):
        findings = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, doc.text or "")
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*finding)
            for finding in sorted(findings, key=lambda finding: finding[1])
        )
        counts = [sum(finding[0] == kind for finding in findings) for kind in patterns]
        assert row[:5] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )


def test_does_not_confirm_public_or_malformed_keys():
    public_key = encode_der(
        0x30, encode_algorithm_identifier("2b6570"), encode_der(3, FILLER_BYTES[:33])
    )
    overlong_field = encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        b"\x04\x50" + FILLER_BYTES[:34],
    )
    truncated_keys = [key[:-4] for key in PRIVATE_KEYS.values()]
    invalid_sequence = b"\x30\x81\xc8" + FILLER_BYTES
    for data in (
        FILLER_BYTES,
        invalid_sequence,
        public_key,
        overlong_field,
        make_rsa_key(2),
        *truncated_keys,
    ):
        assert confirmed(f"{wrap_base64(data)} and {data.hex()}") == []


def test_skips_der_headers_whose_declared_length_exceeds_text():
    der_header = wrap_base64(bytes.fromhex("3083ffffff020100ff"))
    assert confirmed(f"{der_header} " * 30_000 + wrap_base64(make_rsa_key())) == [
        ("rsa_private_key", wrap_base64(make_rsa_key()))
    ]


def test_jwt_algorithm_must_match_signature_length():
    valid_token = token({"alg": "HS256", "typ": "JWT"}, 32)
    assert confirmed(f"Bearer {valid_token}.") == [("signed_token", valid_token)]
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"typ": "JWT"},
        {"alg": ["HS256"]},
    ):
        assert confirmed(token(header, 32)) == []


@given(
    st.sampled_from(list(PRIVATE_KEYS.values())),
    st.integers(0, 40),
    st.binary(max_size=6),
)
def test_format_detection_never_raises_on_corrupted_keys(key, offset, corrupt_bytes):
    assert detect_private_key_format(
        key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
    ) in (None, *PRIVATE_KEYS)


def test_patterns_enforce_min_length_and_do_not_overlap_within_a_kind():
    cases = {
        "\U0001f600 PassWd = 'abcdef'": [("assign", 2, 18)],
        'api_key":"abcde"': [],
        "token=token :abcdefg": [],
        "secret=token=abc": [("assign", 0, 16)],
        "toKen=abcdefg": [],
        "AKIA" + "Z" * 15: [],
        "xAKIA" + "Z" * 16: [("access", 1, 21)],
        "0" * 23: [],
        "token:" + "0" * 24: [("assign", 0, 30), ("hex", 6, 30)],
    }
    for text, expected in cases.items():
        assert [finding[:3] for finding in secrets_in(text)] == expected


def test_secret_spans_scans_long_texts_without_truncation(spark, tmp_path):
    long_text = prose(1, 400_000)
    key = wrap_base64(make_rsa_key())
    texts = [f"{long_text} token={'0' * 24} {key}", *EDGE_CASE_TEXTS, "Z" * 500_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    secret_row, *clean_rows = in_order(queries.secret_spans(spark, str(tmp_path)))
    offset = len(long_text) + 1
    pattern_spans = f"assign:{offset}:{offset + 30},hex:{offset + 6}:{offset + 30}"
    all_spans = (
        f"{pattern_spans},rsa_private_key:{offset + 31}:{offset + 31 + len(key)}"
    )
    assert secret_row == (
        0,
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        all_spans,
    )
    assert {row[1:] for row in clean_rows} == {
        (0, 0, 0, hashlib.sha256().hexdigest(), "")
    }


def test_prefilter_retains_every_secret_kind(spark):
    texts = ["APIKEY=abcdef", "AKIA" + "Z" * 16, "0" * 24, token({"alg": "HS256"}, 32)]
    texts += [wrap_base64(PRIVATE_KEYS["pkcs8_private_key"]), make_rsa_key().hex(":")]
    texts += [wrap_base64(key, "\n> ", 16) for key in PRIVATE_KEYS.values()]
    texts += [wrap_base64(wrap_base64(make_rsa_key()).encode(), width=12)]
    rows = in_order(scan_for_secrets(documents(spark, texts)))
    assert [row.secrets for row in rows] == list(map(secrets_in, texts))
    assert all(row.secrets for row in rows)
