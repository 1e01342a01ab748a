"""Detect private keys and signed tokens by parsing their structure instead of pattern matching."""

import base64
import json
import re

# The DER tags used by the key formats.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
# A key's SEQUENCE starts with its version (0 or 1) or with a SEQUENCE that identifies its cipher.
_DER_FIRST_FIELD_PREFIXES = (b"\x02\x01\x00", b"\x02\x01\x01", b"\x30")

# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
HEAD_BYTES = len(_OPENSSH_MAGIC)

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(64, 1025)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring literal or escaped newlines."""
    encoded = re.sub(r"\\[rn]|[^\w+/-]", "", text, flags=re.ASCII)
    if len(encoded) % 4 == 1:
        encoded = encoded[:-1]
    return base64.urlsafe_b64decode(encoded + "==")


def _parse_der_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, content start and declared content end of the DER element at `offset`."""
    if offset + 2 > len(data):
        raise ValueError("no room for an element")
    tag = data[offset]
    length = data[offset + 1]
    offset = offset + 2
    if length & 0x80:
        n_length_bytes = length & 0x7F
        length = int.from_bytes(data[offset : offset + n_length_bytes], "big")
        offset = offset + n_length_bytes
        if length < 0x80:
            raise ValueError("not the shortest form of the length")
    return tag, offset, offset + length


def _parse_der_element(data: bytes) -> tuple[int, bytes | list, int]:
    """Return the first DER element's tag, content and end; children must exactly fill a parent."""
    root, offset = [], 0
    stack = [(root, len(data))]
    while not root or len(stack) > 1:
        siblings, parent_end = stack[-1]
        tag, offset, end = _parse_der_header(data, offset)
        if end > parent_end:
            raise ValueError("the element is longer than its container")
        if tag & _DER_CONSTRUCTED_BIT:
            siblings.append((tag, []))
            stack.append((siblings[-1][1], end))
        else:
            siblings.append((tag, data[offset:end]))
            offset = end
        while len(stack) > 1 and offset == stack[-1][1]:
            stack.pop()
    return *root[0], offset


def _detect_der_key(data: bytes) -> str | None:
    tag, fields, _ = _parse_der_element(data)
    if tag != SEQUENCE or len(fields) < 2:
        return None
    tags, values = zip(*fields)
    if set(tags) == {INTEGER} and values[0] == b"\0":
        integers = [int.from_bytes(value, "big") for value in values]
        if len(integers) == 9 and integers[1] == integers[4] * integers[5] > 0:
            return "rsa_private_key"
        if len(integers) == 6 and integers[2] > 1 and integers[1] % integers[2] == 1:
            return "dsa_private_key"
    if (
        tags[:2] == (INTEGER, OCTETS)
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key"
    if tags[:3] == (INTEGER, SEQUENCE, OCTETS) and values[0] in (b"\0", b"\1"):
        is_single_element = _parse_der_element(values[2])[2] == len(values[2])
        return (
            "pkcs8_private_key"
            if _algorithm_oid(values[1]) and is_single_element
            else None
        )
    if tags == (SEQUENCE, OCTETS) and _algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_private_key"
    return None


def _algorithm_oid(fields: list) -> bytes:
    return fields[0][1] if fields and fields[0][0] == OBJECT_ID else b""


def _skip_length_prefixed_strings(data: bytes, offset: int, count: int) -> int:
    """Return the offset after `count` length-prefixed strings; past the end if truncated."""
    for _ in range(count):
        if offset + 4 > len(data):
            return offset + 4
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
    return offset


def _parse_openssh_layout(data: bytes) -> tuple[int, int]:
    """Return the number of keys in an OpenSSH key file and its end offset."""
    # Layout: cipher name, KDF name, KDF options, key count, each public key, private section.
    offset = _skip_length_prefixed_strings(data, len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4], "big")
    return n_keys, _skip_length_prefixed_strings(data, offset + 4, n_keys + 1)


def _detect_openssh_key(data: bytes) -> str | None:
    n_keys, end = _parse_openssh_layout(data)
    return "openssh_private_key" if n_keys and end <= len(data) else None


def declared_key_length(prefix: bytes) -> int:
    """Return the minimum length of a key with this prefix (`HEAD_BYTES` or more), or 0 if none."""
    if prefix.startswith(_OPENSSH_MAGIC):
        return _parse_openssh_layout(prefix)[1]
    try:
        tag, offset, end = _parse_der_header(prefix, 0)
    except ValueError:
        return 0
    return (
        end
        if tag == SEQUENCE and prefix.startswith(_DER_FIRST_FIELD_PREFIXES, offset)
        else 0
    )


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format of the private key at the start of `data`, or None if there is none."""
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def is_signed_jwt(header: str, signature: str) -> bool:
    """Check whether a JSON Web Token's signature length matches the algorithm in its header."""
    try:
        valid_sizes = _SIGNATURE_BYTES[json.loads(from_base64(header))["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return len(from_base64(signature)) in valid_sizes
