"""Secrets in text: plain patterns, and encoded keys and tokens confirmed by their structure.

A long run of base64 or hex digits is usually no secret. Such a candidate is decoded, and reported only if
it parses: as a DER key whose nested lengths add up, as an OpenSSH key whose length-prefixed fields fit, or
as a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame

from souk.llm.batches import map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")  # spans at one place come in this order

TOKEN = re.compile(r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]+\.[\w-]*", re.A)
BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{16,}(?:\r?\n|\\n)?)+[A-Za-z0-9+/]*={0,2}")
BREAK = re.compile(r"\r?\n|\\n")
DIGITS = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{48,}")
# DER of the object identifiers of RSA, elliptic curve, Ed25519, X25519 and DSA keys
KEY_TYPES = tuple(map(bytes.fromhex, ("06092a864886f70d010101", "06072a8648ce3d0201", "06032b6570", "06032b656e",
                                      "06072a8648ce380401")))
KEY_STARTS = ("M", "b3", "AA")  # how a DER sequence or a key field begins in base64
SSH_TYPES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-nistp256", b"ecdsa-sha2-nistp384", b"ecdsa-sha2-nistp521")


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill ``data`` exactly, or None when the lengths do not add up."""
    at, fields = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 128:
            size = length - 128
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one ASN.1 sequence laid out as a private or public key."""
    outer = der_fields(data) if data[:1] == b"\x30" else None
    fields = der_fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not fields:
        return False
    tags = [tag for tag, _ in fields]
    if tags == [2] * 9 and fields[0][1] == b"\0":  # RSA: version and eight numbers
        return True
    if tags[:2] == [2, 4] and fields[0][1] == b"\1" and len(fields[1][1]) in (28, 32, 48, 66):  # elliptic curve
        return True
    kind = next((content for tag, content in fields[:2] if tag == 0x30), b"")
    return kind.startswith(KEY_TYPES) and der_fields(kind) is not None and any(tag in (3, 4) for tag in tags[1:])


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key file or public key of length-prefixed fields."""
    private = data.startswith(b"openssh-key-v1\0")
    at, fields = 15 if private else 0, []
    while at + 4 <= len(data) and len(fields) < (3 if private else 64):
        length = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + length > len(data):
            return False
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    return len(fields) == 3 if private else at == len(data) and len(fields) > 1 and fields[0] in SSH_TYPES


def is_signed_token(token: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names a signing algorithm."""
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def _key_sizes(digits: str, first: int) -> list[int]:
    """At how many bytes a key whose base64 digits begin at ``first`` can end, going by its length fields."""
    def part(at: int, size: int) -> bytes:
        some = digits[first + at // 3 * 4:first + (at + size + 2) // 3 * 4]
        return base64.b64decode(some + "=" * (-len(some) % 4) if len(some) % 4 != 1 else some[:-1])[at % 3:at % 3 + size]

    if digits[first] == "M":
        size = part(1, 1)[0] - 128
        return [130 + size] if size < 0 else [2 + size + int.from_bytes(part(2, size), "big")] if 1 <= size <= 4 else []
    private, total = digits[first] == "b", (len(digits) - first) * 3 // 4
    at, sizes, fields = 15 if private else 0, [], 3 if private else 64
    if part(0, 15) != b"openssh-key-v1\0" if private else not part(4, 7).startswith((b"ssh-", b"ecdsa-")):
        return []
    while at + 4 <= total and len(sizes) < fields:
        if not private and sizes and part(at + 4, 7).startswith((b"ssh-", b"ecdsa-")):  # the next key
            break
        at += 4 + int.from_bytes(part(at, 4), "big")
        sizes.append(at)
        if private and len(sizes) == 3:  # then the number of public keys, those, and the private part
            fields += 1 + int.from_bytes(part(at, 4), "big")
            at += 4
    return sizes[:0:-1] if not private else sizes[-1:] if len(sizes) == fields else []


def _keys_in(run: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the keys in a run of base64 lines, where each fills whole lines.

    The run may go on into other text, as a word at the start of the next line looks like base64 too.
    """
    breaks = [m.span() for m in BREAK.finditer(run)]
    starts, ends = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(run)]
    lines = [run[a:b].rstrip("=") for a, b in zip(starts, ends)]
    digits, places = "".join(lines), [0]
    for line in lines:
        places.append(places[-1] + len(line))
    found, line = [], 0
    while line < len(lines):
        first, after = places[line], line + 1
        if len(lines[line]) >= 16 and lines[line].startswith(KEY_STARTS):
            wanted = [first + -(-size * 4 // 3) for size in _key_sizes(digits, first)]
            stops = [stop for place in wanted if (stop := bisect_left(places, place)) < len(places) and places[stop] == place]
            if digits.startswith("b3BlbnNzaC1rZXktdjEA", first):  # a private key file counts even if it is cut short
                stops += [len(lines), len(lines) - 1]
            for stop in stops:
                body = digits[first:places[stop]]
                if stop > line and len(body) % 4 != 1 and (kind := _decoded_kind(base64.b64decode(body + "=" * (-len(body) % 4)))):
                    found.append((kind, starts[line], ends[stop - 1]))
                    after = stop
                    break
        line = after
    return found


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of candidates whose decoded bytes have the structure of a key or token."""
    found = [("signed_token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])] if "eyJ" in text else []
    for match in BASE64.finditer(text):
        found += [(kind, match.start() + start, match.start() + end) for kind, start, end in _keys_in(match[0])]
    for match in DIGITS.finditer(text):
        if match[0][:2] in ("30", "6f", "6F", "00") and len(match[0]) % 2 == 0 and (kind := _decoded_kind(bytes.fromhex(match[0]))):
            found.append((kind, *match.span()))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain patterns: assigned values of 6 characters up, access key ids and long hex runs."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            + [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)])


def joined(spans: list[tuple[str, int, int]]) -> str:
    """kind:start:end by start, then kind, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    Spans are kind:start:end in characters, the end exclusive, comma-joined in order; base_sha256 is the
    hash of the plain patterns' spans alone. A null text counts as empty.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = base_spans(text or "")
                kinds = [kind for kind, _, _ in base]
                rows.append((*(kinds.count(kind) for kind in KINDS[:3]), hashlib.sha256(joined(base).encode()).hexdigest(),
                             joined(base + confirmed_spans(text or ""))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            yield out.assign(doc_id=batch["doc_id"].values)

    return map_batches(
        docs.select("doc_id", "text"), run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
