"""Small hand-built inputs with known answers, shared by several tests."""

from __future__ import annotations

import struct
import zlib

T0 = 1704067200  # 2024-01-01 00:00 UTC

LOGIN_DDL = (
    "seq BIGINT, user_id BIGINT, timestamp_unix BIGINT, device_hash BIGINT, ip_hash BIGINT, geo_hash BIGINT, "
    "failed_attempts INT"
)
SESSION_DDL = (
    "seq BIGINT, session_id BIGINT, user_id BIGINT, event_type INT, timestamp_unix BIGINT, "
    "bytes_transferred BIGINT, endpoint_hash BIGINT"
)
FILES_DDL = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"

# One user's logins: (seq, hour, failed, device, geo, ip).  Row seq happens at
# T0 + 86400*seq + 3600*hour.  Row 3's device differs from row 1's by a
# multiple of 2^22 (a filter collision); row 5's device equals a known geo.
HAND_LOGINS = [
    (1, 10, 0, 123456789, 1001, 42),
    (2, 18, 0, 123456789, 1001, 42),
    (3, 22, 1, 127651093, 1001, 42),
    (4, 3, 5, 987654321, 2950, 1999),
    (5, 7, 3, 1001, 1001, 42),
]

# Expected per seq: known device, known location, rule score, score without a
# model, ml score, score with the hand forest, decision and level with it,
# running mean and m2 of the login hour.
HAND_LOGIN_RESULTS = {
    1: (False, False, 0.35, 0.21000001, 0.55634046, 0.43253618, "MFA_REQUIRED", "MEDIUM", 10.0, 0.0),
    2: (True, True, 0.0, 0.0, 0.49701294, 0.19880518, "ALLOW", "LOW", 14.0, 32.0),
    3: (True, True, 0.165, 0.09900001, 0.4750929, 0.28903717, "ALLOW", "LOW", 16.666667, 74.666667),
    4: (False, False, 0.90000004, 0.54, 0.69708633, 0.81883454, "BLOCK", "CRITICAL", 13.25, 214.75),
    5: (True, True, 0.335, 0.20100002, 0.5952843, 0.43911374, "MFA_REQUIRED", "MEDIUM", 12.0, 246.0),
}
HAND_FINAL_BITS = [0, 1, 133, 177, 865, 889, 902, 973, 1001, 1301, 1305, 1446]

# Session actions of one session id: (seq, user, time offset, type code).
# Row 6 is late (its time is before row 5's) with the unknown type 7; row 7 is
# another user on the same session id.
HAND_SESSION = [
    (1, 1, 0, 1),
    (2, 1, 1, 6),
    (3, 1, 3, 2),
    (4, 1, 6, 5),
    (5, 1, 6, 6),
    (6, 1, 2, 7),
    (7, 2, 12, 4),
]
HAND_SESSION_RESULTS = {  # seq: (velocity, score, decision, level)
    1: (0.0, 0.0, "ALLOW", "LOW"),
    2: (0.6, 0.78000003, "BLOCK", "HIGH"),
    3: (0.0, 0.2, "ALLOW", "LOW"),
    4: (0.1, 0.53, "BLOCK", "MEDIUM"),
    5: (0.0, 0.6, "BLOCK", "HIGH"),
    6: (0.0, 0.1, "ALLOW", "LOW"),
    7: (0.030000001, 0.409, "MFA_REQUIRED", "MEDIUM"),
}

LEAF = 0xFFFFFFFF


def split(f, x, left, right):
    return (left, right, f, x, 0.0)


def leaf(path):
    return (LEAF, LEAF, 0, 0.0, path)


# Three trees of five nodes; children are positions from the tree's root.
HAND_TREES = [
    [split(1, 0.25, 1, 2), split(0, 0.25, 3, 4), leaf(2.0), leaf(5.0), leaf(12.0)],
    [split(5, 0.02, 1, 2), leaf(4.0), split(2, 0.5, 3, 4), leaf(11.0), leaf(9.0)],
    [split(3, 0.9, 1, 2), split(4, 0.9, 3, 4), leaf(3.0), leaf(10.0), leaf(6.0)],
]


def node_bytes(trees) -> bytes:
    out = b""
    for tree in trees:
        for pos, (left, right, f, x, pl) in enumerate(tree):
            out += struct.pack("<IIIIff", pos, left, right, f, x, pl)
    return out


def model_file(trees=HAND_TREES, *, magic=0x464F5349, version=1, tree_count=None, features=6, offset=32,
               body=None, checksum=None) -> bytes:
    body = node_bytes(trees) if body is None else body
    tree_count = len(trees) if tree_count is None else tree_count
    crc = zlib.crc32(body) if checksum is None else checksum
    return struct.pack("<IIIIII", magic, version, tree_count, features, offset, crc) + b"\0" * 8 + body
