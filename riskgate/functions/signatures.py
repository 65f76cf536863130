"""HMAC-SHA256 (RFC 2104) as a Spark expression over binary columns.

``HMAC(K, m) = H((K0 xor opad) || H((K0 xor ipad) || m))`` where K0 is the key
(hashed first when longer than the 64-byte block) padded with zeros to 64
bytes.  Spark has SHA-256 (``sha2``) but no byte-wise XOR on binary, so the
padded key is XOR-ed as sixteen 32-bit words through its hex form.  Keys are
read from a column, never written into a plan as literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
IPAD_WORD = 0x36363636
OPAD_WORD = 0x5C5C5C5C


def _sha256(b: Column) -> Column:
    return F.unhex(F.sha2(b, 256))


def _xor_words(key_hex: Column, word: int) -> Column:
    parts = []
    for i in range(BLOCK // 4):
        w = F.conv(F.substring(key_hex, 8 * i + 1, 8), 16, 10).cast("long")
        parts.append(F.lpad(F.hex(w.bitwiseXOR(F.lit(word))), 8, "0"))
    return F.unhex(F.concat(*parts))


def hmac_sha256(key: Column, payload: Column) -> Column:
    """32-byte HMAC-SHA256 of ``payload`` under ``key``; null if either is null."""
    k0 = F.when(F.octet_length(key) > BLOCK, _sha256(key)).otherwise(key)
    padded = F.hex(F.rpad(k0, BLOCK, F.lit(b"\x00")))
    inner = _sha256(F.concat(_xor_words(padded, IPAD_WORD), payload))
    return _sha256(F.concat(_xor_words(padded, OPAD_WORD), inner))


def verdict(key: Column, payload: Column, tag: Column) -> Column:
    """'valid', 'null_field', 'bad_tag_length' or 'mismatch'."""
    return (
        F.when(key.isNull() | payload.isNull() | tag.isNull(), F.lit("null_field"))
        .when(F.octet_length(tag) != 32, F.lit("bad_tag_length"))
        .when(hmac_sha256(key, payload) == tag, F.lit("valid"))
        .otherwise(F.lit("mismatch"))
    )
