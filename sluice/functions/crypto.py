"""Column encryption compatible with AES-128-ECB/PKCS5 text ciphers keyed by a password.

The key is the first 16 bytes of SHA-1(SHA-1(password)), which is what a SHA1PRNG seeded with
the password yields for a 128-bit key. ECB shows equal plain texts as equal cipher texts; use
``mode="GCM"`` for new data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, functions as F


def password_key(password: str) -> bytes:
    return hashlib.sha1(hashlib.sha1(password.encode("utf-8")).digest()).digest()[:16]


def encrypt_text(c: Column, password: str, mode: str = "ECB") -> Column:
    """Base64 (no line breaks) of AES over the trimmed UTF-8 text; null stays null."""
    key = F.lit(password_key(password))
    trimmed = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    return F.regexp_replace(
        F.base64(F.aes_encrypt(trimmed.cast("binary"), key, F.lit(mode), F.lit(padding))),
        r"\s", "",
    )


def decrypt_text(c: Column, password: str, mode: str = "ECB") -> Column:
    """Inverse of :func:`encrypt_text`; invalid Base64, length or padding gives null."""
    key = F.lit(password_key(password))
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    data = F.try_to_binary(c, F.lit("base64"))
    # An empty cipher text has the wrong length: there is no block to unpad.
    data = F.when(F.length(data) > 0, data)
    return F.try_aes_decrypt(data, key, F.lit(mode), F.lit(padding)).cast("string")
