"""Column encryption with Spark's built-in AES functions.

The key is always supplied by the caller and passed as a binary literal; it
is never written to an output.  Note that a literal key is visible in query
plans and event logs, so those must be protected like the key itself.

* ``encrypt_gcm``: AES-256-GCM with a fresh random 12-byte IV per value;
  the text is base64 of IV, ciphertext and 16-byte tag.  Equal inputs give
  different texts.
* ``encrypt_cbc``: AES-256-CBC with PKCS#7 padding and a given 16-byte IV;
  the text is base64 of IV and ciphertext.  Equal inputs give equal texts.

Spark's base64 output may be wrapped into 76-character lines (depending on
``spark.sql.chunkBase64String.enabled``); the line breaks are removed, so
every text is one line whatever the session setting.  NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BYTES = 32
CBC_IV_BYTES = 16


def _check_key(key: bytes) -> None:
    if not isinstance(key, (bytes, bytearray)) or len(key) != KEY_BYTES:
        raise ValueError("an AES-256 key of exactly 32 bytes is required")


def _to_base64(binary: Column) -> Column:
    return F.regexp_replace(F.base64(binary), "[\r\n]", "")


def encrypt_gcm(text: Column, key: bytes) -> Column:
    _check_key(key)
    sealed = F.aes_encrypt(F.encode(text, "UTF-8"), F.lit(bytes(key)), F.lit("GCM"), F.lit("DEFAULT"))
    return F.when(text.isNotNull(), _to_base64(sealed))


def decrypt_gcm(token: Column, key: bytes) -> Column:
    """Inverse of ``encrypt_gcm``; a text that fails to authenticate fails the job."""
    _check_key(key)
    opened = F.aes_decrypt(F.unbase64(token), F.lit(bytes(key)), F.lit("GCM"), F.lit("DEFAULT"))
    return F.when(token.isNotNull(), F.decode(opened, "UTF-8"))


def encrypt_cbc(text: Column, key: bytes, iv: bytes) -> Column:
    _check_key(key)
    if not isinstance(iv, (bytes, bytearray)) or len(iv) != CBC_IV_BYTES:
        raise ValueError("a CBC IV of exactly 16 bytes is required")
    sealed = F.aes_encrypt(
        F.encode(text, "UTF-8"), F.lit(bytes(key)), F.lit("CBC"), F.lit("PKCS"), F.lit(bytes(iv))
    )
    return F.when(text.isNotNull(), _to_base64(sealed))


def decrypt_cbc(token: Column, key: bytes) -> Column:
    """Inverse of ``encrypt_cbc``; the IV is read from the first 16 bytes."""
    _check_key(key)
    opened = F.aes_decrypt(F.unbase64(token), F.lit(bytes(key)), F.lit("CBC"), F.lit("PKCS"))
    return F.when(token.isNotNull(), F.decode(opened, "UTF-8"))
