"""Encrypting and decrypting chosen columns of a table.

Keys come from the caller and stay out of every output.  GCM (random IV,
authenticated) is the default; CBC with a given IV gives repeatable texts
for targets that join or deduplicate on the encrypted value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.crypto import decrypt_cbc, decrypt_gcm, encrypt_cbc, encrypt_gcm


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes, iv: bytes | None = None) -> DataFrame:
    """Replace each named column by its encryption (GCM, or CBC when ``iv`` is given)."""
    sealed = {
        c: (encrypt_cbc(F.col(c), key, iv) if iv is not None else encrypt_gcm(F.col(c), key)) for c in columns
    }
    return df.withColumns(sealed)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes, mode: str = "GCM") -> DataFrame:
    """Replace each named column by its decryption; a forged GCM text fails the job."""
    opener = decrypt_gcm if mode.upper() == "GCM" else decrypt_cbc
    return df.withColumns({c: opener(F.col(c), key) for c in columns})
