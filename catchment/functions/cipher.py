"""Base64-encoded AES-CBC encryption: a 16-byte IV followed by the ciphertext, with PKCS#7 padding."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    lit,
    octet_length,
    regexp_replace,
    try_aes_decrypt,
    unbase64,
    when,
)

from catchment.errors import SettingError
from catchment.functions.columns import ColumnOrName
from catchment.functions.text import encode_base64
from catchment.session import create_local_df

KEY_SIZES = (16, 24, 32)


def secret_key(spark: SparkSession, key: str | bytes) -> Column:
    """Return the key as a scalar subquery. Unlike a literal, it never appears in query plans, logs or errors."""
    key_bytes = key.encode() if isinstance(key, str) else key
    if len(key_bytes) not in KEY_SIZES:
        raise SettingError(f"an AES key has 16, 24 or 32 bytes, not {len(key_bytes)}")
    return create_local_df(spark, [(key_bytes,)], "key binary").scalar()


def encrypt_text(text: ColumnOrName, key: Column) -> Column:
    """Encrypt with a fresh random IV, so that equal plaintexts produce different ciphertexts."""
    return encode_base64(aes_encrypt(text, key, lit("CBC"), lit("PKCS")))


def decode_base64(text: ColumnOrName) -> Column:
    """Decode padded standard base64, ignoring line breaks. Return null for invalid input."""
    stripped = regexp_replace(text, r"[\r\n]+", "")
    is_valid = stripped.rlike(
        r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
    )
    return when(is_valid, unbase64(stripped))


def decrypt_bytes(ciphertext: ColumnOrName, key: Column) -> Column:
    """Return the decrypted bytes, or null if the length or padding is invalid."""
    size = octet_length(ciphertext)
    has_valid_length = (size >= 32) & (size.bitwiseAND(15) == 0)
    return when(
        has_valid_length, try_aes_decrypt(ciphertext, key, lit("CBC"), lit("PKCS"))
    )
