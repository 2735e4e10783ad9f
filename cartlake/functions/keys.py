"""Salted PII hashes and surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.base import ColumnOrName, expression

UNKNOWN_KEY = -1


@expression
def pii_hash(value: ColumnOrName, salt: str) -> Column:
    """Return the SHA-256 hex digest of the salt followed by the value, or null if the value is null."""
    if not salt:
        raise ValueError(
            "a salt is required: unsalted hashes of addresses are easy to reverse"
        )
    return sha2(concat(lit(salt), value), 256)


@expression
def user_hash(user_id: ColumnOrName, salt: str) -> Column:
    return pii_hash(concat(lit("user:"), user_id), salt)


@expression
def device_hash(device_id: ColumnOrName, salt: str) -> Column:
    return pii_hash(concat(lit("device:"), device_id), salt)


@expression
def email_hash(email: ColumnOrName, salt: str) -> Column:
    return pii_hash(lower(email), salt)


@expression
def customer_identity(
    user_id: ColumnOrName, device_id: ColumnOrName, salt: str
) -> Column:
    """Return the hashed user ID for registered customers, falling back to the hashed device ID for guests."""
    return coalesce(user_hash(user_id, salt), device_hash(device_id, salt))


@expression
def natural_key(*parts: ColumnOrName) -> Column:
    """Combine the key columns into a struct for hashing.

    Spark's hash functions skip nulls, so a null flag is added for each column to distinguish ``(a, null)``
    from ``(null, a)``.
    """
    return struct(*parts, *map(isnull, parts))


@expression
def surrogate_key(*parts: ColumnOrName) -> Column:
    """Hash a natural key to a 64-bit surrogate key that is never null or ``UNKNOWN_KEY``.

    Facts and dimensions derive the same key independently, so building a fact table needs no dimension lookup.
    """
    key_hash = xxhash64(natural_key(*parts))
    return when(key_hash == UNKNOWN_KEY, 0).otherwise(key_hash)


@expression
def foreign_key(required: ColumnOrName, *optional: ColumnOrName) -> Column:
    """Return the surrogate key of the given columns, or ``UNKNOWN_KEY`` if ``required`` is null."""
    return when(isnull(required), UNKNOWN_KEY).otherwise(
        surrogate_key(required, *optional)
    )
