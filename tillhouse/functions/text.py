"""Column expressions for parsing, normalizing and hashing log text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_integer(column: str) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as a bigint; otherwise return null."""
    text = F.col(column)
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(column) != "", F.col(column))


def sha256_digest(column: str) -> Column:
    """Return the 32-byte SHA-256 digest of a string, as a compact key for equality comparisons."""
    return F.unhex(F.sha2(column, 256))
