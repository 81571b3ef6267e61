"""Integer arithmetic and hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    conv,
    explode,
    expr,
    greatest,
    lit,
    md5,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional sign and padding as a bigint, or null if invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("bigint")


def size_bucket(count_col: str) -> Column:
    """Round a positive count down to a power of two. Null maps to 0."""
    return coalesce_zero(expr(f"shiftleft(1L, length(bin({count_col})) - 1)"))


def num_salt_buckets(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets of at most `bucket_size` a group needs (minimum 1)."""
    return greatest(ceil(group_size / bucket_size), lit(1))


def hash_salt(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Return a deterministic salt in [0, `n_buckets`), used to split a skewed group."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def explode_salts(n_buckets: Column | int) -> Column:
    """Generate one row per salt, to replicate data needed by every bucket of a salted group."""
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets) - 1))


def md5_to_long(text: Column, hex_digits: int) -> Column:
    """Convert the leading hex digits of a text's MD5 to a bigint, reproducible in any engine."""
    return conv(substring(md5(text), 1, hex_digits), 16, 10).cast("bigint")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, for empty sums and counts from outer joins."""
    return coalesce(value, lit(0))
