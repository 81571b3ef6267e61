"""Normalized keys for matching spelling variants of an artist name."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pandas_udf, regexp_replace, trim, when
from pyspark.sql.types import StringType

PLACEHOLDER_NAME = "[untitled]"


def is_valid_name(name: Column) -> Column:
    """Check that a catalogue name is not null, blank or the placeholder."""
    return name.isNotNull() & (trim(name) != "") & (name != PLACEHOLDER_NAME)


def name_key(name: Column) -> Column:
    """Build a key that ignores case, extra spaces, Unicode composition and leading/trailing 'The'.

    The key is null for missing, blank and placeholder names, so they never match.
    """
    return _clean_name_key(_normalize_and_lowercase(name, "NFC"))


def accent_insensitive_name_key(name: Column) -> Column:
    """Build a key like `name_key` that also ignores accents."""
    return _clean_name_key(
        regexp_replace(_normalize_and_lowercase(name, "NFKD"), r"[̀-ͯ]", "")
    )


def _normalize_and_lowercase(name: Column, form: str) -> Column:
    """Normalize and lowercase a name in a pandas UDF, since Spark has no Unicode normalization."""
    normalize_udf = pandas_udf(
        lambda names: names.str.normalize(form).str.lower(), StringType()
    )
    return normalize_udf(coalesce(name, lit("")))


def _clean_name_key(lowercase_name: Column) -> Column:
    trimmed = trim(regexp_replace(lowercase_name, " +", " "))
    key = regexp_replace(trimmed, r"(?s)\A(?:the (.*)|(.*), the)\z", "$1$2")
    return when(~key.isin("", PLACEHOLDER_NAME), key)
