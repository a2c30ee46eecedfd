"""Escape values for Hive-style partition directories and parse them from paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.columns import ColumnOrName, column

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255
# Values too long for a directory name are replaced with this prefix plus their SHA-256 hash.
LONG_VALUE_PREFIX = "long-"
# Hive's partition name for null and empty values, and the characters it escapes as %XX.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\[\\\]^{]"""


def escape_partition_value(text: ColumnOrName) -> Column:
    """Escape ``text`` as a Hive partition value. The curated table stores symbols in this form."""
    text = column(text)
    escaped = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda character: F.when(
            character.rlike(_ESCAPED_CHARS_PATTERN),
            F.concat(F.lit("%"), F.hex(character)),
        ).otherwise(character),
    )
    return (
        F.when(text.isNull() | (text == ""), DEFAULT_PARTITION)
        .when(text.rlike(_ESCAPED_CHARS_PATTERN), F.array_join(escaped, ""))
        .otherwise(text)
    )


def escaped_byte_length(text: Column) -> Column:
    """Return the byte length of the :func:`escape_partition_value` result without building it."""
    return F.octet_length(text) + 2 * F.regexp_count(
        text, F.lit(_ESCAPED_CHARS_PATTERN)
    )


def shorten_partition_value(text: ColumnOrName) -> Column:
    """Return the hashed partition value used in place of a value that is too long."""
    return F.concat(F.lit(LONG_VALUE_PREFIX), F.sha2(text, 256))


def unescaped(text: ColumnOrName) -> Column:
    """Decode the %XX escapes in a path or directory name; null if any is malformed."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(column(text).contains("%"), decoded).otherwise(column(text))


def extract_partition_value(path: ColumnOrName, key: str) -> Column:
    """Return the still-escaped value of the first ``key=`` in ``path``; empty string if missing."""
    return F.regexp_extract(path, f"{key}=([^/]+)", 1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent directory of ``path``; empty string if it contains no slash."""
    basename = F.substring_index(path, "/", -1)
    return F.left(path, F.length(path) - F.length(basename) - 1)
