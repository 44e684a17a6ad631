"""RFC 4180 parsing for a column containing one CSV record per row.

Spark's CSV reader silently repairs malformed quoting and maps fields by position. Loads must detect malformed
quoting and avoid positional mapping, so they parse records with these expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"


def has_valid_quoting(record: str) -> bool:
    """Check whether an in-memory record is correctly quoted (the negation of `has_malformed_quoting`)."""
    return re.fullmatch(_RECORD_PATTERN, record) is not None


def has_malformed_quoting(col_name: str) -> Column:
    """Flag records with a quote in an unquoted field, text after a closing quote, or an unclosed quote."""
    anchored_pattern = rf"\A{_RECORD_PATTERN}\z"
    return F.expr(
        f"""contains({col_name}, '"') AND {col_name} NOT RLIKE r'{anchored_pattern}'"""
    )


def split_fields(col_name: str) -> Column:
    """Split each record into an array of unquoted, untrimmed fields, or null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all({col_name} || ',', '({_FIELD_PATTERN}),', 1)"
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    fields = f"""if(contains({col_name}, '"'), transform({raw_fields}, f -> {unquoted}), split({col_name}, ','))"""
    return F.when(~has_malformed_quoting(col_name), F.expr(fields))


def has_odd_quotes(col_name: str) -> Column:
    """Flag lines with an odd number of quotes, which open or close a multiline quoted field."""
    return F.expr(
        f"""(octet_length({col_name}) - octet_length(replace({col_name}, '"'))) % 2 = 1"""
    )
