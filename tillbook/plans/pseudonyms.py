"""Publish a pseudonymized copy of the store for external analysts, replacing customer identifiers with HMAC tokens.

Tokenization is deterministic, so it preserves keys and joins and needs no lookup or shuffle. Without the secret
key, a token can be neither reversed nor recomputed from a guessed name.
"""

from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.schema import Tables
from tillbook.session import changed_settings
from tillbook.sources.datasets import stored
from tillbook.sources.store import Load, Store

IDENTIFIER_COLUMNS = {
    "users": ("user_id", "first_name", "last_name", "email"),
    "orders": ("user_id",),
    "payments": ("transaction_reference",),
}

_HMAC_BLOCK_BYTES = 64
_REDACTION_CONF_KEY = "spark.sql.redaction.string.regex"


def token(column: Column | str, key: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a string column's UTF-8 bytes."""
    padded_key = (sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key,
            F.unhex(F.sha2(F.concat(inner_key, F.encode(column, "UTF-8")), 256)),
        ),
        256,
    )


def pseudonymize(tables: Tables, key: bytes) -> Tables:
    """Tokenize `IDENTIFIER_COLUMNS` and truncate signup dates to the month, keeping all rows of the five tables."""
    if not key:
        raise ValueError("the key must not be empty")
    masked = {
        name: df.withColumns(
            {column: token(column, key) for column in IDENTIFIER_COLUMNS.get(name, ())}
        )
        for name, df in tables.items()
    }
    return masked | {
        "users": masked["users"].withColumn("signup_date", month_start("signup_date"))
    }


def publish_pseudonymized(
    spark: SparkSession, store_dir: str, out_dir: str, key: bytes, run_id: str
) -> Load:
    """Pseudonymize the current load of `store_dir` and publish it to the store at `out_dir`.

    The key is embedded in the query plans, so it is redacted from the plan descriptions in Spark's event log. An
    interrupted run is not resumed, since the key may have changed between attempts.
    """
    pattern = "|".join(
        filter(
            None,
            [
                spark.conf.get(_REDACTION_CONF_KEY, None),
                f"0x[0-9A-F]{{{2 * _HMAC_BLOCK_BYTES}}}",
            ],
        )
    )
    with changed_settings(spark, {_REDACTION_CONF_KEY: pattern}):
        return Store(spark, out_dir).publish(
            run_id, pseudonymize(stored(spark, store_dir), key), job=None
        )
