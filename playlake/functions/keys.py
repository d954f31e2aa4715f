"""Surrogate keys and name-based ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace UUID for fully qualified domain names (the "DNS" namespace).
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def surrogate_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of a natural key; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def uuid5_dns(name: Column) -> Column:
    """Version-5 (SHA-1, name-based) UUID of ``name`` in the DNS namespace, 8-4-4-4-12 lower case.

    Computed entirely with built-ins: SHA-1 over namespace bytes plus the UTF-8 name, then
    the version nibble is set to 5 and the variant bits to ``10``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant_nibble = F.lower(
        F.conv(
            (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)).cast(
                "string"
            ),
            10,
            16,
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant_nibble, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
