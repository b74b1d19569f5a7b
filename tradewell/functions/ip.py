"""IP address expressions: IPv4 text to a number, private-range flags and range-join buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$"

# Text prefixes of private and reserved IPv4 ranges, plus the IPv6 loopback (exact).
PRIVATE_PREFIXES = (
    ["10.", "192.168."]
    + [f"172.{n}." for n in range(16, 32)]
    + ["127.", "0.", "169.254.", "198.18.", "198.19.", "198.51.100.", "203.0.113.", "224.", "240."]
)
IPV6_LOOPBACK = "::1"


def ipv4_to_long(col: Column) -> Column:
    """IPv4 text (four decimal parts, each 0-255, leading zeros allowed) to a 32-bit number.

    Anything else (IPv6, malformed text) gives NULL.
    """
    parts = []
    for i in (1, 2, 3, 4):
        raw = F.regexp_extract(col, IPV4_PATTERN, i)
        digits = F.regexp_replace(raw, "^0+(?=[0-9])", "")
        parts.append(F.when((F.length(digits) <= 3) & (raw != ""), digits.try_cast("long")))
    ok = F.lit(True)
    for p in parts:
        ok = ok & p.isNotNull() & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(col.rlike(IPV4_PATTERN) & ok, number)


def is_private_ip(col: Column) -> Column:
    """1 when the text is ``::1`` or starts with a private or reserved prefix, else 0."""
    cond = col == IPV6_LOOPBACK
    for prefix in PRIVATE_PREFIXES:
        cond = cond | col.startswith(prefix)
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0).cast("long")


def ip_bucket(number: Column, bits: int = 16) -> Column:
    """High-order bits of an IPv4 number: the equi-join key of the range join."""
    return F.shiftright(number, 32 - bits)
