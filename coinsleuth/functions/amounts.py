"""Amount conversions between satoshi, BTC floats and exact BTC decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATOSHI_PER_BTC = 100_000_000
BTC = "decimal(20,8)"
SPACES_AROUND = r"^[\s\p{Z}]+|[\s\p{Z}]+$"  # non-breaking ones included


def satoshi_to_btc(c: Column | str, exact: bool = False) -> Column:
    """Satoshi to BTC.

    The default divides as a double and narrows to a 32-bit float, as the cleaned
    tables store it (100000001 satoshi becomes exactly 1.0). ``exact=True`` gives a
    ``decimal(20,8)`` with no rounding.
    """
    c = F.col(c) if isinstance(c, str) else c
    if exact:
        return (c.cast("decimal(19,0)") * F.lit(0.00000001).cast("decimal(9,8)")).cast(BTC)
    return (c / F.lit(float(SATOSHI_PER_BTC))).cast("float")


def satoshi_to_btc_double(c: Column | str) -> Column:
    """Satoshi to BTC as a double; sum in satoshi first and convert once."""
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(float(SATOSHI_PER_BTC))


def parse_btc(c: Column | str, require_sign: bool = False, thousands: bool = False,
              spaces: bool = False) -> Column:
    """Parse ledger text such as ``+0.5`` or ``-0.0012`` into ``decimal(20,8)``.

    Text that is not a plain decimal (optionally signed; with ``require_sign`` the
    sign is mandatory) gives NULL. With ``thousands`` the separators in ``1,234.5``
    are removed first, with ``spaces`` white space around the number, also non-breaking.
    """
    c = F.col(c) if isinstance(c, str) else c
    if thousands:
        c = F.regexp_replace(c, ",", "")
    if spaces:
        c = F.regexp_replace(c, SPACES_AROUND, "")
    pattern = r"^[+-][0-9]+(\.[0-9]+)?$" if require_sign else r"^[+-]?[0-9]+(\.[0-9]+)?$"
    return F.when(c.rlike(pattern), c.try_cast(BTC))


def text_to_float(c: Column | str) -> Column:
    """Lenient text to 32-bit float: surrounding white space (Unicode spaces such as a
    scraped non-breaking space included) ignored, NULL if not a number."""
    c = F.col(c) if isinstance(c, str) else c
    c = F.regexp_replace(c, SPACES_AROUND, "")
    # A cast alone would also take "1.5d" and "NaN".
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("float"))
