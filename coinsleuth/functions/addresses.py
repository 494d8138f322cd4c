"""Address formats and the set of reported addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base58 drops 0, O, I and l; bech32 data characters are lower-case and drop 1, b, i, o.
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

P2PKH = rf"^1[{BASE58}]{{25,33}}$"
P2SH = rf"^3[{BASE58}]{{33}}$"
BECH32_ADDRESS = rf"^bc1[{BECH32}]{{11,71}}$"
SEED_SHAPE = rf"^([13][{BASE58}]{{25,33}}|bc1[{BECH32}]{{11,71}})$"


def address_kind(c: Column | str) -> Column:
    """``p2pkh``, ``p2sh``, ``bech32`` or ``invalid`` by shape alone (no checksum)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.rlike(P2PKH), F.lit("p2pkh"))
            .when(c.rlike(P2SH), F.lit("p2sh"))
            .when(c.rlike(BECH32_ADDRESS), F.lit("bech32"))
            .otherwise(F.lit("invalid")))


def looks_like_address(c: Column | str) -> Column:
    """True when the text has the shape of a legacy, script or bech32 address."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(SEED_SHAPE)


def report_entries(reports: DataFrame) -> DataFrame:
    """One row per (report id, reported Bitcoin address) entry.

    Entries count when their chain is BTC in any case; the address is trimmed and
    then compared exactly. Carries the report's id, category, trust flag and time text.
    """
    return (reports
            .select("id", "scamCategory", "trusted", "createdAt",
                    F.explode("addresses").alias("e"))
            .where(F.upper(F.col("e.chain")) == F.lit("BTC"))
            .select("id", "scamCategory", "trusted", "createdAt",
                    F.trim(F.col("e.address")).alias("address"))
            .where(F.col("address").isNotNull()))


def reported_addresses(reports: DataFrame) -> DataFrame:
    """The distinct reported Bitcoin addresses (one column, ``address``)."""
    return report_entries(reports).select("address").distinct()


def normalise_category(c: Column | str) -> Column:
    """Scam category trimmed and upper-cased, so case and padding do not split groups."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def parse_report_time(c: Column | str) -> Column:
    """Report time text, ISO ``...T...Z`` or ``yyyy-MM-dd HH:mm:ss``, read as UTC."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
