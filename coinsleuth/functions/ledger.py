"""Parsing and validation of scraped ledger lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsleuth.functions.amounts import parse_btc

LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MARKER = "Element"  # the text a scraped page-header row carries in its date cell
RECEIVED = "Recebida"  # direction labels of the cleaned ledger table
SENT = "Enviada"


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp, NULL when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(LEDGER_TIME_FORMAT))


def parse_date(c: Column | str) -> Column:
    """The day of a ``yyyy-MM-dd HH:mm:ss`` text, NULL when it does not parse."""
    return parse_timestamp(c).cast("date")


def classify_direction(c: Column | str) -> Column:
    """``+`` as first character is a receipt, ``-`` a payment, anything else NULL (no trimming)."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.startswith("+"), F.lit(RECEIVED))
            .when(c.startswith("-"), F.lit(SENT)))


def drop_marker_rows(df: DataFrame, col: str = "date") -> DataFrame:
    """Drop page-header rows; NULL dates go too, as an inequality never holds for NULL."""
    return df.where(F.col(col) != F.lit(MARKER))


def valid_lines(ledger: DataFrame, balance: bool = False, derived: Sequence[str] = ()) -> DataFrame:
    """The ledger lines analyses trust, one per distinct (address, transaction, date, amount).

    A line is valid when its date parses, its amount is a decimal with or without a sign
    (white space around it is ignored) and it names a transaction;
    ``balance=True`` also requires a balance that parses once the thousands separators
    are removed. Adds ``ts`` (timestamp) and ``amount``
    (and ``balance_btc``) as ``decimal(20,8)``. ``derived`` names columns that follow from
    those four: rows already dealt out by them are not moved again.
    """
    df = (ledger
          .withColumn("ts", parse_timestamp("date"))
          .withColumn("amount", parse_btc("received_sent", spaces=True))
          .where(F.col("ts").isNotNull() & F.col("amount").isNotNull()
                 & F.col("transaction").isNotNull()))
    if balance:
        df = (df.withColumn("balance_btc", parse_btc("balance", thousands=True, spaces=True))
              .where(F.col("balance_btc").isNotNull()))
    return df.dropDuplicates([*derived, "address", "transaction", "date", "received_sent"])
