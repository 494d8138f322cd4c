"""Raw (bronze) loads and the table catalogue of the lake.

Each raw load stamps the landing rows with the load date and appends them,
through an insert-only merge where the table has a key. ``RAW_KEYS`` lists the raw tables,
``CLEANED`` the cleaned ones: which raw table each comes from, its transform and how it is
merged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from coinsleuth.operators import silver
from coinsleuth.operators.lake import (
    BRONZE, SILVER, Lake, Merge, by_load_date, keyed, stamp_load_date)

BALANCES = "addressbalance"
REPORTS = "addresfraudreport"  # the published table name keeps its original spelling
LEDGER = "transactionbyaddress"
TRANSACTIONS = "transactiondetail"
INPUTS = "transactiondetailinput"
OUTPUTS = "transactiondetailoutput"

# Raw tables: name -> merge keys (None: append every row, the balance snapshots).
RAW_KEYS: dict[str, Sequence[str] | None] = {
    BALANCES: None,
    REPORTS: ("id",),
    LEDGER: ("transaction",),
    TRANSACTIONS: ("hash",),
}


@dataclass(frozen=True)
class CleanedTable:
    name: str
    raw: str
    transform: Callable[[DataFrame], DataFrame]
    merge: Merge


CLEANED = (
    CleanedTable(BALANCES, BALANCES, silver.silver_balances, by_load_date()),
    CleanedTable(REPORTS, REPORTS, silver.silver_reports, keyed(["id_fraud_report"], guard=False)),
    CleanedTable(LEDGER, LEDGER, silver.silver_ledger, by_load_date()),
    CleanedTable(TRANSACTIONS, TRANSACTIONS, silver.silver_transactions,
                 keyed(["id_transacao"], guard=False)),
    CleanedTable(INPUTS, TRANSACTIONS, silver.silver_inputs, keyed(["id_transacao"], guard=False)),
    CleanedTable(OUTPUTS, TRANSACTIONS, silver.silver_outputs,
                 keyed(["id_transacao"], guard=False)),
)


def load_raw(lake: Lake, table: str, landing: DataFrame, day: dt.date | str,
             keys: Sequence[str] | None = None, use_default_keys: bool = True) -> None:
    """Stamp landing rows with ``day`` and load them into a raw table.

    The first load writes every row; later loads insert only rows whose non-NULL key
    is new. Tables without keys (balance snapshots) take every row on every load.
    """
    if use_default_keys and keys is None:
        keys = RAW_KEYS[table]
    merge = keyed(keys) if keys else None
    lake.create_or_merge(stamp_load_date(landing, day), BRONZE, table, merge)


def bronze_balances(lake: Lake, landing: DataFrame, day) -> None:
    load_raw(lake, BALANCES, landing, day)


def bronze_reports(lake: Lake, landing: DataFrame, day) -> None:
    load_raw(lake, REPORTS, landing, day)


def bronze_ledger(lake: Lake, landing: DataFrame, day, keys: Sequence[str] = ("transaction",)) -> None:
    load_raw(lake, LEDGER, landing, day, keys=keys)


def bronze_transactions(lake: Lake, landing: DataFrame, day) -> None:
    load_raw(lake, TRANSACTIONS, landing, day)


def load_cleaned(lake: Lake, spec: CleanedTable, merge: Merge | None = None) -> None:
    """Rebuild a cleaned table's increment from the whole raw table and merge it in."""
    raw = lake.scan(BRONZE, spec.raw)
    lake.create_or_merge(spec.transform(raw), SILVER, spec.name, merge or spec.merge)


def cleaned_for(raw_table: str) -> list[CleanedTable]:
    return [s for s in CLEANED if s.raw == raw_table]
