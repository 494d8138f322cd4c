"""Lake refresh jobs: raw loads, cleaned tables, reruns and full refreshes.

Each job builds its own lake under a fresh folder in the shared folder
(``spark.checkpoint.dir``) with run-specific namespace names, so jobs never see
each other's tables. Two-day jobs split the captures by capture time: the first
load sees what had landed before its day, the second sees everything.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsleuth.functions.ledger import drop_marker_rows
from coinsleuth.operators import bronze as B
from coinsleuth.operators.lake import BRONZE, SILVER, Lake, keyed, stamp_load_date
from coinsleuth.operators.silver import silver_balances as to_silver_balances
from coinsleuth.operators.silver import silver_ledger as to_silver_ledger
from coinsleuth.session import run_dir, run_tag
from coinsleuth.sources.files import read_table

DAY1 = dt.date(2024, 7, 1)
DAY2 = dt.date(2025, 1, 22)

# Landing table that feeds each raw table.
LANDING = {
    B.BALANCES: "balance_files",
    B.REPORTS: "abuse_reports",
    B.LEDGER: "ledger_lines",
    B.TRANSACTIONS: "tx_documents",
}


def new_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, run_dir(spark, name), run_tag(name))


def landed_before(df: DataFrame, day: dt.date) -> DataFrame:
    """Captures that had landed before the start of ``day``."""
    return df.where(F.col("landed_at") < F.lit(dt.datetime.combine(day, dt.time())))


def two_day_raw_load(spark: SparkSession, data_dir: str, table: str, name: str,
                     keys=None) -> DataFrame:
    """Load a raw table on two days (early captures, then all) and return the table."""
    lake = new_lake(spark, name)
    landing = read_table(spark, data_dir, LANDING[table])
    B.load_raw(lake, table, landed_before(landing, DAY1), DAY1, keys=keys)
    B.load_raw(lake, table, landing, DAY2, keys=keys)
    return lake.scan(BRONZE, table)


def bronze_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance replies appended on two load days; every row each time, no key."""
    return two_day_raw_load(spark, data_dir, B.BALANCES, "bronze_balances")


def bronze_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud reports loaded on two days, merged by report id with a NULL-key guard."""
    return two_day_raw_load(spark, data_dir, B.REPORTS, "bronze_reports")


def bronze_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines loaded on two days, merged by transaction hash alone."""
    return two_day_raw_load(spark, data_dir, B.LEDGER, "bronze_ledger")


def bronze_ledger_by_address_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines merged by (transaction, address): a shared transaction stays for each address."""
    return two_day_raw_load(spark, data_dir, B.LEDGER, "bronze_ledger_by_address_key",
                            keys=("transaction", "address"))


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction documents loaded on two days, merged by hash; first captures are kept."""
    return two_day_raw_load(spark, data_dir, B.TRANSACTIONS, "bronze_transactions")


def earliest_report_copies(reports: DataFrame) -> DataFrame:
    """One row per non-NULL report id: the copy captured first.

    An aggregate (not a window) so a report captured many times is reduced map-side.
    """
    cols = ["checked", "trusted", "createdAt", "scamCategory", "landed_at"]
    first = F.min_by(F.struct(*cols), F.col("landed_at"))
    return (reports.where(F.col("id").isNotNull())
            .groupBy("id").agg(first.alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def bronze_reports_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports loaded one row per id (earliest copy); reloading the same input adds nothing."""
    lake = new_lake(spark, "bronze_reports_dedupe")
    landing = earliest_report_copies(read_table(spark, data_dir, "abuse_reports"))
    for _ in range(2):
        lake.create_or_merge(stamp_load_date(landing, DAY2), BRONZE, B.REPORTS, keyed(["id"]))
    return lake.scan(BRONZE, B.REPORTS)


def counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def replay_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun each raw load with the same input, as after a crash, and count what it adds.

    Keyed tables gain nothing (every non-NULL key is present, NULL keys are refused);
    the balance snapshots gain every row again.
    """
    lake = new_lake(spark, "replay_keyed_load")
    rows = []
    for table, landing_name in LANDING.items():
        landing = read_table(spark, data_dir, landing_name)
        B.load_raw(lake, table, landing, DAY2)
        first = lake.count(BRONZE, table)
        B.load_raw(lake, table, landing, DAY2)
        rows.append((table, first, lake.count(BRONZE, table) - first))
    return counts_frame(spark, rows, "table_name string, rows_first bigint, rows_added bigint")


def one_day_lake(spark: SparkSession, data_dir: str, name: str, raw_table: str) -> Lake:
    lake = new_lake(spark, name)
    B.load_raw(lake, raw_table, read_table(spark, data_dir, LANDING[raw_table]), DAY2)
    return lake


def cleaned_job(spark: SparkSession, data_dir: str, name: str, table: str) -> DataFrame:
    spec = next(s for s in B.CLEANED if s.name == table)
    lake = one_day_lake(spark, data_dir, name, spec.raw)
    B.load_cleaned(lake, spec)
    return lake.scan(SILVER, table)


def silver_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance snapshots in BTC with the lake's column names, merged by load date."""
    return cleaned_job(spark, data_dir, "silver_balances", B.BALANCES)


def silver_balances_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance snapshots in BTC as exact ``decimal(20,8)`` values."""
    lake = one_day_lake(spark, data_dir, "silver_balances_exact", B.BALANCES)
    raw = lake.scan(BRONZE, B.BALANCES)
    lake.create_or_merge(to_silver_balances(raw, exact=True), SILVER, "addressbalance_exact",
                         B.by_load_date())
    return lake.scan(SILVER, "addressbalance_exact")


def silver_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per address entry of each report, merged by report id."""
    return cleaned_job(spark, data_dir, "silver_reports", B.REPORTS)


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger movements, merged by load date."""
    return cleaned_job(spark, data_dir, "silver_ledger", B.LEDGER)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction headers, merged by transaction hash (NULL hashes always enter)."""
    return cleaned_job(spark, data_dir, "silver_transactions", B.TRANSACTIONS)


def silver_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction inputs with their funding transaction, merged by parent hash."""
    return cleaned_job(spark, data_dir, "silver_inputs", B.INPUTS)


def silver_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction outputs with their spending transaction, merged by parent hash."""
    return cleaned_job(spark, data_dir, "silver_outputs", B.OUTPUTS)


ROW_KEY = ["id_transacao", "endereco_transacao", "dh_transacao"]
ROW_KEY_COLUMNS = ROW_KEY + ["tipo_transacao", "valor_transacao", "saldo", "data_carga"]


def silver_ledger_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two same-day ledger refreshes with the cleaned table merged by row key.

    Merging by load date would drop the second run's new lines (its date is already
    present); merging by (transaction, address, time) lets them in.
    """
    lake = new_lake(spark, "silver_ledger_row_keys")
    landing = read_table(spark, data_dir, "ledger_lines")
    day = DAY2
    cut = dt.date(2024, 10, 1)
    for batch in (landed_before(landing, cut), landing):
        B.load_raw(lake, B.LEDGER, batch, day, keys=("transaction", "address"))
        cleaned = to_silver_ledger(lake.scan(BRONZE, B.LEDGER)).select(*ROW_KEY_COLUMNS)
        lake.create_or_merge(cleaned, SILVER, B.LEDGER, keyed(ROW_KEY, guard=False))
    return lake.scan(SILVER, B.LEDGER)


def _refresh_chain(lake: Lake, landing: DataFrame, raw_table: str, day) -> None:
    B.load_raw(lake, raw_table, landing, day)
    for spec in B.cleaned_for(raw_table):
        B.load_cleaned(lake, spec)


def refresh(lake: Lake, landings: dict[str, DataFrame], day) -> dict[str, str]:
    """Run the four raw-to-cleaned chains concurrently; a failed chain does not stop the others.

    Returns the error text of each failed chain by raw table name.
    """
    for layer in (BRONZE, SILVER):
        lake.ensure_database(layer)
    errors: dict[str, str] = {}
    with ThreadPoolExecutor(max_workers=len(landings)) as pool:
        futures = {t: pool.submit(_refresh_chain, lake, df, t, day) for t, df in landings.items()}
        for table, fut in futures.items():
            try:
                fut.result()
            except Exception as err:
                errors[table] = f"{type(err).__name__}: {err}"
    return errors


LAKE_TABLES = [(BRONZE, t) for t in LANDING] + [(SILVER, s.name) for s in B.CLEANED]


def table_counts(lake: Lake) -> DataFrame:
    """Row count of every lake table, as one small distributed union of counts."""
    parts = [lake.scan(layer, table).groupBy()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
             for layer, table in LAKE_TABLES if lake.exists(layer, table)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landings(spark: SparkSession, data_dir: str, before: dt.date | None = None):
    out = {}
    for table, name in LANDING.items():
        df = read_table(spark, data_dir, name)
        out[table] = landed_before(df, before) if before else df
    return out


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four raw and six cleaned tables in one load and report their row counts."""
    lake = new_lake(spark, "refresh_lake")
    errors = refresh(lake, landings(spark, data_dir), DAY2)
    if errors:
        raise RuntimeError(f"refresh failed for {sorted(errors)}: {errors}")
    return table_counts(lake)


def second_day_lake(spark: SparkSession, data_dir: str, name: str) -> tuple[Lake, dict]:
    """A lake after two days of incremental refreshes, and its row counts after the first."""
    lake = new_lake(spark, name)
    errors = refresh(lake, landings(spark, data_dir, before=DAY1), DAY1)
    day1 = {(layer, t): lake.count(layer, t) for layer, t in LAKE_TABLES}
    errors.update(refresh(lake, landings(spark, data_dir), DAY2))
    if errors:
        raise RuntimeError(f"refresh failed for {sorted(errors)}: {errors}")
    return lake, day1


def refresh_lake_second_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental refresh: what each table holds after day 1 and what day 2 adds."""
    lake, day1 = second_day_lake(spark, data_dir, "refresh_lake_second_day")
    rows = [(layer, t, day1[(layer, t)], lake.count(layer, t) - day1[(layer, t)])
            for layer, t in LAKE_TABLES]
    schema = T.StructType([T.StructField("layer", T.StringType()),
                           T.StructField("table_name", T.StringType()),
                           T.StructField("rows_day1", T.LongType()),
                           T.StructField("rows_added", T.LongType())])
    return spark.createDataFrame(rows, schema)


def lost_movements(lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Landed movements (address, transaction) that the cleaned ledger does not hold.

    ``loaded_for`` names the smallest address whose row of the same transaction did get in, and so
    may have kept this one out; without one the transaction is missing altogether.
    """
    landed = (drop_marker_rows(lines).where(F.col("date").isNotNull() & (F.col("transaction") != ""))
              .groupBy("address", "transaction").agg(F.min("landed_at").alias("first_landed")))
    there = cleaned.select(F.col("endereco_transacao").alias("address"), F.col("id_transacao").alias("transaction"))
    loaded = there.groupBy("transaction").agg(F.min("address").alias("loaded_for"))
    return (landed.join(there, ["address", "transaction"], "left_anti").join(loaded, "transaction", "left")
            .select("address", "transaction", "first_landed", "loaded_for"))


def ledger_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements that two days of incremental ledger loads lose, and which address got in instead."""
    lake = new_lake(spark, "ledger_load_gaps")
    lines = read_table(spark, data_dir, "ledger_lines")
    for day, landing in ((DAY1, landed_before(lines, DAY1)), (DAY2, lines)):
        _refresh_chain(lake, landing, B.LEDGER, day)
    return lost_movements(lines, lake.scan(SILVER, B.LEDGER))


# DuckDB statements of the raw and cleaned tables, over the captured tables by name.
BRONZE_BALANCES_SQL = r"""
SELECT *, DATE '2024-07-01' AS data_carga FROM balance_files WHERE landed_at < TIMESTAMP '2024-07-01'
UNION ALL
SELECT *, DATE '2025-01-22' AS data_carga FROM balance_files
"""

BRONZE_LEDGER_SQL = r"""
WITH day1 AS (SELECT * FROM ledger_lines WHERE landed_at < TIMESTAMP '2024-07-01')
SELECT *, DATE '2024-07-01' AS data_carga FROM day1
UNION ALL
SELECT *, DATE '2025-01-22' AS data_carga FROM ledger_lines
WHERE "transaction" IS NOT NULL
  AND "transaction" NOT IN (SELECT "transaction" FROM day1 WHERE "transaction" IS NOT NULL)
"""

BRONZE_TRANSACTIONS_SQL = r"""
WITH day1 AS (SELECT * FROM tx_documents WHERE landed_at < TIMESTAMP '2024-07-01')
SELECT *, DATE '2024-07-01' AS data_carga FROM day1
UNION ALL
SELECT *, DATE '2025-01-22' AS data_carga FROM tx_documents
WHERE hash IS NOT NULL AND hash NOT IN (SELECT hash FROM day1 WHERE hash IS NOT NULL)
"""

BRONZE_REPORTS_SQL = r"""
WITH day1 AS (SELECT * FROM abuse_reports WHERE landed_at < TIMESTAMP '2024-07-01')
SELECT *, DATE '2024-07-01' AS data_carga FROM day1
UNION ALL
SELECT *, DATE '2025-01-22' AS data_carga FROM abuse_reports
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM day1 WHERE id IS NOT NULL)
"""

SILVER_BALANCES_SQL = r"""
SELECT address AS endereco, CAST(final_balance / 1e8 AS FLOAT) AS saldo_atual,
       CAST(total_received / 1e8 AS FLOAT) AS total_recebido,
       CAST(total_sent / 1e8 AS FLOAT) AS total_enviado, DATE '2025-01-22' AS data_carga
FROM balance_files
"""

SILVER_REPORTS_SQL = r"""
SELECT id AS id_fraud_report, e.address AS endereco_fraude, e.chain AS moeda,
       e.domain AS dominio, checked AS checado, createdAt AS data_report,
       scamCategory AS categoria, trusted AS validado, DATE '2025-01-22' AS data_carga
FROM (SELECT *, unnest(addresses) AS e FROM abuse_reports)
"""

SILVER_TRANSACTIONS_SQL = r"""
SELECT CAST(fee / 1e8 AS FLOAT) AS fee, block_height, block_index,
       CAST(double_spend AS FLOAT) AS double_spend, hash AS id_transacao, lock_time, relayed_by,
       TRY_CAST(size AS INTEGER) AS tamanho, time, tx_index AS tx_index_transacao,
       TRY_CAST(ver AS INTEGER) AS versao, TRY_CAST(vin_sz AS INTEGER) AS nr_enderecos_in,
       TRY_CAST(vout_sz AS INTEGER) AS nr_enderecos_out, weight, DATE '2025-01-22' AS data_carga
FROM tx_documents
"""

SILVER_INPUTS_SQL = r"""
SELECT hash AS id_transacao, i.prev_out.spent AS spent, i.prev_out.addr AS endereco_input,
       CAST(i.prev_out.value / 1e8 AS FLOAT) AS valor_input,
       i.prev_out.tx_index AS tx_index_transacao_anterior,
       i.prev_out.spending_outpoints[1].tx_index AS tx_index_transacao,
       DATE '2025-01-22' AS data_carga
FROM (SELECT hash, unnest(inputs) AS i FROM tx_documents)
"""

SILVER_OUTPUTS_SQL = r"""
SELECT hash AS id_transacao, o.spent AS spent, o.addr AS endereco_out,
       CAST(o.value / 1e8 AS FLOAT) AS valor_out, o.tx_index AS tx_index_transacao,
       o.spending_outpoints[1].tx_index AS tx_index_transacao_posterior,
       DATE '2025-01-22' AS data_carga
FROM (SELECT hash, unnest(out) AS o FROM tx_documents)
"""

SILVER_LEDGER_SQL = r"""
SELECT try_strptime(date, '%Y-%m-%d %H:%M:%S') AS dh_transacao,
       CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS dt_transacao,
       "transaction" AS id_transacao, address AS endereco_transacao,
       CASE WHEN starts_with(received_sent, '+') THEN 'Recebida'
            WHEN starts_with(received_sent, '-') THEN 'Enviada' END AS tipo_transacao,
       TRY_CAST(trim(received_sent) AS FLOAT) AS valor_transacao,
       TRY_CAST(trim(balance) AS FLOAT) AS saldo, DATE '2025-01-22' AS data_carga
FROM ledger_lines WHERE date <> 'Element'
"""

SILVER_BALANCES_EXACT_SQL = r"""
SELECT address AS endereco, CAST(final_balance * 0.00000001 AS DECIMAL(20,8)) AS saldo_atual,
       CAST(total_received * 0.00000001 AS DECIMAL(20,8)) AS total_recebido,
       CAST(total_sent * 0.00000001 AS DECIMAL(20,8)) AS total_enviado,
       DATE '2025-01-22' AS data_carga
FROM balance_files
"""

BRONZE_LEDGER_BY_ADDRESS_KEY_SQL = r"""
WITH day1 AS (SELECT * FROM ledger_lines WHERE landed_at < TIMESTAMP '2024-07-01')
SELECT *, DATE '2024-07-01' AS data_carga FROM day1
UNION ALL
SELECT l.*, DATE '2025-01-22' AS data_carga FROM ledger_lines l
WHERE l."transaction" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM day1 d WHERE d."transaction" = l."transaction"
                                        AND d.address = l.address)
"""

REPLAY_KEYED_LOAD_SQL = r"""
SELECT 'addressbalance' AS table_name, count(*) AS rows_first, count(*) AS rows_added
FROM balance_files
UNION ALL SELECT 'addresfraudreport', count(*), 0 FROM abuse_reports
UNION ALL SELECT 'transactionbyaddress', count(*), 0 FROM ledger_lines
UNION ALL SELECT 'transactiondetail', count(*), 0 FROM tx_documents
"""

REFRESH_LAKE_SQL = r"""
SELECT 'bronze' AS layer, 'addressbalance' AS table_name, count(*) AS row_count FROM balance_files
UNION ALL SELECT 'bronze', 'addresfraudreport', count(*) FROM abuse_reports
UNION ALL SELECT 'bronze', 'transactionbyaddress', count(*) FROM ledger_lines
UNION ALL SELECT 'bronze', 'transactiondetail', count(*) FROM tx_documents
UNION ALL SELECT 'silver', 'addressbalance', count(*) FROM balance_files
UNION ALL SELECT 'silver', 'addresfraudreport', count(*)
          FROM (SELECT unnest(addresses) FROM abuse_reports)
UNION ALL SELECT 'silver', 'transactionbyaddress', count(*) FROM ledger_lines
          WHERE date <> 'Element'
UNION ALL SELECT 'silver', 'transactiondetail', count(*) FROM tx_documents
UNION ALL SELECT 'silver', 'transactiondetailinput', count(*)
          FROM (SELECT unnest(inputs) FROM tx_documents)
UNION ALL SELECT 'silver', 'transactiondetailoutput', count(*)
          FROM (SELECT unnest(out) FROM tx_documents)
"""

SILVER_LEDGER_ROW_KEYS_SQL = r"""
WITH raw1 AS (SELECT * FROM ledger_lines WHERE landed_at < TIMESTAMP '2024-10-01'),
raw AS (
  SELECT * FROM raw1
  UNION ALL
  SELECT l.* FROM ledger_lines l
  WHERE l."transaction" IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw1 r WHERE r."transaction" = l."transaction"
                                           AND r.address = l.address)),
clean1 AS (
  SELECT "transaction" AS id_transacao, address AS endereco_transacao,
         try_strptime(date, '%Y-%m-%d %H:%M:%S') AS dh_transacao,
         CASE WHEN starts_with(received_sent, '+') THEN 'Recebida'
              WHEN starts_with(received_sent, '-') THEN 'Enviada' END AS tipo_transacao,
         TRY_CAST(trim(received_sent) AS FLOAT) AS valor_transacao,
         TRY_CAST(trim(balance) AS FLOAT) AS saldo, DATE '2025-01-22' AS data_carga
  FROM raw1 WHERE date <> 'Element'),
clean2 AS (
  SELECT "transaction" AS id_transacao, address AS endereco_transacao,
         try_strptime(date, '%Y-%m-%d %H:%M:%S') AS dh_transacao,
         CASE WHEN starts_with(received_sent, '+') THEN 'Recebida'
              WHEN starts_with(received_sent, '-') THEN 'Enviada' END AS tipo_transacao,
         TRY_CAST(trim(received_sent) AS FLOAT) AS valor_transacao,
         TRY_CAST(trim(balance) AS FLOAT) AS saldo, DATE '2025-01-22' AS data_carga
  FROM raw WHERE date <> 'Element')
SELECT * FROM clean1
UNION ALL
SELECT * FROM clean2 c
WHERE NOT EXISTS (SELECT 1 FROM clean1 s WHERE s.id_transacao = c.id_transacao
                    AND s.endereco_transacao = c.endereco_transacao
                    AND s.dh_transacao = c.dh_transacao)
"""

REFRESH_SECOND_DAY_SQL = r"""
WITH b1 AS (SELECT * FROM balance_files WHERE landed_at < TIMESTAMP '2024-07-01'),
r1 AS (SELECT * FROM abuse_reports WHERE landed_at < TIMESTAMP '2024-07-01'),
l1 AS (SELECT * FROM ledger_lines WHERE landed_at < TIMESTAMP '2024-07-01'),
t1 AS (SELECT * FROM tx_documents WHERE landed_at < TIMESTAMP '2024-07-01'),
r2 AS (SELECT * FROM abuse_reports WHERE id IS NOT NULL
       AND id NOT IN (SELECT id FROM r1 WHERE id IS NOT NULL)),
l2 AS (SELECT * FROM ledger_lines WHERE "transaction" IS NOT NULL
       AND "transaction" NOT IN (SELECT "transaction" FROM l1 WHERE "transaction" IS NOT NULL)),
t2 AS (SELECT * FROM tx_documents WHERE hash IS NOT NULL
       AND hash NOT IN (SELECT hash FROM t1 WHERE hash IS NOT NULL)),
r_all AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2),
t_all AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2),
e1 AS (SELECT id FROM (SELECT id, unnest(addresses) FROM r1)),
e_all AS (SELECT id FROM (SELECT id, unnest(addresses) FROM r_all)),
i1 AS (SELECT hash FROM (SELECT hash, unnest(inputs) FROM t1)),
i_all AS (SELECT hash FROM (SELECT hash, unnest(inputs) FROM t_all)),
o1 AS (SELECT hash FROM (SELECT hash, unnest(out) FROM t1)),
o_all AS (SELECT hash FROM (SELECT hash, unnest(out) FROM t_all))
SELECT 'bronze' AS layer, 'addressbalance' AS table_name, (SELECT count(*) FROM b1) AS rows_day1,
       (SELECT count(*) FROM balance_files) AS rows_added
UNION ALL SELECT 'bronze', 'addresfraudreport', (SELECT count(*) FROM r1), (SELECT count(*) FROM r2)
UNION ALL SELECT 'bronze', 'transactionbyaddress', (SELECT count(*) FROM l1), (SELECT count(*) FROM l2)
UNION ALL SELECT 'bronze', 'transactiondetail', (SELECT count(*) FROM t1), (SELECT count(*) FROM t2)
UNION ALL SELECT 'silver', 'addressbalance', (SELECT count(*) FROM b1),
                 (SELECT count(*) FROM balance_files)
UNION ALL SELECT 'silver', 'addresfraudreport', (SELECT count(*) FROM e1),
                 (SELECT count(*) FROM e_all WHERE id IS NULL
                    OR id NOT IN (SELECT id FROM e1 WHERE id IS NOT NULL))
UNION ALL SELECT 'silver', 'transactionbyaddress', (SELECT count(*) FROM l1 WHERE date <> 'Element'),
                 (SELECT count(*) FROM l2 WHERE date <> 'Element')
UNION ALL SELECT 'silver', 'transactiondetail', (SELECT count(*) FROM t1),
                 (SELECT count(*) FROM t_all WHERE hash IS NULL
                    OR hash NOT IN (SELECT hash FROM t1 WHERE hash IS NOT NULL))
UNION ALL SELECT 'silver', 'transactiondetailinput', (SELECT count(*) FROM i1),
                 (SELECT count(*) FROM i_all WHERE hash IS NULL
                    OR hash NOT IN (SELECT hash FROM i1 WHERE hash IS NOT NULL))
UNION ALL SELECT 'silver', 'transactiondetailoutput', (SELECT count(*) FROM o1),
                 (SELECT count(*) FROM o_all WHERE hash IS NULL
                    OR hash NOT IN (SELECT hash FROM o1 WHERE hash IS NOT NULL))
"""

LEDGER_LOAD_GAPS_SQL = r"""
WITH day1 AS (SELECT * FROM ledger_lines WHERE landed_at < TIMESTAMP '2024-07-01'),
raw AS (
  SELECT * FROM day1
  UNION ALL
  SELECT * FROM ledger_lines WHERE "transaction" IS NOT NULL
    AND "transaction" NOT IN (SELECT "transaction" FROM day1 WHERE "transaction" IS NOT NULL)),
loaded AS (SELECT DISTINCT address, "transaction" FROM raw WHERE date <> 'Element'),
landed AS (
  SELECT address, "transaction", min(landed_at) AS first_landed FROM ledger_lines
  WHERE "transaction" <> '' AND date <> 'Element' GROUP BY ALL)
SELECT address, "transaction", first_landed,
       (SELECT min(l.address) FROM loaded l WHERE l."transaction" = landed."transaction") AS loaded_for
FROM landed
WHERE NOT EXISTS (SELECT 1 FROM loaded l
                  WHERE l.address = landed.address AND l."transaction" = landed."transaction")
"""
