"""coinsleuth: a Spark-native lake and analytics engine for cryptocurrency fraud investigations.

Raw captures (ledger pages, balance replies, transaction documents, abuse reports,
tag searches and web responses) are loaded into partitioned raw (bronze) tables,
flattened into typed cleaned (silver) tables, and analysed with DataFrame jobs:
fund tracing over the spend graph, ownership clustering, exposure to reported
addresses, balance reconciliation and data-quality checks.
"""

__all__ = ["session", "schemas"]
