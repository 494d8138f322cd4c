"""Hand-made dirty and nested inputs with known cleaned results.

All values are invented for these tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from coinsleuth import schemas
from coinsleuth.operators import collect as C
from coinsleuth.operators.lake import stamp_load_date
from coinsleuth.sources.files import read_json_feed

DAY = dt.date(2024, 2, 1)

LEDGER_CSV = '''"date","received/sent","balance","transaction","address"
"2024-01-01 10:00:00","+1.5","1.5","t1","a1"
"2024-01-02 23:59:59","-0.25","1.25","t2","a1"
"Element","","","","a1"
"","+1","2.25","t3","a1"
"not a date","0.5","1,000.5","t4","a1"
'''


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


TX_LINES = [
    {"hash": "t2", "tx_index": 2, "ver": 1, "vin_sz": 1, "vout_sz": 2, "size": 225, "weight": 900,
     "fee": 12500000, "relayed_by": "192.0.2.1", "lock_time": 0, "double_spend": False,
     "time": 1704239999, "block_index": 7, "block_height": 7,
     "inputs": [{"prev_out": {"addr": "a1", "value": 150000000, "spent": True, "tx_index": 1,
                              "spending_outpoints": [{"tx_index": 2}]}}],
     "out": [{"addr": "a2", "value": 12500000, "spent": True, "tx_index": 2,
              "spending_outpoints": [{"tx_index": 3}, {"tx_index": 4}]},
             {"addr": "a1", "value": 125000000, "spent": False, "tx_index": 2,
              "spending_outpoints": []}]},
    {"hash": "t9", "tx_index": 9, "fee": 0, "double_spend": True, "inputs": [{"prev_out": None}],
     "out": []},
]


@pytest.fixture(scope="module")
def tx_raw(spark):
    folder = tempfile.mkdtemp(prefix="tx-")
    write(folder, "t2transaction.json", "\n".join(json.dumps(x) for x in TX_LINES) + "\n")
    return stamp_load_date(read_json_feed(spark, folder, "*transaction.json", schemas.TRANSACTION),
                           DAY)


HTML = ('<p>x</p><TABLE class=a><tr><th>k</th><th>v</th></tr>\n'
        '<tr><td><a href=x>p</a></td><td>+1.5&nbsp;</td></tr></TABLE><table><tr><td>z</td></tr></table>')


@pytest.mark.parametrize("index,expected", [(0, [["p", "+1.5"]]), (1, [["z"]]), (2, [])])
def test_html_table_golden(spark, index, expected):
    pages = spark.createDataFrame([("u", HTML)], "url string, body string")
    rows = C.extract_html_table(pages, ["c0", "c1"], index, keep=["url"]).collect()
    got = [[x for x in (r.c0, r.c1) if x is not None] for r in rows]
    assert got == expected


def test_empty_landing_folder_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    write(folder, "readme.txt", "nothing landed")
    df = read_json_feed(spark, folder, "*_report.json", schemas.REPORT)
    assert df.count() == 0
