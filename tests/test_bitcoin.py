"""Strict validation of Bitcoin list and detail responses."""

import copy
import json

from chainlens.sources.bitcoin import decode_details, decode_lists, list_entries

# A made-up transaction detail in the explorer's shape.
TX = {
    "txid": "t1", "version": 2, "locktime": 0, "size": 222, "weight": 561, "fee": 1500, "sigops": 1,
    "vin": [{
        "txid": "p0", "vout": 1, "scriptsig": "", "scriptsig_asm": "", "is_coinbase": False,
        "sequence": 4294967295, "witness": ["aa", "bb"],
        "prevout": {"scriptpubkey": "00", "scriptpubkey_asm": "OP_0", "scriptpubkey_type": "v0_p2wpkh",
                    "scriptpubkey_address": "bc1qa", "value": 5000},
    }],
    "vout": [{"scriptpubkey": "6a", "scriptpubkey_asm": "OP_RETURN", "scriptpubkey_type": "op_return", "value": 0}],
    "status": {"confirmed": True, "block_height": 830000, "block_hash": "00ab", "block_time": 1709346106},
}


def variant(**changes):
    t = copy.deepcopy(TX)
    for path, value in changes.items():
        node = t
        *parents, leaf = path.split("__")
        for p in parents:
            node = node[int(p)] if isinstance(node, list) else node[p]
        if value is KeyError:
            del node[leaf]
        else:
            node[leaf] = value
    return json.dumps(t)


def test_detail_rules(spark):
    bodies = {
        1: json.dumps(TX),
        2: variant(fee="1500"),  # fee as text
        3: variant(txid=12345),  # txid as a number
        4: variant(vin__0__prevout=None),  # null prevout
        5: variant(vin__0__witness=KeyError),  # absent witness is fine
        6: variant(status__block_height=None, status__confirmed=False),  # optional block fields
        7: variant(fee=KeyError),
        8: "Not Found",
        9: variant(vout__0__scriptpubkey_address=None),
    }
    rows = [(rid, "t1", "2024-03-02 00:00:00", 404 if rid == 8 else 200, b) for rid, b in bodies.items()]
    df = spark.createDataFrame(rows, "response_id long, txid string, fetched_at string, status_code int, body string")
    got = {r["response_id"]: r for r in decode_details(df).collect()}
    valid = {k for k, r in got.items() if r["reason"] is None}
    assert valid == {1, 5, 6, 9}
    assert got[5]["tx"]["vin"][0]["witness"] == []
    assert got[1]["tx"]["vin"][0]["sequence"] == 4294967295
    assert got[8]["reason"] == "http_status" and got[2]["reason"] == "bad_header_field"
    assert got[4]["reason"] == "bad_input"


def test_list_rules(spark):
    good = [{"txid": "a", "fee": 1, "vsize": 2, "value": 3}, {"txid": "b", "fee": 4, "vsize": 5, "value": 6}]
    bodies = [
        (1, 200, json.dumps(good)),
        (2, 200, json.dumps(good + [{"txid": "c", "vsize": 1, "value": 1}])),  # missing fee
        (3, 200, json.dumps([{"txid": 7, "fee": 1, "vsize": 1, "value": 1}])),  # txid as a number
        (4, 503, "Service Unavailable"),
        (5, 200, json.dumps(good)[:-5]),  # truncated
        (6, 200, "[]"),
    ]
    df = spark.createDataFrame([(i, "2024-03-02 00:00:00", s, b) for i, s, b in bodies],
                               "response_id long, fetched_at string, status_code int, body string")
    d = decode_lists(df)
    assert {r["response_id"] for r in d.filter("reason is null").collect()} == {1, 6}
    e = list_entries(d).orderBy("pos").collect()
    assert [(r["pos"], r["txid"], r["fee"]) for r in e] == [(0, "a", 1), (1, "b", 4)]
