"""Ethereum explorer transaction-list pages to typed transactions.

A page's rows are its `tr` elements in document order; the first is the
header.  Cells are a row's `td` elements.  By position: 1 txid anchor
(class token `myFnExpandBox_searchVal`), 2 method, 3 block, 4 age, 7 sender,
9 recipient, 10 amount and USD value spans, 11 fee.  Addresses are the
`data-clipboard-text` of the anchor titled `Copy Address`; labels are the
first anchor's text.

The page walk (Python, `mapInArrow`) only extracts strings and notes
structural failures; numbers and label rules are Spark expressions.  A row
that fails any step gets an `error` and NULL fields instead of failing the
page.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import spread
from .html import each_page, in_batches, parse_html

RAW_FIELDS = (
    "txid", "method", "block", "age", "from_id", "from_label", "to_id", "to_label",
    "amount_text", "value_text", "fee_text", "problem",
)
RAW_SCHEMA = "page_id long, pos int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


def _copy_address(cell):
    a = cell.find("a", "title", "Copy Address")
    if a is None:
        raise LookupError("no Copy Address anchor")
    if "data-clipboard-text" not in a.attrs:
        raise LookupError("Copy Address anchor without data-clipboard-text")
    return a.attrs["data-clipboard-text"]


def _first_anchor_text(cell):
    a = cell.find("a")
    if a is None:
        raise LookupError("no anchor")
    return a.text()


def _row_strings(row) -> dict:
    cells = row.find_all("td")
    r = dict.fromkeys(RAW_FIELDS)
    try:
        a = cells[1].find("a", "class", "myFnExpandBox_searchVal")
        if a is None:
            raise LookupError("no txid anchor")
        r["txid"] = a.text()
        r["method"] = cells[2].text()
        r["block"] = cells[3].text()
        r["age"] = cells[4].text()
        r["from_id"] = _copy_address(cells[7])
        r["from_label"] = _first_anchor_text(cells[7])
        r["to_id"] = _copy_address(cells[9])
        r["to_label"] = _first_anchor_text(cells[9])
        spans = cells[10].find_all("span")
        if len(spans) < 2:
            raise LookupError("amount cell without two spans")
        r["amount_text"] = spans[0].text()
        r["value_text"] = spans[1].text()
        r["fee_text"] = cells[11].text()
    except IndexError:
        return {**dict.fromkeys(RAW_FIELDS), "problem": f"row has {len(cells)} cells"}
    except LookupError as e:
        return {**dict.fromkeys(RAW_FIELDS), "problem": str(e)}
    return r


def _raw_rows(batches):
    schema = pa.schema([("page_id", pa.int64()), ("pos", pa.int32())] + [(f, pa.string()) for f in RAW_FIELDS])
    rows = (
        (pid, pos, *_row_strings(row).values())
        for pid, doc in each_page(batches)
        for pos, row in enumerate(parse_html(doc).find_all("tr"))
        if pos
    )
    return in_batches(rows, schema)


def raw_rows(pages: DataFrame) -> DataFrame:
    """Per table row after the header: the extracted cell strings, or a `problem`."""
    return spread(pages.select("page_id", "html"), "page_id").mapInArrow(_raw_rows, RAW_SCHEMA)


def eth_transactions(pages: DataFrame) -> DataFrame:
    """Typed transactions of explorer pages, one per table row after the header.

    Columns: page_id, pos, txid, method, blockno, amount, value, fee, age,
    from_id, from_name, to_id, to_name, error.
    """
    r = raw_rows(pages)
    blockno = T.parse_integer(F.col("block"))
    amount = T.parse_decimal(T.drop_last(F.col("amount_text"), 4))
    value = T.parse_decimal(F.regexp_replace(T.drop_first(F.col("value_text"), 1), ",", ""))
    fee = T.parse_decimal(F.col("fee_text"))
    r = r.withColumns({"blockno": blockno, "amount": amount, "value": value, "fee": fee})
    error = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("blockno").isNull(), F.concat(F.lit("block is not an integer: "), F.col("block")))
        .when(F.col("amount").isNull(), F.concat(F.lit("amount is not a decimal: "), F.col("amount_text")))
        .when(F.col("value").isNull(), F.concat(F.lit("value is not a decimal: "), F.col("value_text")))
        .when(F.col("fee").isNull(), F.concat(F.lit("fee is not a decimal: "), F.col("fee_text")))
    )
    r = r.withColumn("error", error)
    ok = F.col("error").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return r.select(
        "page_id",
        "pos",
        keep(F.col("txid")).alias("txid"),
        keep(F.col("method")).alias("method"),
        keep(F.col("blockno")).alias("blockno"),
        keep(F.col("amount")).alias("amount"),
        keep(F.col("value")).alias("value"),
        keep(F.col("fee")).alias("fee"),
        keep(F.col("age")).alias("age"),
        keep(F.col("from_id")).alias("from_id"),
        keep(T.sender_label(F.col("from_label"), F.col("from_id"))).alias("from_name"),
        keep(F.col("to_id")).alias("to_id"),
        keep(T.recipient_label(F.col("to_label"))).alias("to_name"),
        "error",
    )


# Functions of this module run in Python workers; ship them by value so the
# executors do not need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
