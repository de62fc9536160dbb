"""Bitcoin explorer responses: recent-mempool lists and transaction details.

Both are validated strictly, the way a typed decoder would: every required
field must be present with its JSON type (a number written as text, or a
txid written as a number, is rejected); optional fields may be absent or
null; extra keys are ignored.  Rejected responses keep a `reason` so they
can be quarantined instead of failing the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import spread

# Typed shape of a validated transaction detail.
OUTPUT_DDL = (
    "struct<scriptpubkey: string, scriptpubkey_asm: string, scriptpubkey_type: string, "
    "scriptpubkey_address: string, value: bigint>"
)
INPUT_DDL = (
    f"struct<txid: string, vout: bigint, prevout: {OUTPUT_DDL}, scriptsig: string, scriptsig_asm: string, "
    "witness: array<string>, is_coinbase: boolean, sequence: bigint>"
)
STATUS_DDL = "struct<confirmed: boolean, block_height: bigint, block_hash: string, block_time: bigint>"
DETAIL_DDL = (
    "struct<txid: string, version: bigint, locktime: bigint, size: bigint, weight: bigint, fee: bigint, "
    f"vin: array<{INPUT_DDL}>, vout: array<{OUTPUT_DDL}>, status: {STATUS_DDL}>"
)


def _f(v: Column, name: str) -> Column:
    return J.field(v, f"$.{name}")


def _optional(v: Column, check) -> Column:
    return J.is_null_or_absent(v) | check(v)


def _all(items: Column, pred) -> Column:
    return F.coalesce(F.forall(items, pred), F.lit(False))


def _output_ok(o: Column) -> Column:
    return (
        J.is_object(o)
        & J.is_integer(_f(o, "value"))
        & J.is_string(_f(o, "scriptpubkey"))
        & J.is_string(_f(o, "scriptpubkey_asm"))
        & J.is_string(_f(o, "scriptpubkey_type"))
        & _optional(_f(o, "scriptpubkey_address"), J.is_string)
    )


def _input_ok(i: Column) -> Column:
    w = _f(i, "witness")
    witness_ok = J.is_null_or_absent(w) | (J.is_array(w) & _all(J.as_array(w), J.is_string))
    return (
        J.is_object(i)
        & J.is_string(_f(i, "txid"))
        & J.is_integer(_f(i, "vout"))
        & J.is_string(_f(i, "scriptsig"))
        & J.is_string(_f(i, "scriptsig_asm"))
        & J.is_boolean(_f(i, "is_coinbase"))
        & J.is_integer(_f(i, "sequence"))
        & witness_ok
        & _output_ok(_f(i, "prevout"))
    )


def _status_ok(s: Column) -> Column:
    return (
        J.is_object(s)
        & J.is_boolean(_f(s, "confirmed"))
        & _optional(_f(s, "block_height"), J.is_integer)
        & _optional(_f(s, "block_hash"), J.is_string)
        & _optional(_f(s, "block_time"), J.is_integer)
    )


def detail_reason(v: Column, status_code: Column) -> Column:
    """Why a transaction-detail response is rejected, or NULL when it is valid."""
    head = J.is_string(_f(v, "txid"))
    for name in ("version", "locktime", "size", "weight", "fee"):
        head = head & J.is_integer(_f(v, name))
    vin = J.as_array(_f(v, "vin"))
    vout = J.as_array(_f(v, "vout"))
    return (
        F.when(status_code != 200, "http_status")
        .when(v.isNull(), "malformed_json")
        .when(~J.is_object(v), "not_an_object")
        .when(~head, "bad_header_field")
        .when(~_all(vin, _input_ok), "bad_input")
        .when(~_all(vout, _output_ok), "bad_output")
        .when(~_status_ok(_f(v, "status")), "bad_status")
    )


def typed_detail(v: Column) -> Column:
    """The typed transaction of a validated detail (VARIANT), absent witness as an empty list."""
    tx = F.try_variant_get(v, "$", DETAIL_DDL)
    return tx.withField(
        "vin",
        F.transform(
            tx.getField("vin"),
            lambda i: i.withField("witness", F.coalesce(i.getField("witness"), F.array().cast("array<string>"))),
        ),
    )


def validate_details(responses: DataFrame) -> DataFrame:
    """Add `reason` (NULL when valid) and `body_txid` (the body's txid) to detail responses."""
    r = spread(responses, "response_id").withColumn("_v", J.parse("body"))
    r = r.withColumn("reason", detail_reason(F.col("_v"), F.col("status_code")))
    return r.withColumn("body_txid", J.string(J.field(F.col("_v"), "$.txid"))).drop("_v")


def decode_details(responses: DataFrame) -> DataFrame:
    """Validate detail responses.  Adds `reason` (NULL when valid) and, for valid
    ones, `tx`: the typed transaction, with an absent witness as an empty list.
    """
    r = spread(responses, "response_id").withColumn("_v", J.parse("body"))
    r = r.withColumn("reason", detail_reason(F.col("_v"), F.col("status_code")))
    return r.withColumn("tx", F.when(F.col("reason").isNull(), typed_detail(F.col("_v")))).drop("_v")


def list_reason(v: Column, status_code: Column) -> Column:
    """Why a recent-mempool list response is rejected, or NULL when it is valid."""

    def elem_ok(e: Column) -> Column:
        return (
            J.is_object(e)
            & J.is_string(_f(e, "txid"))
            & J.is_integer(_f(e, "fee"))
            & J.is_integer(_f(e, "vsize"))
            & J.is_integer(_f(e, "value"))
        )

    return (
        F.when(status_code != 200, "http_status")
        .when(v.isNull(), "malformed_json")
        .when(~J.is_array(v), "not_an_array")
        .when(~_all(J.as_array(v), elem_ok), "bad_element")
    )


def decode_lists(responses: DataFrame) -> DataFrame:
    """Validate list responses.  Adds `reason` and, for valid ones, `items`:
    array<struct<txid, fee, vsize, value>> in list order.
    """
    r = responses.withColumn("_v", J.parse("body"))
    r = r.withColumn("reason", list_reason(F.col("_v"), F.col("status_code")))
    items = F.try_variant_get(F.col("_v"), "$", "array<struct<txid: string, fee: bigint, vsize: bigint, value: bigint>>")
    return r.withColumn("items", F.when(F.col("reason").isNull(), items)).drop("_v")


def list_entries(decoded_lists: DataFrame) -> DataFrame:
    """One row per element of each valid list: response_id, fetched_at, pos, txid, fee, vsize, value."""
    ok = decoded_lists.filter(F.col("reason").isNull())
    e = ok.select("response_id", "fetched_at", F.posexplode("items").alias("pos", "_e"))
    return e.select(
        "response_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        "_e.txid", "_e.fee", "_e.vsize", "_e.value",
    )
