"""Transactions of both chains in one table, and the hourly overview, against their parts."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.functions import json as J
from chainlens.plans import bitcoin, ethereum, mempool, onchain, prices

from .conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_transactions_carry_the_price_known_when_first_seen(spark, tables, scratch):
    d = data_dir(tables)
    onchain.chain_transactions(spark, d, scratch)
    rows = onchain.chain_transactions(spark, d, scratch).toPandas()
    assert not rows.duplicated(["chain", "txid"]).any()
    assert (rows.chain == "bitcoin").sum() == bitcoin.btc_tx_outputs(spark, d).select("txid").distinct().count()
    assert (rows.chain == "ethereum").sum() == ethereum.valid_rows(spark, d).select("txid").distinct().count()
    polled = onchain.chain_prices(spark.read.parquet(f"{d}/spot_responses.parquet")).toPandas().sort_values(["polled_at", "poll_id"])
    by_chain = dict(list(polled.groupby("chain")))
    for row in rows.itertuples():
        known = by_chain[row.chain]
        known = known[known.polled_at <= row.seen_at]
        if known.empty:
            assert pd.isna(row.price) and pd.isna(row.value_usd)
        else:
            assert row.price == known.price.iloc[-1]
            assert row.value_usd == row.amount * row.price


def test_hourly_overview_has_every_hour_and_its_latest_price(spark):
    d = data_dir("sf0.01")
    hours = onchain.chain_market_hourly(spark, d).toPandas().set_index("hour").sort_index()
    assert (hours.index.to_series().diff().dropna() == pd.Timedelta(hours=1)).all()
    quotes = prices.spot_quotes(spark, d).filter("coin = 'ethereum' and currency = 'usd'").toPandas().sort_values(["ts", "poll_id"])
    latest = quotes.groupby(quotes.ts.dt.floor("h")).price.last()
    assert hours.eth_usd.dropna().to_dict() == latest.to_dict()
    assert hours.n_blocks.sum() == mempool.mempool_block_series(spark, d).count()
    pages = ethereum.valid_rows(spark, d).select("txid", F.date_trunc("hour", "fetched_at").alias("hour")).distinct()
    assert hours.n_eth.sum() == pages.count()
    assert hours[["n_blocks", "n_btc", "n_eth"]].notna().all().all()


def test_one_json_value_and_nothing_else(spark):
    """The texts are made up for the test."""
    texts = {'{"a": 1}': True, " [1, 2]\n": True, "null": True, '"x"': True, "": False, " ": False, '{"a": 1': False,
             "{} {}": False, "1, 2": False, "{}] x": False, "1} x": False, '1, "b": 2': False, "{'a': 1}": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", J.is_document(F.col("text")).alias("ok"))
    assert {r.text: r.ok for r in rows.collect()} == texts
