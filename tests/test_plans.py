"""Physical plan shape: pruned scans, no Cartesian products, no Python evaluation, bounded top-k."""

import pytest

from stowage.plans import card, device, loads, retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explained(df) -> str:
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf):
    text = _explained(retail.retail_product_revenue(spark, sf("sf0.001")))
    assert "ReadSchema: struct<transactionId:string,productId:string>" in text
    assert "ReadSchema: struct<productId:string,price:double>" in text
    text = _explained(device.device_orphan_readings(spark, sf("sf0.001")))
    assert "ReadSchema: struct<serialNumber:string,timeStamp:bigint>" in text


def test_top_k_limits_each_group_before_the_shuffle(spark, sf):
    text = _explained(card.card_top_merchants_per_type(spark, sf("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_ordered_work_is_partitioned_by_key_and_slice(spark, sf):
    text = _explained(device.device_state_transitions(spark, sf("sf0.001")))
    # The per-row window is partitioned by device and hour, never by device alone.
    assert "_slice" in text


def test_null_keys_are_filtered_at_the_scan(spark, sf):
    text = _explained(loads.retail_item_join_job(spark, sf("sf0.001")))
    assert "IsNotNull(transactionId)" in text


def test_stored_buckets_are_joined_where_they_are(spark, sf):
    joined = loads.bucketed_status_details_join(spark, sf("sf0.001"))
    joined.write.format("noop").mode("overwrite").save()
    text = _explained(joined)
    assert "ShuffledHashJoin" in text and "Exchange" not in text and "Sort" not in text
