"""An area read from files stored by place."""

import random
import re

from stowage import schemas
from stowage.plans import places
from stowage.sinks.warehouse import Warehouse


def test_an_area_opens_few_files_and_gives_all_its_rows(spark):
    chance = random.Random(11)
    columns = schemas.CARD_TRANSACTION_HISTORY.fieldNames()

    def card(k, latitude, longitude):
        return tuple({"transactionid": f"C{k}", "latitude": latitude, "longitude": longitude}.get(c) for c in columns)

    # Made-up positions: spread evenly, one with many rows, and some that aren't valid.
    even = [card(k, f"{chance.uniform(0, 80):.4f}", f"{chance.uniform(-80, 0):.4f}") for k in range(20_000)]
    odd = [card("hot", "30.0", "-30.0")] * 1000 + [card("odd", *p) for p in ((None, "1"), ("", "N/A"), ("91", "0"), ("30", "1e1"))]
    wh = Warehouse.fresh(spark, "places")
    places.store_by_place(wh, spark.createDataFrame(even + odd, schemas.CARD_TRANSACTION_HISTORY).repartition(4), rows_per_file=100)
    stored = wh.table("card_transactions_by_place")
    assert stored.count() == len(even + odd)
    n_files = len(stored.inputFiles())
    assert n_files >= 200
    at = columns.index("latitude")
    for south, west in ((20, -40), (30, -30), (60, -80), (5, -70)):
        found = places.read_area(wh, south, south + 20, west, west + 20)
        expected = [r for r in even + odd[:1000] if south <= float(r[at]) <= south + 20 and west <= float(r[at + 1]) <= west + 20]
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().get("numFiles").get().value() <= n_files / 5


def test_files_without_a_listed_area_are_read(spark):
    wh = Warehouse.fresh(spark, "places")
    row = tuple({"latitude": "1", "longitude": "1"}.get(c) for c in schemas.CARD_TRANSACTION_HISTORY.fieldNames())
    one = spark.createDataFrame([row], schemas.CARD_TRANSACTION_HISTORY)
    places.store_by_place(wh, one)
    wh.append(one, "card_transactions_by_place")
    assert places.read_area(wh, 1, 1, 1, 1).count() == 2
    assert places.read_area(wh, 2, 3, 1, 1).count() == 0
    places.store_by_place(wh, one.limit(0))
    assert wh.table("card_transaction_areas").count() == 2


def test_a_latitude_is_read_once_for_all_bands(spark):
    row = tuple({"latitude": "2.5", "longitude": "1"}.get(c) for c in schemas.CARD_TRANSACTION_HISTORY.fieldNames())
    placed = places.in_bands(spark.createDataFrame([row], schemas.CARD_TRANSACTION_HISTORY), [1.0, 2.0, 3.0])
    assert placed.first()["_band"] == 2
    per_edge = re.findall(r"lambdafunction\((.*?)<(.*?),", placed._jdf.queryExecution().optimizedPlan().toString())
    assert per_edge and all(re.fullmatch(r" _latitude#\d+\)", latitude) for _, latitude in per_edge)
