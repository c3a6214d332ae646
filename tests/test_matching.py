"""Name suggestions and the latest earlier sale against brute force, and estimates that count empty texts."""

import random

from pyspark.sql import functions as F

import oracle
from helpers import header
from stowage import schemas
from stowage.functions.columns import distinct_estimate
from stowage.plans import accounts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_the_latest_sale_is_found_across_slices_of_any_length(spark):
    chance = random.Random(9)

    def moment():
        return chance.choice([f"2026-03-{chance.randint(1, 3):02d} {chance.randint(0, 23):02d}:00:0{chance.randint(0, 2)}", None, "soon"])

    # Made-up transactions; most belong to one account.
    names = ["A1"] * 8 + ["A2", "a1", ""]
    sales = [header(f"T{k}", chance.choice([*names, None]), amount=chance.choice([None, 1.5]), ts=moment()) for k in range(60)]
    sales += sales[:10]
    columns = schemas.CARD_TRANSACTION_HISTORY.fieldNames()
    cards = [
        tuple({"accountnumber": chance.choice(names), "transactionid": f"C{k}", "transactiontimestamp": moment()}.get(c) for c in columns)
        for k in range(120)
    ]
    cards += cards[:5]
    card = spark.createDataFrame(cards, schemas.CARD_TRANSACTION_HISTORY)
    headers = spark.createDataFrame(sales, schemas.SOURCES["retail_transaction_history"])

    def latest(row):
        account, at = row[columns.index("accountnumber")], row[columns.index("transactiontimestamp")]
        earlier = [(s[7], s[0], s[3]) for s in sales if s[2] == account and at and at != "soon" and s[7] and "2" <= s[7] < at and s[7] != "soon"]
        return max(earlier, key=lambda s: s[:2], default=(None, None, None))

    expected = sorted((row[columns.index("transactionid")], *map(str, latest(row)[1:])) for row in cards)
    for seconds in (1, 3600, 10**7):
        rows = accounts.last_retail_purchase(card, headers, seconds).collect()
        assert sorted((r["transactionid"], str(r["retail_transactionid"]), str(r["retail_amount"])) for r in rows) == expected
        assert all((r["seconds_since_sale"] or 1) > 0 for r in rows)


def test_estimates_count_empty_texts(spark):
    values = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "v string")
    assert oracle.rows_of_spark(values.agg(distinct_estimate("v"))) == [(2,)]
    assert oracle.rows_of_spark(values.filter(F.col("v").isNull()).agg(distinct_estimate("v"))) == [(0,)]
