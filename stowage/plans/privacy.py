"""Erasing people's data from the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.plans.loads import CARD_TARGET, CUSTOMER_ACCOUNT_TARGET, RETAIL_HISTORY_TARGET
from stowage.sinks.files import FILE, all_stored_rows, complete_replacements, replace_files
from stowage.sinks.warehouse import Warehouse

#: The tables that hold account numbers, and their column.
ACCOUNT_COLUMNS = {
    CUSTOMER_ACCOUNT_TARGET.base: "accountnumber",
    CARD_TARGET.base: "accountnumber",
    RETAIL_HISTORY_TARGET.base: "accountNumber",
}


def erase_accounts(
    warehouse: Warehouse, cluster: str, accounts: Sequence[str], others: Mapping[str, str] | None = None
) -> DataFrame:
    """Erase the rows of ``accounts`` from the cluster's tables; report ``target, rows_before, rows_erased, rows_after``.

    ``others`` names further tables that hold account numbers, each with its column, such as
    tables made from the loaded ones. For targets of atomic loads, the table behind the view is
    treated, rows of broken loads included. Account numbers are compared exactly; rows without one stay. Only files that hold one of
    the accounts are rewritten, those that earlier merges and compactions left behind
    included, so no stored file holds an erased row afterwards. If a run breaks off, run it
    again: it completes what is half done and erases the rest.
    """
    report = []
    targets = {f"{base}_{cluster}": column for base, column in ACCOUNT_COLUMNS.items()}
    for target, column in (targets | dict(others or {})).items():
        name = f"{target}_loads" if warehouse.exists(f"{target}_loads") else target
        complete_replacements(warehouse, name)
        erased = F.coalesce(F.col(column).isin(list(accounts)), F.lit(False))
        before, given = warehouse.table(name).agg(F.count(F.lit(1)), F.count_if(erased)).first()
        stored = all_stored_rows(warehouse, name)
        files = [row[0] for row in stored.filter(F.col(column).isin(list(accounts))).select(FILE).distinct().collect()]
        replace_files(warehouse, name, files, stored.filter(F.col(FILE).isin(files) & ~erased))
        report.append((target, before, given, warehouse.table(name).count()))
    return warehouse.spark.createDataFrame(report, "target string, rows_before long, rows_erased long, rows_after long")
