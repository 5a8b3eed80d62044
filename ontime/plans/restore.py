"""Restore a pipeline store from an exported snapshot, and replay silver.

Restoring writes the snapshot's bronze and silver views, its ledgers and its
marts into the store's partitioned layout, so jobs can continue from the
exported state. It is one distributed write per table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.operators.clean import stamp_audit, to_silver
from ontime.plans.jobs import refresh_mart
from ontime.schemas import LAYERS, SILVER_COLUMNS, SOURCE_FILE, TRANSFORMED_AT
from ontime.sources.snapshot import Snapshot
from ontime.sources.store import Store


def restore_store(snapshot: Snapshot, store: Store, layers=("bronze", "silver"),
                  ledgers=tuple(LAYERS), marts=()) -> Store:
    """Copy the chosen layers, ledgers and marts of ``snapshot`` into ``store``."""
    if ledgers:
        store.init_layers()
    for layer in ledgers:
        store.append_ledger(layer, snapshot.ledger(layer))
    if "bronze" in layers:
        store.write_flights("bronze", snapshot.bronze(), [SOURCE_FILE])
    if "silver" in layers:
        # Bronze rows in the store lie together by file, so silver is written from them without a shuffle.
        bronze = store.read_flights("bronze") if "bronze" in layers else None
        silver = snapshot.silver(bronze=bronze).withColumn("flight_year", F.year("FL_DATE"))
        store.write_flights("silver", silver, [SOURCE_FILE, "flight_year"], rebalance=bronze is None)
    for mart in marts:
        table = snapshot.carrier_mart() if mart == "carrier" else snapshot.route_mart()
        store.write_mart(mart, table)
    return store


def replay_silver_files(store: Store, bronze: DataFrame, files_in_order: list[tuple[str, _dt.datetime]],
                        marts=("carrier", "route")) -> None:
    """Run one silver load and one incremental refresh per file, in order.

    ``files_in_order`` pairs each file name with its run time; run times must
    increase strictly. Each run types that file's bronze rows into silver
    stamped with its run time, then refreshes every mart with it. The rows are
    split by file once, so a run reads its own file only.
    """
    store.write_flights("bronze", bronze, [SOURCE_FILE], rebalance=True)
    last = None
    # The typing is the same for every file; only the stamp changes from run to run.
    typed = to_silver(store.read_flights("bronze"))
    columns = [c for c in SILVER_COLUMNS if c in typed.columns or c == TRANSFORMED_AT]
    typed = typed.withColumn("flight_year", F.year("FL_DATE"))
    for name, run_ts in files_in_order:
        if last is not None and run_ts <= last:
            raise ValueError("run times must increase strictly")
        last = run_ts
        rows = stamp_audit(typed.where(F.col(SOURCE_FILE) == name), TRANSFORMED_AT, run_ts)
        store.write_flights("silver", rows.select(*columns, "flight_year"),
                            [SOURCE_FILE, "flight_year"], rebalance=True)
        store.record_processed("silver", store.spark.range(1).select(F.lit(name).alias("file_name")), run_ts)
        for mart in marts:
            refresh_mart(store, mart, run_ts)
