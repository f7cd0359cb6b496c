"""The volume monitor over deliveries that wait together."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from regflow.streaming import landing, volume
from regflow.workspace import new_workspace


def test_waiting_deliveries_share_a_batch(spark):
    ws = new_workspace(spark, "test_volume_stream")
    os.makedirs(f"{ws}/landing")
    for i, state in enumerate(["Actif", "Fermé", "Actif"]):  # rows made up for the test
        pq.write_table(pa.table({"siret": ["1"] * (i + 1), "etat_admin_etab": [state] * (i + 1)}), f"{ws}/landing/{i}.parquet")
    query = volume.monitor_deliveries(spark, f"{ws}/landing", f"{ws}/partials", f"{ws}/monitor", f"{ws}/checkpoint")
    landing.run_until_idle(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [3]
    found = volume.read_monitor(spark, f"{ws}/monitor").orderBy("fichier").collect()
    assert [(r.fichier, r.total_rows, r.rows_actifs, r.rows_fermes) for r in found] == [
        ("0.parquet", 1, 1, 0), ("1.parquet", 3, 1, 2), ("2.parquet", 6, 4, 2)]
