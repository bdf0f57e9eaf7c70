"""Tests for per-task input size when deduplicating a full feed against the store."""

from __future__ import annotations

from closebell.ingest.maintenance import append_new
from closebell.storage.store import Store
from tests.event_log import recorded_stages
from tests.scaling.markets import generate_noisy_market


def test_append_scans_few_files_per_task_regardless_of_session_split_size(
    cluster_like, tmp_path
):
    bars = generate_noisy_market(cluster_like, 30, 100)[0]
    store = Store(cluster_like, str(tmp_path))
    store.prices.replace(bars.filter("ticker != 'ERNS'").repartition(29))
    cluster_like.conf.set("spark.sql.files.minPartitionNum", "1")
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    with recorded_stages(cluster_like, tmp_path) as stages:
        assert (
            append_new(store, bars.filter("ticker IN ('ERNS', 'F00001')")).count()
            == 100
        )
    assert max(stage.most_scanned for stage in stages) <= 1_500
    assert cluster_like.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
