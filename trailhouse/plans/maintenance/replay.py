"""Recover records that were quarantined only because of an invalid client timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from trailhouse.plans.ingest.collect import EVENT_RECORD
from trailhouse.plans.ingest.decode import BAD_CLIENT_TIME, decode_records, table_name
from trailhouse.plans.ingest.load import QUARANTINE_SCHEMA, Loader
from trailhouse.sources.batch_log import PurgeableLog
from trailhouse.sources.warehouse import Warehouse

_RECORD_KEY = ["load_id", "sequence_number"]


class QuarantineReplay:
    """Replays records with an invalid client timestamp using their server timestamp. Others remain quarantined."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.loader = Loader(warehouse)
        self.released = PurgeableLog(
            warehouse.spark, f"{warehouse.path}/quarantine/released", QUARANTINE_SCHEMA
        )

    def still_quarantined(self) -> DataFrame:
        """Return the quarantined records that have not been released for replay."""
        released_keys = self.released.read().select(*_RECORD_KEY)
        return self.loader.quarantine.read().join(
            released_keys, _RECORD_KEY, "left_anti"
        )

    def run(self) -> DataFrame:
        """Replay the recoverable records and return those released by this run.

        Records are first written to the ``released`` log as a numbered batch, then loaded under the same load ID.
        """
        self.finish_stopped_run()
        load_id = f"replay-{len(self.released.all_load_ids()) + 1:08d}"
        self.released.append(
            self.still_quarantined().filter(col("reason") == BAD_CLIENT_TIME), load_id
        )

        data = col("data")
        is_event = col("record_type") == EVENT_RECORD
        return self._load(load_id).select(
            "sequence_number",
            table_name().alias("table_name"),
            col("server_event_time").alias("event_time"),
            when(is_event, data["user_id"])
            .otherwise(data["prev_user_id"])
            .alias("user_id"),
            data["client_event_time"].alias("sent_client_time"),
        )

    def finish_stopped_run(self) -> None:
        """Reload the latest released batch. This adds no rows unless its run was interrupted."""
        for load_id in self.released.load_ids("replay-*")[-1:]:
            self._load(load_id)

    def _load(self, load_id: str) -> DataFrame:
        repaired = decode_records(self.released.read([load_id])).withColumns(
            {
                "client_event_time": col("server_event_time"),
                "verdict": col("record_type"),
            }
        )
        self.loader.store(repaired, load_id)
        return repaired
