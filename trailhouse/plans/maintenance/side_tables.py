"""Auxiliary tables that hold ids outside the events and identifies tables: quarantine, profiles and persons."""

from __future__ import annotations

from functools import partial

from trailhouse.plans.identity.persons import PersonTable
from trailhouse.plans.maintenance.profiles import UserProfiles
from trailhouse.plans.maintenance.replay import QuarantineReplay
from trailhouse.session import run_concurrently
from trailhouse.sources.batch_log import PurgeableLog
from trailhouse.sources.warehouse import Warehouse


class SideTables:
    """A warehouse's side tables. Tables that have not been written yet are empty."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.replay = QuarantineReplay(warehouse)
        self.quarantine = self.replay.loader.quarantine
        self.profiles = UserProfiles(warehouse.spark, f"{warehouse.path}/user_profiles")
        self.persons = PersonTable(warehouse.spark, f"{warehouse.path}/persons")

    @property
    def record_logs(self) -> list[PurgeableLog]:
        """The logs that hold raw records."""
        return [self.quarantine, self.replay.released]

    def refresh(self) -> None:
        """Merge all completed, unprocessed loads into the profiles and persons tables."""
        source_target_pairs = (
            (self.warehouse.events, self.profiles),
            (self.warehouse.identifies, self.persons),
        )
        merge_tasks = (
            partial(source.feed, target.merge, target.table.bookmark)
            for source, target in source_target_pairs
        )
        run_concurrently(self.warehouse.spark, *merge_tasks)

    def obsolete_folders(self) -> list[str]:
        """List the folders superseded by an erasure and pending deletion by their owner."""
        tables = (*self.record_logs, self.profiles.table, self.persons.table)
        return [folder for table in tables for folder in table.obsolete_folders()]


def obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List the obsolete folders of a warehouse's events, identifies and side tables."""
    return warehouse.obsolete_folders() + SideTables(warehouse).obsolete_folders()
