"""The bronze, silver and gold tables and the streaming checkpoints of one retail chain."""

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktide import schemas
from stocktide.policy import Policy
from stocktide.session import scratch_path
from stocktide.sources.folders import Folder
from stocktide.sources.revised import CleanEvents, CollisionLog, VersionedRows
from stocktide.sources.tables import Log, Table

_GENERATION_DIR_PATTERN = re.compile(r"generation-(\d+)")
_PUBLISHED = "published"


class Warehouse:
    """The tables under ``root``. Opening a warehouse creates any missing bronze and silver tables.

    Tables and streaming checkpoints are stored together in the latest generation directory,
    because they must stay consistent with each other.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        matches = filter(
            None, map(_GENERATION_DIR_PATTERN.fullmatch, Folder(spark, root).names())
        )
        self.generation = max((int(match[1]) for match in matches), default=1)
        self.path = f"{root}/generation-{self.generation}"

        self.log = Log(spark, f"{self.path}/bronze/events", schemas.EVENTS)
        self.market = self.table("bronze/market_prices", schemas.MARKET)
        self.market_set_aside = self.table(
            "bronze/market_set_aside", schemas.MALFORMED_LINES
        )

        self.baseline = self.table("silver/baseline", schemas.BASELINE)
        self.quarantine = self.table("silver/quarantine", schemas.QUARANTINE)
        self.reopenings = self.table("silver/reopenings", schemas.REOPENINGS)
        self.openings = self.table("silver/decided_openings", schemas.OPENINGS)
        self.totals = self.table("silver/totals", schemas.TOTALS)
        decisions = self.table(
            "silver/clean_events", schemas.STAGED_DECISIONS, "window_week"
        )
        archive = self.table("period/closed_events", schemas.ARCHIVED, "window_week")
        self.clean = CleanEvents(
            pending=self.table("silver/pending_events", schemas.CLEAN),
            decisions=VersionedRows(decisions, self.reopenings),
            archive=VersionedRows(archive, self.reopenings),
            carried=self.table("period/baseline", schemas.CARRIED_BASELINE),
        )
        collision_syncs = self.table("silver/collisions", schemas.COLLISION_SYNCS)
        self.collisions = CollisionLog(VersionedRows(collision_syncs, self.reopenings))

        self.inventory = self.table("gold/inventory_by_store", schemas.INVENTORY)
        self.channel_sales = self.table("gold/sales_by_channel", schemas.CHANNEL_SALES)
        self.alerts = self.table("gold/stock_alerts", schemas.ALERTS)
        self.alert_changes = self.table("gold/alert_changes", schemas.ALERT_CHANGES)
        self.published_folder = f"{root}/{_PUBLISHED}"

        for table in (
            self.log,
            self.baseline,
            decisions,
            self.quarantine,
            collision_syncs,
        ):
            table.create()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, scratch_path(spark))

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return the table at the relative path ``name`` in this warehouse."""
        return Table(self.spark, f"{self.path}/{name}", schema, partition_by)

    def revision(self) -> int:
        """Return the most recently started revision, or 0 if there is none."""
        return self.reopenings.mark() or 0

    def staged(self) -> DataFrame:
        """Return the events decided by the latest revision, with their previous decisions."""
        return self.clean.decisions.table.read(after=self.revision() - 1)

    def register_views(self) -> None:
        """Register snapshots of the standard tables as temp views named after their directories."""
        bronze = (self.log, self.market, self.market_set_aside)
        gold = (self.inventory, self.channel_sales, self.alerts, self.alert_changes)
        views = {
            table.name: table
            for table in (*bronze, self.baseline, self.quarantine, *gold)
        }
        views |= {"clean_events": self.clean, "collisions": self.collisions}
        for name, table in views.items():
            table.read().createOrReplaceTempView(name)

    def publish(self, table: Table) -> None:
        """Export a table to ``published/NAME`` under the root, as plain Parquet for any reader.

        The rows are staged under ``drafts/`` first. The previous version is moved to ``retired/``.
        """
        root = Folder(self.spark, self.root)
        unique_name = f"{table.name}-{uuid.uuid4().hex}"
        table.read().write.parquet(f"{self.root}/drafts/{unique_name}")
        if root.exists(f"{_PUBLISHED}/{table.name}"):
            root.move(f"{_PUBLISHED}/{table.name}", f"retired/{unique_name}")
        root.move(f"drafts/{unique_name}", f"{_PUBLISHED}/{table.name}")

    def published(self, table: Table) -> DataFrame | None:
        """Read a table's published rows, if any. The result is valid until it is republished."""
        if not Folder(self.spark, self.published_folder).exists(table.name):
            return None
        return self.spark.read.schema(table.schema).parquet(
            f"{self.published_folder}/{table.name}"
        )

    def pin_rules(self, policy: Policy) -> None:
        """Persist the channel priorities and window length. Fail if the stored ones differ."""
        rules = {
            "channels": dict(policy.channel_priority),
            "window_seconds": policy.window_seconds,
        }
        Folder(self.spark, self.path).pin(
            "_rules.json", json.dumps(rules, sort_keys=True)
        )

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.path}/progress/{stream_name}"

    def reset(self) -> "Warehouse":
        """Atomically reset all tables and checkpoints by starting an empty generation.

        The previous generation is never read again. Its files are left for manual cleanup.
        """
        Folder(self.spark, self.root).make(f"generation-{self.generation + 1}")
        return Warehouse(self.spark, self.root)
