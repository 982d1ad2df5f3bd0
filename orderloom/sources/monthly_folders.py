"""Orders stored as plain Parquet, partitioned by purchase month: `purchase_month=2018-03-01/`."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.measures import purchase_month
from orderloom.operators.merge import get_changed_rows
from orderloom.session import cached
from orderloom.sources.folders import Location
from orderloom.tables import ORDERS

MONTH_COLUMN = "purchase_month"


class MonthPartitionedOrders:
    """An orders table with one partition directory per month under `root`."""

    def __init__(self, root: Location):
        self.root = root

    def create(self, orders: DataFrame) -> None:
        """Write the initial partitions."""
        _write_by_month(orders, self.root)

    def read(self) -> DataFrame:
        """Read the orders, including the month partition column."""
        return self.root.spark.read.schema(
            f"{ORDERS.schema}, {MONTH_COLUMN} date"
        ).parquet(self.root.path)

    def refresh(self, incoming_df: DataFrame, refresh_id: str) -> list[str]:
        """Upsert orders by rewriting only the affected partitions, and return their months.

        Unlike a dynamic partition overwrite, this clears a partition that loses its last order, and
        backs up replaced partitions in `_refreshes/<refresh_id>/old`. All new partitions are staged
        before the first swap, so rerunning with the same `refresh_id` resumes an interrupted refresh.
        """
        work_dir = self.root / "_refreshes" / refresh_id
        if not work_dir.exists():
            self._prepare(incoming_df).move_to(work_dir)
        months = json.loads((work_dir / "months.json").read_text())
        if not (work_dir / "done").exists():
            for month in months:
                self._swap(f"{MONTH_COLUMN}={month}", work_dir)
            (work_dir / "done").write_text("")
        return months

    def _prepare(self, incoming_df: DataFrame) -> Location:
        staging_dir = self.root / "_staging" / uuid4().hex
        stored_df = self.read()
        with cached(get_changed_rows(stored_df, incoming_df, ORDERS)) as changed_df:
            old_months_df = changed_df.select("previous.*").select(purchase_month())
            affected_months_df = (
                changed_df.select(purchase_month())
                .union(old_months_df)
                .dropna()
                .distinct()
            )
            months = sorted(
                month
                for (month,) in affected_months_df.selectExpr(
                    f"string({MONTH_COLUMN})"
                ).collect()
            )
            retained_df = stored_df.filter(
                col(MONTH_COLUMN).cast("string").isin(months)
            )
            retained_df = retained_df.join(changed_df, "order_id", "left_anti").select(
                ORDERS.columns
            )
            _write_by_month(
                retained_df.union(changed_df.select(ORDERS.columns)),
                staging_dir / "new",
            )
        (staging_dir / "months.json").write_text(json.dumps(months))
        return staging_dir

    def _swap(self, partition: str, work_dir: Location) -> None:
        """Swap in a partition. Idempotent: the backup exists once the live directory is moved."""
        live_dir = self.root / partition
        backup_dir = work_dir / "old" / partition
        new_dir = work_dir / "new" / partition
        if live_dir.exists() and not backup_dir.exists():
            live_dir.move_to(backup_dir)
        backup_dir.make()
        if new_dir.exists():
            new_dir.move_to(live_dir)


def _write_by_month(orders: DataFrame, output_dir: Location) -> None:
    """Write orders by month. Rebalancing splits skewed months across tasks for even file sizes."""
    rebalanced_df = orders.select("*", purchase_month()).hint("rebalance", MONTH_COLUMN)
    rebalanced_df.write.partitionBy(MONTH_COLUMN).parquet(output_dir.path)
