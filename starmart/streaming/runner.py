"""Run file-source streaming jobs with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.files import Folder
from starmart.model import Table
from starmart.runtime import scratch_for_block
from starmart.sources.warehouse import Warehouse, WarehouseTransaction


@dataclass(frozen=True)
class StreamJob:
    """A job that applies micro-batches of ``arrivals`` to its target warehouse ``tables``.

    State is kept in those tables rather than in a state store, so arbitrarily late rows are not dropped by a
    watermark and executors do not have to hold every key ever seen.
    """

    name: str
    arrivals: Table
    tables: Sequence[Table]
    apply: Callable[[WarehouseTransaction, DataFrame], None]

    def start(
        self,
        input_path: str,
        warehouse: Warehouse,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files under ``input_path``, triggering every ``interval`` or with ``availableNow`` if unset.

        The checkpoint is stored in the warehouse, so a restart resumes where the job stopped.
        """
        with warehouse.transaction() as transaction:
            transaction.create(*self.tables)
        reader = warehouse.spark.readStream.schema(self.arrivals.ddl)
        # By default Spark ignores files a week older than the newest, which would drop late-arriving data.
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            reader.parquet(input_path)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.commit(warehouse, batch, batch_id)
            )
            .option("checkpointLocation", str(self._checkpoint(warehouse)))
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(
        self, input_path: str, warehouse: Warehouse, files_per_batch: int | None = None
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(
            input_path, warehouse, files_per_batch=files_per_batch
        ).awaitTermination()

    def commit(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch and record its ID in the same commit, so replayed batches are skipped.

        Raises ``CheckpointMismatch`` if the checkpoint differs from the one recorded in the warehouse.
        """
        stream_id = self._checkpoint(warehouse).read_json("metadata")["id"]
        with scratch_for_block(warehouse.spark), warehouse.transaction() as transaction:
            if transaction.claim_batch(self.name, stream_id, batch_id):
                self.apply(transaction, batch)

    def _checkpoint(self, warehouse: Warehouse) -> Folder:
        return warehouse.root / f"_checkpoints/{self.name}"
