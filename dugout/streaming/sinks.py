"""Streaming sinks with exactly-once semantics.

Each micro-batch is committed under its batch ID. Spark replays an incomplete batch with the same ID
and rows, and a completed commit is never rewritten, so replays are idempotent.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from dugout import workspace
from dugout.layouts import to_ddl
from dugout.operators.ranking import first_per_key
from dugout.sources.commits import CommitLog


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` writer, and a ``read`` function returning the current result."""

    rows: DataFrame
    output_mode: str
    output_dir: str
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    # Settings that the checkpointed state depends on. They must not change across restarts.
    settings: Mapping[str, int | None] = field(default_factory=dict)

    def _hold_to_settings(self, checkpoint_dir: str) -> None:
        spark = self.rows.sparkSession
        path = f"{checkpoint_dir}/settings.json"
        if not workspace.exists(spark, path):
            workspace.publish_text(spark, path, json.dumps(self.settings))
        elif (
            saved_settings := json.loads(workspace.read_text(spark, path))
        ) != self.settings:
            raise ValueError(
                f"The saved state in {checkpoint_dir} needs {saved_settings}, not {self.settings}"
            )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as ``5 minutes`` or else with ``availableNow``."""
        spark = self.rows.sparkSession
        checkpoint_dir = f"{self.output_dir}/progress"
        if not workspace.exists(spark, checkpoint_dir) and workspace.glob(
            spark, f"{self.output_dir}/*/commit=*"
        ):
            # Batch IDs would restart at 0, so new batches would be mistaken for replays of existing commits.
            raise FileExistsError(
                f"{self.output_dir} holds commits but no saved progress of this stream"
            )
        if self.settings:
            self._hold_to_settings(checkpoint_dir)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table in which each batch writes only the keys it updated.

    ``merge`` reduces rows from multiple commits to one row per key. To limit the commits a reader must
    merge, every ``full_every``-th commit is compacted into a full snapshot.
    """

    commits: CommitLog
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    full_every: int = 20

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the rows that ``read`` merges: the latest full snapshot and subsequent commits."""
        commit_ids = [
            commit_id
            for commit_id in self.commits.numbers()
            if before is None or commit_id < before
        ]
        snapshot_id = max(
            (commit_id for commit_id in commit_ids if commit_id % self.full_every == 0),
            default=0,
        )
        return self.commits.read(
            [commit_id for commit_id in commit_ids if commit_id >= snapshot_id],
            self.schema,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self.merge(self.unmerged(before))

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Upsert one batch of changes. Return False if the batch was already committed."""
        if batch_id == 0 or batch_id % self.full_every:
            return self.commits.write(changes, batch_id)
        snapshot = self.merge(
            changes.withColumn("commit", lit(batch_id)).unionByName(
                self.unmerged(batch_id)
            )
        )
        is_new = self.commits.write(snapshot, batch_id)
        self.commits.mark_whole(batch_id)
        return is_new


def _force_batch_evaluation(
    write_batch: Callable[[DataFrame, int], bool],
) -> Callable[[DataFrame, int], None]:
    """Wrap a writer to evaluate replayed batches even if already committed, so that Spark rebuilds their state."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.save(format="noop", mode="append")

    return process_batch


def build_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's latest row per key into ``<output_dir>/<name>``."""
    table = UpsertTable(
        CommitLog(aggregated_df.sparkSession, f"{output_dir}/{name}"),
        to_ddl(dict(aggregated_df.dtypes)),
        lambda df: first_per_key(df, keys, [desc("commit")]).drop("commit"),
    )
    return StreamJob(
        aggregated_df,
        "update",
        output_dir,
        _force_batch_evaluation(table.upsert),
        table.read,
    )


def build_append_job(df: DataFrame, output_dir: str, name: str) -> StreamJob:
    """Build a job that appends a stream's rows to the table ``<output_dir>/<name>``."""
    commits = CommitLog(df.sparkSession, f"{output_dir}/{name}")
    schema = to_ddl(dict(df.dtypes))
    write_batch = _force_batch_evaluation(commits.write)
    return StreamJob(
        df,
        "append",
        output_dir,
        write_batch,
        lambda: commits.read(schema=schema).drop("commit"),
    )
