"""Publish-time watermarks for jobs that use Spark's native windows with a fixed allowed lateness."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.functions.times import DAY, SECOND, shift_time
from curbside.operators.copies import deduplicate_within_batches
from curbside.schemas import TIME
from curbside.streaming.runner import BatchWriter, StreamRun

# Large enough to shift timestamps in the year 1 past the Unix epoch.
_MIN_EPOCH_OFFSET = 2000 * 366 * DAY


@dataclass(frozen=True)
class Watermark:
    """A watermark on `publish_time`, delayed by the run's allowed lateness and also advanced by its ticks.

    Spark's watermark starts at the Unix epoch and treats all earlier rows as late. Publish times
    are therefore shifted forward by a multiple of `step_seconds`, which keeps windows aligned, and
    `execute` shifts every timestamp in the result back.
    """

    run: StreamRun
    step_seconds: int = 1

    def on(self, df: DataFrame) -> DataFrame:
        """Apply the watermark to `df`.

        Ticks are unioned in for this step only. Apply filters first: a later filter on any other
        column would be pushed down below the watermark and drop the ticks.
        """
        shifted_time = shift_time("publish_time", self._lift)
        return (
            df.unionByName(
                self.run.ticks().withColumn("_tick", shifted_time),
                allowMissingColumns=True,
            )
            .withColumn("publish_time", shifted_time)
            .withWatermark("publish_time", f"{self.run.lateness} seconds")
            .filter(~col("publish_time").eqNullSafe(col("_tick")))
            .drop("_tick")
        )

    def once(self, df: DataFrame) -> DataFrame:
        """Apply the watermark as in `on` and deduplicate by `message_id`."""
        watermarked_df = self.on(deduplicate_within_batches(df, ["message_id"]))
        return watermarked_df.dropDuplicates(["publish_time", "message_id"])

    def execute(self, results_df: DataFrame, sink: BatchWriter) -> None:
        """Undo the time shift and run the job. All timestamps in `results_df` must derive from publish times."""
        timestamp_cols = [
            field.name for field in results_df.schema if field.dataType == TIME
        ]
        restored_df = results_df.withColumns(
            {name: shift_time(name, -self._lift) for name in timestamp_cols}
        )
        self.run.execute(restored_df, sink, on_watermark=True)

    @property
    def _lift(self) -> int:
        return _MIN_EPOCH_OFFSET + -_MIN_EPOCH_OFFSET % (self.step_seconds * SECOND)
