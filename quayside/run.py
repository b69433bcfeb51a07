"""Run ID and start time of a job run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
RUN_ID_PATTERN = "[0-9]{8}_[0-9]{6}"


@dataclass(frozen=True)
class RunContext:
    """The run ID and start timestamp shared by all outputs of a run.

    The ID is used in table version names. Its ``YYYYMMDD_HHMMSS`` format ensures that the
    latest version sorts last.
    """

    id: str
    started_at: datetime

    def __post_init__(self) -> None:
        if not re.fullmatch(RUN_ID_PATTERN, self.id):
            raise ValueError(
                f"a run id must look like YYYYMMDD_HHMMSS, not {self.id!r}"
            )
        if self.started_at.tzinfo is None:
            raise ValueError("started_at needs a time zone")

    @classmethod
    def start(cls, run_id: str | None = None) -> RunContext:
        """Start a run at the current time. Pass an earlier run's ID to rerun or resume it."""
        now = datetime.now(timezone.utc)
        return cls(run_id or now.strftime(RUN_ID_FORMAT), now)

    def stamp(self, df: DataFrame, column: str) -> DataFrame:
        """Add a column with the run's UTC start time as an ISO 8601 string."""
        started_at_utc = self.started_at.astimezone(timezone.utc).replace(tzinfo=None)
        return df.withColumn(
            column, F.lit(started_at_utc.isoformat(timespec="microseconds"))
        )
