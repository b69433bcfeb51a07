"""As-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import present
from quayside.operators.ordered import latest, ordered_groups
from quayside.sources.workspace import materialize


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest state with the same key at or before the event time.

    All events are kept; null keys and null times never match. States must be unique by key
    and time. Both sides are unioned and sorted, then states are forward-filled, so the cost
    grows with the combined input size and no event-state pairs are generated.
    """
    state_columns = [name for name in states.columns if name not in keys]
    state_rows = states.where(present(*keys, state_time)).select(
        *keys,
        F.col(state_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*state_columns).alias("_state"),
    )
    event_rows = events.withColumns(
        {"_time": F.col(event_time), "_is_event": F.lit(True)}
    )
    timeline = materialize(event_rows.unionByName(state_rows, allowMissingColumns=True))
    return (
        ordered_groups(
            timeline, keys, [F.asc_nulls_first("_time"), "_is_event", event_id]
        )
        .preceding(_match=latest(F.col("_state")))
        .rows()
        .where("_is_event")
        .select(*events.columns, "_match.*")
    )
