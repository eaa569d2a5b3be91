"""Size-bounded collects to the driver and broadcast joins of driver-side data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termloom.workspace.tables import create_local_df

# Maximum number of classes, clusters or centroids in a model.
MAX_GROUPS = 100_000


def collect_if_few(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return None."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None


def collect_groups(rows: DataFrame, description: str) -> list[Row]:
    """Collect one row per class, cluster or centroid. Raise ValueError above ``MAX_GROUPS``."""
    collected = collect_if_few(rows, MAX_GROUPS)
    if collected is None:
        raise ValueError(f"there are more than {MAX_GROUPS} {description}")
    return collected


def join_groups(
    rows: DataFrame, on: str, groups: Iterable[Sequence], columns: str
) -> DataFrame:
    """Join driver-side values for each group, given as ``(id, *values)``, to ``rows``.

    ``columns`` is the DDL schema of the values. Up to ``MAX_GROUPS`` groups are broadcast.
    """
    groups = list(groups)
    id_type = rows.schema[on].dataType.simpleString()
    groups_df = create_local_df(rows.sparkSession, groups, f"{on} {id_type}, {columns}")
    return rows.join(
        F.broadcast(groups_df) if len(groups) <= MAX_GROUPS else groups_df, on
    )
