"""Deduplicate redelivered updates in the feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream of updates by ``update_id``."""
    return deduplicate_locally(updates).dropDuplicates(["update_id"])


def deduplicate_locally(updates: DataFrame) -> DataFrame:
    """Deduplicate updates within each Arrow batch, without a shuffle or streaming state.

    This limits skew: on a stream, ``dropDuplicates`` alone would send every duplicate of a hot key to one task.
    """
    return updates.mapInArrow(_deduplicate_arrow_batches, updates.schema)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["update_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
