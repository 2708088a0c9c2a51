"""Item lists encoded as a sparse binary matrix, for counting within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)


def get_membership_indices(
    item_lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and vocabulary index of every item, skipping items that are not in ``vocabulary``."""
    item_indices = pc.fill_null(
        pc.index_in(pc.list_flatten(item_lists), vocabulary), -1
    ).to_numpy()
    in_vocabulary = item_indices >= 0
    return (
        pc.list_parent_indices(item_lists).to_numpy()[in_vocabulary],
        item_indices[in_vocabulary],
    )
