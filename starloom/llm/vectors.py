"""Reading embedding columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of the vectors that aren't null and hold only finite numbers."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    for width in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == width)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = values.to_numpy(zero_copy_only=False).reshape(-1, width)
        fine = np.isfinite(matrix).all(1)
        yield rows[fine], matrix[fine]
