"""Map-side row deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each ``key`` value within each batch."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
