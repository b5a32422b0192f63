"""Vectorized processing of the ``text`` column in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Both the JVM and the Python worker hold several batches of text at a time, outside the executor's heap.
ARROW_BATCH_BYTES = 2**23
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps an array of texts to named metric columns with one value per text.
MetricsFn = Callable[[pa.Array], Mapping[str, ArrayLike]]


def sanitize_text(col_name: str = "text") -> Column:
    """Sanitize a text column for use by all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def with_text_metrics(
    docs: DataFrame,
    metrics_factory: Callable[[], MetricsFn],
    schema_ddl: str,
    batch_bytes: int = 2**21,
) -> DataFrame:
    """Add the per-text metric columns declared in ``schema_ddl`` to ``docs``, replacing any with the same names.

    ``metrics_factory`` is called once per task to load resources and return the metrics function. No shuffle is
    needed. If the session has no Arrow batch byte limit configured, it is set to `ARROW_BATCH_BYTES`.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metrics_fn = metrics_factory()
        for batch in batches:
            for metrics in map(metrics_fn, split_by_bytes(batch, batch_bytes)):
                yield pa.StructArray.from_arrays(
                    [pa.array(metrics[f.name], f.type) for f in fields], fields=fields
                )
        pa.default_memory_pool().release_unused()

    metrics_col = arrow_udf(compute_metrics, schema)(sanitize_text())
    # Wrap the UDF in a generator so it is evaluated once, even if a downstream filter references its columns.
    return docs.drop(*schema.names).select("*", inline(array(metrics_col)))


def split_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly equal byte size, each exceeding ``max_bytes`` by at most one text."""
    if not len(texts):
        return
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    )
    split_points = np.linspace(
        0, cumulative_bytes[-1], -(-cumulative_bytes[-1] // max_bytes) + 1
    )[1:]
    for start, end in pairwise(
        np.unique([0, *np.searchsorted(cumulative_bytes, split_points) + 1])
    ):
        yield texts[start:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points, and the offsets that delimit each text."""
    points = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
