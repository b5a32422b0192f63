"""Detect benchmark contamination in a corpus using approximate string matching.

Matching is case-insensitive and collapses whitespace. Long items are split into overlapping passages. This never
misses a match of the whole item, since at least one passage must be within its share of the edit budget. Shorter
passages with a small stride detect partial quotations.

The corpus is never shuffled. Passages are sent to the executors in blocks of bounded size, with one scan per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from haulbook.llm.batches import code_points, sanitize_text, with_text_metrics
from haulbook.llm.qgrams import PassageIndex
from haulbook.operators.skew import broadcast_if_small
from haulbook.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id long, passage int, start int, end int, edits int>>"
)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRules:
    """Matching rules: a document leaks an item if it contains one of its passages within ``edit_percent`` edits.

    Items are split into equal-length passages of at most ``passage_chars``, with 50% overlap. Passages of
    ``excerpt_chars`` are numbered after those, with a stride small enough to detect a verbatim excerpt of that length
    at any offset. Items shorter than ``min_item_chars`` are skipped because they would match by chance. ``q`` and
    ``block_chars`` only affect performance.
    """

    edit_percent: int = 10
    passage_chars: int = 160
    min_item_chars: int = 25
    q: int = 8
    block_chars: int = 2**20
    excerpt_chars: int = 80

    def __post_init__(self) -> None:
        lengths = (self.passage_chars, self.excerpt_chars, self.min_item_chars, self.q)
        if not 0 <= self.edit_percent < 50 or min(lengths) < 1:
            raise ValueError("Edits must be under 50 percent, and all lengths positive")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching ``doc_id``, ``item_id`` and ``passage``, with its ``edits`` and document span.

    ``start`` and ``end`` are code point offsets, with ``end`` exclusive. If several spans match, the one with the
    fewest edits is returned, with ties going to the earliest. Texts are searched in full regardless of length. Null or
    empty documents and items never match. Items are deduplicated, but documents are not. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    passages = materialize(_split_into_passages(benchmark, rules), "passages")
    num_blocks = math.ceil(
        (passages.agg(F.sum(F.length("text"))).first()[0] or 1) / rules.block_chars
    )
    block_leaks = []
    for block_id in range(num_blocks):
        block = passages.where(
            pmod(xxhash64("item_id", "passage", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        searched = with_text_metrics(
            docs.select("doc_id", "text"),
            partial(_PassageSearcher, block, rules),
            _LEAKS_SCHEMA,
        )
        block_leaks.append(
            materialize(searched.select("doc_id", inline("leaks")), "leaks")
        )
    return reduce(DataFrame.union, block_leaks)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``leaks`` from `find_leaks`, replacing any columns of those names.

    Rows with the same ``doc_id`` get the same result, with null IDs treated as equal.
    """
    leak = struct("item_id", "passage", "start", "end", "edits")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(leak)).alias("leaks"))
    )
    leaks = broadcast_if_small(materialize(leaks, "leaks"))
    base_df = docs.drop("contaminated", "leaks")
    return base_df.join(leaks, base_df.doc_id.eqNullSafe(leaks.doc_id), "left").select(
        base_df["*"],
        leaks.leaks.isNotNull().alias("contaminated"),
        coalesce(leaks.leaks, array()).alias("leaks"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows whose ``doc_id`` has no leaks, with all columns unchanged."""
    contaminated_ids = broadcast_if_small(
        materialize(
            find_leaks(docs, benchmark, rules).select("doc_id").distinct(), "leaking"
        )
    )
    return docs.join(
        contaminated_ids, docs.doc_id.eqNullSafe(contaminated_ids.doc_id), "left_anti"
    )


def _split_into_passages(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    items = benchmark.select(
        "item_id",
        trim(regexp_replace(sanitize_text(), r"[\x00-\x20]+", " ")).alias("text"),
    )
    length = F.length("text").cast("long")
    num_halves = 2 * ceil(length / rules.passage_chars)
    start, end = (
        floor((col("passage") + step) * length / num_halves).cast("int")
        for step in (0, 2)
    )
    # With this stride, an excerpt that starts between two short passages is within the nearer one's edit budget.
    stride = 2 * (rules.excerpt_chars * rules.edit_percent // 100) + 1
    max_offset = length - rules.excerpt_chars
    num_strides = ceil(max_offset / stride)
    num_excerpts = when(max_offset > 0, num_strides + 1).otherwise(0)
    excerpt_idx = col("passage") - (num_halves - 1)
    excerpt = substr(
        "text",
        floor(excerpt_idx * max_offset / num_strides).cast("int") + 1,
        lit(rules.excerpt_chars),
    )
    text = when(excerpt_idx >= 0, excerpt).otherwise(
        substr("text", start + 1, end - start)
    )
    return (
        items.distinct()
        .where(length >= rules.min_item_chars)
        .withColumn(
            "passage",
            explode(sequence(lit(0), (num_halves - 2 + num_excerpts).cast("int"))),
        )
        .select("item_id", "passage", text.alias("text"))
    )


class _PassageSearcher:
    """Searches batches of texts for one block of passages."""

    def __init__(self, passages: pa.Table, rules: LeakRules):
        lengths = pc.utf8_length(passages["text"]).to_numpy().astype(np.int64)
        max_edits = lengths * rules.edit_percent // 100
        # The q-gram lemma guarantees an intact q-gram only up to this length, so short passages get their own index.
        qgram_sizes = np.minimum(lengths // (max_edits + 1), rules.q)
        # Texts are concatenated for searching, separated by padding wider than any alignment band.
        self._padding = 3 * int(max_edits.max(initial=0)) + 2
        self._indexes = []
        # An index's largest edit budget sets its alignment band width, so the many excerpts are indexed separately.
        is_long = lengths > rules.excerpt_chars
        for q, group_is_long in sorted(
            set(zip(qgram_sizes.tolist(), is_long.tolist()))
        ):
            mask = (qgram_sizes == q) & (is_long == group_is_long)
            group = passages.filter(mask)
            index = PassageIndex(
                *code_points(pc.utf8_lower(group["text"].combine_chunks())),
                max_edits[mask],
                q,
            )
            self._indexes.append(
                (
                    index,
                    list(
                        zip(group["item_id"].to_pylist(), group["passage"].to_pylist())
                    ),
                )
            )

    def __call__(self, texts: pa.Array) -> dict[str, list[list[tuple]]]:
        normalized, offsets, dropped = self._fold(texts)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for index, passage_keys in self._indexes:
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for match in index.search(normalized):
                start, last = (
                    pos + np.searchsorted(dropped, pos, "right")
                    for pos in (match.start, match.end - 1)
                )
                row = np.searchsorted(offsets, (start + last) // 2, "right") - 1
                text_start = offsets[row] + self._padding
                text_end = offsets[row + 1] - self._padding
                candidate = (
                    match.edits,
                    max(start, text_start) - text_start,
                    min(last + 1, text_end) - text_start,
                )
                best[row, match.passage] = min(
                    candidate, best.get((row, match.passage), candidate)
                )
            for (row, passage), (edits, start, end) in best.items():
                leaks[row].append((*passage_keys[passage], start, end, edits))
        return {"leaks": leaks}

    def _fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lowercase and pad the texts, and collapse whitespace.

        Return the code points, the text offsets before collapsing, and the output positions where spaces were dropped.
        """
        padding = pa.scalar(" " * self._padding, texts.type)
        points, offsets = code_points(
            pc.binary_join_element_wise(padding, padding, pc.utf8_lower(texts))
        )
        points = np.maximum(points, _SPACE)
        points[
            (offsets[:, None] + np.arange(-self._padding, self._padding)) % len(points)
        ] = 0
        is_space = points == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        return (
            np.delete(points, extra_spaces),
            offsets,
            extra_spaces - np.arange(len(extra_spaces)),
        )
