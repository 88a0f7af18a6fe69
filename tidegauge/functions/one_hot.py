"""Sparse one-hot encoding of categorical features.

The encoding is an array with one struct per feature: the ``index`` and ``name`` (``feature_category``) of the active
entry, both null for an unseen category. Row size is therefore independent of cardinality, and prepared data can be
used for training, profiling and checks without its vocabulary. Column metadata stores one ``OneHotBlock`` per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tidegauge.functions.columns import named, quote_identifier

BLOCKS_METADATA_KEY = "one_hot_blocks"


class OneHotBlock(NamedTuple):
    """Metadata for an encoded feature: its name, number of entries and a digest of its categories."""

    feature: str
    size: int
    digest: int


def encode(
    output_col: str, blocks: Sequence[OneHotBlock], category_indices: Sequence[Column]
) -> Column:
    """Build the sparse one-hot column from each feature's value and its index among that feature's categories."""
    entries = [
        F.struct(
            (category_index + offset).alias("index"),
            F.when(
                category_index >= 0,
                F.concat(F.lit(f"{block.feature}_"), named(block.feature)),
            ).alias("name"),
        )
        for block, category_index, offset in zip(
            blocks, category_indices, _block_offsets(blocks), strict=False
        )
    ]
    # The cast preserves field names, so the optimizer can prune the name expressions when only indexes are read.
    encoded = F.array(*entries).cast("array<struct<index: int, name: string>>")
    return encoded.alias(
        output_col,
        metadata={BLOCKS_METADATA_KEY: [block._asdict() for block in blocks]},
    )


def is_encoded(column: StructField) -> bool:
    """Check whether a column has one-hot encoding metadata."""
    return BLOCKS_METADATA_KEY in column.metadata


def get_blocks(column: StructField) -> list[OneHotBlock]:
    """Return the one-hot blocks from a column's metadata, or an empty list if it is not encoded."""
    return [
        OneHotBlock(**block) for block in column.metadata.get(BLOCKS_METADATA_KEY, ())
    ]


def width_of(column: StructField) -> int:
    """Return the number of numeric features that a column expands to."""
    return sum(block.size for block in get_blocks(column)) if is_encoded(column) else 1


def may_have_entry(column: StructField, entry_name: str) -> bool:
    """Check whether an entry name has the prefix of an encoded feature, even if the category is unseen."""
    return any(
        entry_name.startswith(f"{block.feature}_") for block in get_blocks(column)
    )


def entry_value(column: StructField, entry_name: str) -> Column:
    """Return 1 if the named entry is active and 0 otherwise."""
    return (
        F.array_contains(named(column.name)["name"], entry_name)
        .eqNullSafe(True)
        .cast("double")
    )


def hot_names(column: StructField) -> Column:
    """Return the distinct names of a row's active entries, including a null if it has an unseen category."""
    return F.array_distinct(named(column.name)["name"])


def dense(column: StructField) -> Column:
    """Expand the encoding to a dense 0/1 array. Each block is sliced from a constant array, so it costs only a copy."""
    blocks, slices = get_blocks(column), []
    for block_index, ((_, size, _), offset) in enumerate(
        zip(blocks, _block_offsets(blocks), strict=False)
    ):
        template = (
            f"concat(array_repeat(0D, {size}), array(1D), array_repeat(0D, {size}))"
        )
        slice_start = f"coalesce({offset + size + 1} - {quote_identifier(column.name)}[{block_index}].index, 1)"
        slices.append(f"slice({template}, {slice_start}, {size})")
    return F.expr(f"concat({', '.join(slices)})" if slices else "array_repeat(0D, 0)")


def _block_offsets(blocks: Sequence[OneHotBlock]) -> list[int]:
    return list(accumulate((block.size for block in blocks), initial=0))
