"""Deterministic train, validation and test splits based on row content, independent of order and partitioning.

Every row gets a seeded hash (``_ticket``). Within each stratum, the lowest hashes go to test and the next to
validation. Exact split sizes require two hash cutoffs per stratum. These are found by radix selection, which counts
hashes by their leading bits in a few narrow passes at any table size, without sorting the rows. With many strata
the hashes are ranked instead, which gives the same split.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tidegauge.functions.columns import named, quote_identifier
from tidegauge.operators.joins import lookup
from tidegauge.operators.ordering import with_group_position
from tidegauge.settings import SplitSettings
from tidegauge.workspace import materialize

SPLIT_COLUMN = "split"
TRAIN, VAL, TEST = "train", "val", "test"

HASH_BITS = 60
BITS_PER_PASS = 12
# Maximum number of strata for radix selection, which bounds the counts collected to the driver per pass.
COUNTED_STRATA = 100
# Duplicates of a row are re-expanded in chunks of this size, so they can be spread across tasks.
COPIES_PER_TASK = 50_000


def split_sizes(n: int, settings: SplitSettings) -> tuple[int, int]:
    """Return the test and validation sizes for ``n`` rows, rounded up in exact arithmetic. Test is allocated first."""
    test_fraction = Fraction(str(settings.test_size))
    val_fraction = Fraction(str(settings.val_size))
    test_size = math.ceil(n * test_fraction)
    return test_size, math.ceil((n - test_size) * val_fraction / (1 - test_fraction))


def apportion(total: int, sizes: Mapping[Hashable, int]) -> Counter:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    n = max(sum(sizes.values()), 1)
    quotas = Counter({stratum: total * size // n for stratum, size in sizes.items()})
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(total * sizes[stratum] % n), stratum is None, stratum),
    )
    quotas.update(by_remainder[: total - quotas.total()])
    return quotas


def assign_splits(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    stratum: Column | None = None,
    unique_key: Sequence[str] = (),
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, allocated proportionally across strata.

    With a ``unique_key`` the result is a plain projection of ``df``. Without one, duplicate rows are numbered first,
    at the cost of one shuffle, so that each gets its own hash.
    """
    return splits_and_train_size(df, settings, stratum, unique_key)[0]


def splits_and_train_size(
    df: DataFrame,
    settings: SplitSettings,
    stratum: Column | None = None,
    unique_key: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Return the result of ``assign_splits`` and the train row count, which requires no extra pass."""
    if unique_key:
        hashed_df = df.withColumn(
            "_ticket", _ticket(settings.seed, *map(named, unique_key))
        )
    else:
        hashed_df = materialize(_hash_duplicate_rows(df, settings.seed))
    hashed_df = hashed_df.withColumn(
        "_stratum", (F.lit(0) if stratum is None else stratum).cast("string")
    )

    counts = _count_buckets(hashed_df, HASH_BITS - BITS_PER_PASS)
    if len(counts) > COUNTED_STRATA:
        split_df, n = _split_by_rank(hashed_df, settings)
    else:
        cutoffs = _find_cutoffs(hashed_df, counts, settings)
        # Fast path: most hashes are above every stratum's cutoffs, so a single comparison assigns them to train.
        train_case = F.when(
            F.col("_ticket") >= max((cutoff.low for cutoff in cutoffs), default=0),
            TRAIN,
        )
        holdout_cases = [
            F.when(cutoff.in_stratum() & (F.col("_ticket") < cutoff.low), cutoff.split)
            for cutoff in cutoffs
        ]
        split_df = hashed_df.withColumn(
            SPLIT_COLUMN, F.coalesce(train_case, *holdout_cases, F.lit(TRAIN))
        )
        n = sum(sum(buckets.values()) for buckets in counts.values())
    return split_df.drop("_stratum", "_ticket"), n - sum(split_sizes(n, settings))


def hash_split(id_col: Column, settings: SplitSettings = SplitSettings()) -> Column:
    """Assign a split by hashing the id. Sizes are approximate, but assignments stay stable as the table grows."""
    digest = F.md5(F.concat(id_col.cast("string"), F.lit(str(settings.seed))))
    normalized_hash = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
    holdout_fraction = settings.test_size + settings.val_size
    return (
        F.when(normalized_hash < settings.test_size, TEST)
        .when(normalized_hash < holdout_fraction, VAL)
        .otherwise(TRAIN)
    )


def fold_number(id_col: Column, folds: int, seed: int) -> Column:
    """Assign a pseudo-random fold from 1 to ``folds``. Rows with the same id get the same fold."""
    return (_ticket(seed, F.lit("fold"), id_col) % folds + 1).cast("int")


def split_shapes(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each split."""
    return df.groupBy(SPLIT_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns) - 1).alias("column_count"),
    )


def _ticket(seed: int, *key_cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - HASH_BITS)


def _hash_duplicate_rows(df: DataFrame, seed: int) -> DataFrame:
    # Hashing skips nulls, so pair each value with a null flag to distinguish (null, x) from (x, null).
    def to_hashable_sql(name: str) -> str:
        return (
            f"to_json({quote_identifier(name)})"
            if isinstance(df.schema[name].dataType, MapType)
            else quote_identifier(name)
        )

    content_hash = F.expr(
        "xxhash64("
        + ", ".join(
            f"{to_hashable_sql(name)}, {quote_identifier(name)} IS NULL"
            for name in df.columns
        )
        + ")"
    )
    distinct_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    single_chunk_df = distinct_df.filter(
        F.col("_copies") <= COPIES_PER_TASK
    ).withColumn("_first", F.lit(0).cast("bigint"))
    multi_chunk_df = (
        distinct_df.filter(F.col("_copies") > COPIES_PER_TASK)
        .withColumn(
            "_first", F.explode(F.expr(f"sequence(0L, _copies - 1, {COPIES_PER_TASK})"))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, content_hash, "_first"
        )
    )
    return (
        single_chunk_df.union(multi_chunk_df)
        .withColumn(
            "_copy",
            F.explode(
                F.expr(
                    f"sequence(_first, least(_first + {COPIES_PER_TASK}, _copies) - 1)"
                )
            ),
        )
        .select(
            *map(named, df.columns),
            _ticket(seed, content_hash, F.col("_copy")).alias("_ticket"),
        )
    )


@dataclass
class _CutoffSearch:
    """Search state for the hash cutoff below which a stratum has its target row count.

    ``short`` is the number of rows still needed beyond those below ``low``. The search is done when it reaches 0.
    """

    stratum: str | None
    split: str
    short: int
    low: int = 0

    def in_stratum(self) -> Column:
        return F.col("_stratum").eqNullSafe(self.stratum)

    def advance(self, counts: Mapping[int, int], shift: int) -> None:
        """Advance the cutoff past buckets of width ``2**shift`` while they fit within the remaining row count."""
        for bucket in sorted(
            bucket for bucket in counts if bucket >= self.low >> shift
        ):
            if counts[bucket] > self.short:
                self.low = bucket << shift if self.short else self.low
                return
            self.short -= counts[bucket]
            self.low = (bucket + 1) << shift


def _find_cutoffs(
    hashed_df: DataFrame,
    counts: dict[str | None, dict[int, int]],
    settings: SplitSettings,
) -> list[_CutoffSearch]:
    """Return the test cutoffs of all strata, then their validation cutoffs, given the first-pass bucket ``counts``."""
    shift = HASH_BITS - BITS_PER_PASS
    sizes = Counter(
        {stratum: sum(buckets.values()) for stratum, buckets in counts.items()}
    )
    test_size, val_size = split_sizes(sizes.total(), settings)
    test_quotas = apportion(test_size, sizes)
    val_quotas = apportion(val_size, sizes - test_quotas)
    cutoffs = [_CutoffSearch(stratum, TEST, test_quotas[stratum]) for stratum in sizes]
    cutoffs += [
        _CutoffSearch(stratum, VAL, test_quotas[stratum] + val_quotas[stratum])
        for stratum in sizes
        if val_quotas[stratum]
    ]

    pending = cutoffs
    while True:
        for cutoff in pending:
            cutoff.advance(counts[cutoff.stratum], shift)
        pending = [cutoff for cutoff in pending if cutoff.short]
        if not pending:
            return cutoffs
        if shift == 0:
            raise ValueError(
                "The rows cannot be split exactly because their key is not unique"
            )
        bucket_filters = [
            cutoff.in_stratum()
            & (F.shiftright("_ticket", shift) == cutoff.low >> shift)
            for cutoff in pending
        ]
        shift -= BITS_PER_PASS
        counts = _count_buckets(hashed_df.filter(reduce(or_, bucket_filters)), shift)


def _count_buckets(
    hashed_df: DataFrame, shift: int
) -> dict[str | None, dict[int, int]]:
    max_buckets = 2 * COUNTED_STRATA << BITS_PER_PASS
    counts_table = (
        hashed_df.groupBy("_stratum", F.shiftright("_ticket", shift))
        .count()
        .limit(max_buckets + 1)
        .toArrow()
    )
    counts: dict[str | None, dict[int, int]] = defaultdict(dict)
    for stratum, bucket, row_count in zip(
        *(column.to_pylist() for column in counts_table.columns), strict=True
    ):
        counts[stratum][bucket] = row_count
    return counts


def _split_by_rank(
    hashed_df: DataFrame, settings: SplitSettings
) -> tuple[DataFrame, int]:
    strata_df = materialize(
        hashed_df.groupBy("_stratum").agg(F.count("*").alias("size"))
    )
    n = strata_df.agg(F.sum("size")).first()[0]
    test_size, val_size = split_sizes(n, settings)
    strata_df = _apportion_strata(strata_df, test_size, n, TEST).withColumn(
        "size", F.col("size") - F.col(TEST)
    )
    strata_df = _apportion_strata(strata_df, val_size, n - test_size, VAL)
    rows_df = hashed_df.select(
        "_stratum",
        "_ticket",
        F.struct(*map(named, hashed_df.columns)).alias("original"),
    )
    split = (
        F.when(F.expr(f"position < {TEST}"), TEST)
        .when(F.expr(f"position < {TEST} + {VAL}"), VAL)
        .otherwise(TRAIN)
    )
    ranked_df = lookup(
        with_group_position(rows_df, ["_stratum"], ["_ticket"]), strata_df, ["_stratum"]
    )
    return ranked_df.select("original.*", split.alias(SPLIT_COLUMN)), n


def _apportion_strata(strata_df: DataFrame, total: int, n: int, name: str) -> DataFrame:
    """Like ``apportion``, but for a DataFrame of strata whose ``size`` column sums to ``n``."""
    numerator_sql = f"CAST(size AS DECIMAL(19)) * {total}"
    strata_df = strata_df.withColumn(name, F.expr(f"{numerator_sql} div {max(n, 1)}"))
    unallocated = total - strata_df.agg(F.sum(name)).first()[0]
    ranked_df = with_group_position(
        strata_df,
        [],
        [F.expr(f"{numerator_sql} % {max(n, 1)}").desc(), F.asc_nulls_last("_stratum")],
    )
    return ranked_df.withColumn(
        name, F.expr(f"{name} + int(position < {unallocated})")
    ).drop("position", "group_size")
