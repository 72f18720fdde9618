"""Exact-size random sampling.

Each row gets a seeded hash of its key (the ``ticket`` column), and the rows with the lowest hashes are
sampled. The cutoff hash is found from histograms, so the rows themselves are never sorted, shuffled or
collected, and the sample is independent of row order and partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from plyhouse.errors import DumpError
from plyhouse.operators.inventory import get_latest_dump
from plyhouse.runtime import temporary_table
from plyhouse.sources.export import export_dump
from plyhouse.sources.landing import DUMP_SUFFIX, EXAMPLE_DATASET, LandingFolder

DEFAULT_SEED = 42

# Each histogram resolves this many more bits of the hash, until the bucket containing the cutoff
# is small enough to collect. Three histograms are enough for 10^13 rows.
_BITS_PER_HISTOGRAM = 10
_MAX_COLLECTED_HASHES = 10_000


@dataclass(frozen=True)
class StratifiedSample:
    """Row counts and sample quotas per stratum, and the predicate that selects the sampled rows."""

    sizes: dict[int, int]
    quotas: dict[int, int]
    is_drawn: Column


@dataclass(frozen=True)
class _HashBucket:
    """A bucket of hashes sharing a bit prefix; its ``rank``-th lowest hash is the sampling cutoff."""

    prefix: int
    tickets: int
    rank: int


def sampling_hash(key: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the key columns."""
    return xxhash64(lit(seed), *key).alias("ticket")


def sample_by_quota(
    df: DataFrame,
    key: Sequence[str],
    quota_fn: Callable[[dict[int, int]], dict[int, int]],
    stratum: str | None = None,
    seed: int = DEFAULT_SEED,
    fetched_tickets: int = _MAX_COLLECTED_HASHES,
) -> StratifiedSample:
    """Sample ``quota_fn(sizes)`` rows from each stratum. ``key`` must be unique and ``stratum`` a small integer."""
    stratum_col = col(stratum) if stratum else lit(0)
    sort_key = struct(sampling_hash(key, seed), *key)
    hashes = df.select(stratum_col.alias("stratum"), sort_key.alias("entry"))

    shift = 64 - _BITS_PER_HISTOGRAM
    histograms = _collect_histograms(hashes, shift)
    sizes = {name: sum(counts.values()) for name, counts in sorted(histograms.items())}
    quotas = quota_fn(sizes)
    buckets = {
        name: _find_bucket_at_rank(histograms[name], quota)
        for name, quota in quotas.items()
        if 0 < quota < sizes[name]
    }
    while shift and any(
        bucket.tickets > fetched_tickets for bucket in buckets.values()
    ):
        candidates = _filter_to_buckets(hashes, buckets, shift)
        shift = max(shift - _BITS_PER_HISTOGRAM, 0)
        histograms = _collect_histograms(candidates, shift)
        buckets = {
            name: _find_bucket_at_rank(histograms[name], bucket.rank)
            for name, bucket in buckets.items()
        }

    candidate_rows = (
        _filter_to_buckets(hashes, buckets, shift).collect() if buckets else []
    )
    in_sample = stratum_col.isin(
        [name for name, quota in quotas.items() if quota >= sizes[name]]
    )
    for name, bucket in buckets.items():
        cutoff = sorted(row.entry for row in candidate_rows if row.stratum == name)[
            bucket.rank - 1
        ]
        cutoff_key = struct(*map(lit, cutoff)).cast(hashes.schema["entry"].dataType)
        in_sample |= (stratum_col == name) & (sort_key <= cutoff_key)
    return StratifiedSample(sizes, quotas, in_sample)


def _collect_histograms(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    histograms = defaultdict(dict)
    for stratum, prefix, count in (
        hashes.groupBy("stratum", shiftright("entry.ticket", shift)).count().collect()
    ):
        histograms[stratum][prefix] = count
    return histograms


def _find_bucket_at_rank(histogram: dict[int, int], rank: int) -> _HashBucket:
    for prefix, count in sorted(histogram.items()):
        if rank <= count:
            return _HashBucket(prefix, count, rank)
        rank -= count
    raise ValueError("The rows changed while they were being sampled.")


def _filter_to_buckets(
    hashes: DataFrame, buckets: dict[int, _HashBucket], shift: int
) -> DataFrame:
    prefix = shiftright("entry.ticket", shift)
    conditions = (
        (col("stratum") == name) & (prefix == bucket.prefix)
        for name, bucket in buckets.items()
    )
    return hashes.filter(reduce(or_, conditions))


def proportional_quotas(sizes: dict[int, int], sample_size: int) -> dict[int, int]:
    """Allocate ``sample_size`` by stratum size with the largest remainder method. Ties go to the lower stratum."""
    total = sum(sizes.values())
    quotas = {name: sample_size * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sample_size * sizes[name] % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def sample_exactly(
    df: DataFrame, size: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are at most ``size``."""
    return df.filter(
        sample_by_quota(
            df, key, lambda sizes: dict.fromkeys(sizes, size), seed=seed
        ).is_drawn
    )


def is_sampled(fraction: float, key: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return true for each key with probability ``fraction``, regardless of partitioning (unlike ``df.sample``)."""
    return sampling_hash(key, seed) / 2.0**64 + 0.5 <= fraction


def write_example_dump(
    landing: LandingFolder, as_of: str, games: int = 1000, seed: int = DEFAULT_SEED
) -> str:
    """Overwrite the example dump with whole games sampled from the latest dump, and return that dump's file name."""
    latest_dump = get_latest_dump(landing.files(), as_of, prefix=landing.prefix).first()
    if latest_dump is None:
        raise DumpError(
            f"{landing.path} holds no monthly dump up to {as_of} to draw games from."
        )
    with ExitStack() as stack:

        def sample_records(records: DataFrame) -> DataFrame:
            # Sample at least one game, because Spark would skip reading the dump for a limit of 0.
            sample_df = records.orderBy(sampling_hash(["record_id"], seed)).limit(
                max(games, 1)
            )
            return stack.enter_context(temporary_table(sample_df)).limit(games)

        source = landing.scan(
            [latest_dump.file_name.removesuffix(DUMP_SUFFIX)], sample_records
        )
        if source.unreadable:
            raise DumpError(
                f"The newest dump, {latest_dump.file_name}, does not decompress."
            )
        export_dump(source.rows, landing.path, EXAMPLE_DATASET)
    return latest_dump.file_name
