"""Mix sources to target weights by Poisson resampling.

To scale a source by a factor of ``r``, each of its documents is replicated a Poisson(``r``) number
of times. The count is a deterministic function of the document, so no ranking within a source is
needed and a retried task produces the same copies.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.documents import column_named, row_sort_keys
from pagelake.workspace import materialize

# A document with more copies than this is spread across tasks before the copies are generated.
COPIES_PER_TASK = 4096


@dataclass(frozen=True)
class Mixture:
    """Each source's target share of characters, and the total size of the mixture."""

    # Relative weights by source. Unlisted sources get no weight.
    weights: Mapping[str | None, float] | None = None
    # Without explicit weights, weight = size ** size_exponent: 1 is proportional, 0 is uniform.
    size_exponent: float = 0.5
    # The expected size of the mixture, as a multiple of the corpus size.
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = self.epochs, *(self.weights or {}).values()
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("Weights and epochs must be finite and not negative")


def mix_sources(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the resampled corpus in random order, with zero or more copies of each row.

    Requires a ``source`` column, where null counts as its own source. Adds the source's ``rate``,
    the row's ``n_copies``, a zero-based ``copy`` index and the ``shuffle_key`` used for sorting.
    A source with no text gets no weight; otherwise null and empty texts are sampled like any other.
    Rows with the same id, source and text are sampled identically, so their copies are adjacent,
    ordered by a hash of their other columns. Neither the rows nor their order depend on how the
    input is partitioned.
    """
    row_seed = F.xxhash64(F.lit(mixture.seed), "doc_id", "source", "text")
    added_cols = ("rate", "n_copies", "copy", "shuffle_key")
    passthrough_cols = {
        f"carried_{n}": name
        for n, name in enumerate(documents.drop(*added_cols).columns)
    }
    aliased_cols = (
        column_named(name).alias(alias) for alias, name in passthrough_cols.items()
    )
    tiebreaker = F.xxhash64(*row_sort_keys(documents.drop(*added_cols))).alias("tie")
    rows = documents.select(
        _null_safe_source_key(), row_seed.alias("seed"), *aliased_cols, tiebreaker
    )
    rates = compute_sampling_rates(documents, mixture)
    # Materialize so Spark knows the size and can choose between a broadcast and a shuffle join.
    cdf_tables = materialize(
        rates.select(
            _null_safe_source_key(), "rate", _poisson_table("rate").alias("table")
        )
    )
    uniform = _hash_to_unit_interval(F.col("seed"))
    n_copies = F.col("table.least") + F.size(
        F.filter("table.cdf", lambda prob: prob <= uniform)
    )
    sampled = (
        rows.join(cdf_tables, "source")
        .withColumn("n_copies", n_copies)
        .drop("source", "table")
    )

    chunks = sampled.filter("n_copies > 0").withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1, F.lit(COPIES_PER_TASK))),
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_high_rate = F.col("rate") > COPIES_PER_TASK
    if not cdf_tables.filter(is_high_rate).isEmpty():
        repartitioned = chunks.filter(is_high_rate).repartition(
            num_partitions, "seed", "first"
        )
        chunks = chunks.filter(~is_high_rate).unionByName(repartitioned)
    last_copy = F.least(F.col("first") + COPIES_PER_TASK, F.col("n_copies")) - 1
    copies = chunks.withColumn(
        "copy", F.explode(F.sequence("first", last_copy))
    ).withColumn("shuffle_key", _hash_to_unit_interval(F.xxhash64("seed", "copy")))

    # The keys are uniform, so their ranges are known without the sampling pass of a global sort.
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    shuffled = copies.repartitionById(num_partitions, partition_id)
    ordered = shuffled.sortWithinPartitions("shuffle_key", "tie", "copy")
    return ordered.select(*passthrough_cols, *added_cols).toDF(
        *passthrough_cols.values(), *added_cols
    )


def compute_sampling_rates(
    documents: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` of each weighted ``source``."""
    sizes = (
        documents.groupBy("source")
        .agg(F.sum(F.length("text")).alias("size"))
        .filter("size > 0")
    )
    sizes = materialize(sizes.withColumn("weight", _source_weight(mixture)))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * F.lit(total_size) * mixture.epochs / F.col("size")
    return sizes.filter("weight > 0").select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return a truncated Poisson CDF as its minimum count and the cumulative probabilities.

    The omitted counts are less likely than the resolution of a 53-bit uniform random number.
    Probabilities are computed from successive ratios, as ``exp(-mean)`` underflows for mean > 745.
    """
    if mean == 0:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(mean) + 12
    min_count = max(0, math.floor(mean - half_width))
    ratios = mean / np.arange(min_count + 1, math.ceil(mean + half_width) + 1)
    log_masses = np.concatenate(([0], np.cumsum(np.log(ratios))))
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return min_count, cumulative / cumulative[-1]


def _poisson_table(rate_col: str) -> Column:
    @F.arrow_udf("least bigint, cdf array<double>")
    def compute_cdfs(means: pa.Array) -> pa.Array:
        result_type = pa.struct({"least": pa.int64(), "cdf": pa.list_(pa.float64())})
        return pa.array([poisson_cdf(mean) for mean in means.to_pylist()], result_type)

    return compute_cdfs(rate_col)


def _source_weight(mixture: Mixture) -> Column:
    if mixture.weights is None:
        return F.pow("size", mixture.size_exponent)
    weights = {
        name: float(weight)
        for name, weight in mixture.weights.items()
        if name is not None
    }
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    return F.when(F.isnull("source"), float(mixture.weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map.cast("map<string, double>"), "source")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null join keys match."""
    return F.struct("source").alias("source")


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
