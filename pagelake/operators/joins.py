"""Equi-joins for skewed keys and for wide tables in which few rows match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 10_000
# Many-to-many joins are salted sooner than lookups, as both sides grow with a key's frequency.
PAIRED_ROWS_PER_SALT = 200
MAX_SALTS = 16_384
# Caps the broadcast size. Any key outside the top 10,000 holds under 0.01% of the rows and is
# joined unsalted.
MAX_HOT_KEYS = 10_000
# Caps the Bloom filter's broadcast size. With ten million keys, the false positive rate is 0.1%.
BLOOM_FILTER_WORDS = 2**22
_BITS_PER_KEY = 5


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    count_in: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    shuffled: bool = False,
) -> DataFrame:
    """Return ``df.join(lookup, on, how)``, salting hot keys to spread their rows across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not true of a lookup just aggregated by the join key. This function counts the keys
    first and replicates only the lookup rows of hot keys. If ``df`` is expensive to compute twice,
    pass its upstream table as ``count_in``. This affects only load balancing, never the result.
    Set ``shuffled`` to prevent either side from being broadcast, however small its files are.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    Duplicate rows therefore get the same salt, and should be aggregated or numbered beforehand.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how!r} join would repeat the replicated lookup rows")
    join_keys = [on] if isinstance(on, str) else on
    hot_keys = F.broadcast(
        _find_hot_keys(df if count_in is None else count_in, join_keys, rows_per_salt)
    )
    is_hot = F.xxhash64(*join_keys) == F.col("_hot_key")

    row_salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), "_salts"), F.lit(0))
    salted = df.join(hot_keys, is_hot, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    exploded_salts = F.expr("explode(sequence(0, coalesce(_salts - 1, 0))) AS _salt")
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, exploded_salts
    )
    if shuffled:
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def bloom_filter_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Return ``df.join(lookup, join_key)``, dropping most unmatched rows before the shuffle.

    When a lookup is too large to broadcast, its Bloom filter can be broadcast instead and applied
    in the scan stage. The filter is a table of 64-bit words, and each key sets a few bits in one
    word. Too many keys only raise the false positive rate. The lookup is read twice, so it should
    be materialized.
    """
    hash_sql = f"xxhash64(cast(`{join_key}` AS string))"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 32), {BLOOM_FILTER_WORDS})")
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(bloom_filter, may_match, "left_semi").join(lookup, join_key)


def _find_hot_keys(
    df: DataFrame, join_keys: list[str], rows_per_salt: int
) -> DataFrame:
    return (
        df.groupBy(F.xxhash64(*join_keys).alias("_hot_key"))
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
