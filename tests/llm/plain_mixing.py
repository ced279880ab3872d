"""Row-by-row reference implementation of source mixing by Poisson resampling."""

import math
from collections import Counter

from tests.llm.spark_hash import pack_int32, spark_hash


def hash_to_uniform(hash_value):
    return (hash_value % 2**64 >> 11) / 2**53


def poisson_quantile(mean, probability):
    count, pmf = 0, math.exp(-mean)
    while probability >= pmf:
        count, probability, pmf = count + 1, probability - pmf, pmf * mean / (count + 1)
    return count


def reference_mix(rows):
    """Return resampled ``(doc_id, text, source, copy_index)`` rows in shuffled order."""
    chars_by_source = Counter()
    for _, text, source in rows:
        chars_by_source[source] += len(text or "")
    chars_per_weight = chars_by_source.total() / sum(
        map(math.sqrt, chars_by_source.values())
    )
    copies = []
    for doc_id, text, source in rows:
        seed = spark_hash(pack_int32(0), doc_id, source, text)
        for copy_index in range(
            poisson_quantile(
                chars_per_weight / math.sqrt(chars_by_source[source]),
                hash_to_uniform(seed),
            )
        ):
            copies.append(
                (
                    hash_to_uniform(spark_hash(seed, copy_index)),
                    (doc_id, text, source, copy_index),
                )
            )
    return [row for _, row in sorted(copies, key=lambda item: item[0])]
