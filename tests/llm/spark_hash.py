"""Spark's xxhash64 in plain Python."""

import struct

import xxhash


def pack_int32(value):
    return struct.pack("<i", value)


def spark_hash(*values):
    """Return the signed hash of strings, int64s and :func:`pack_int32` values, skipping nulls."""
    state = 42
    for value in values:
        if value is not None:
            data = struct.pack("<q", value) if isinstance(value, int) else value
            state = xxhash.xxh64_intdigest(
                data.encode() if isinstance(data, str) else data, state
            )
    return state - 2**64 * (state >= 2**63)
