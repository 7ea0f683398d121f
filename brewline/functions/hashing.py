"""MurmurHash2 key partitioning, as used by Kafka producers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    regexp_replace,
    rpad,
    sequence,
    shiftright,
    substring,
    when,
)

# The Kafka producer's seed and the MurmurHash2 multiplier.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def murmur2_partition(key: Column, num_partitions: int) -> Column:
    """Return the key's 32-bit MurmurHash2 with the sign bit cleared, modulo ``num_partitions``."""
    key_bytes = key.cast("binary")
    length = F.length(key_bytes)

    def mix_block(acc: Column, offset: Column) -> Column:
        word = _little_endian(substring(key_bytes, offset + 1, 4))
        block_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(word), 24))
        )
        tail_hash = when(
            offset < length, _multiply_uint32(acc.bitwiseXOR(word))
        ).otherwise(acc)
        return when(offset + 4 <= length, block_hash).otherwise(tail_hash)

    key_hash = aggregate(
        sequence(lit(0), length, lit(4)),
        length.cast("bigint").bitwiseXOR(_SEED),
        mix_block,
        lambda acc: _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15),
    )
    return (key_hash.bitwiseAND(0x7FFFFFFF) % num_partitions).cast("int")


def _little_endian(data: Column) -> Column:
    swapped = regexp_replace(rpad(F.hex(data), 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1")
    return conv(swapped, 16, 10).cast("bigint")


def _multiply_uint32(number: Column) -> Column:
    return (number * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(number: Column, bits: int) -> Column:
    return number.bitwiseXOR(shiftright(number, bits))
