"""64-bit flag masks: expanding a mask into set bit positions and folding positions back.

A mask is a two's-complement bigint: bit i (0..63) is set when ``(mask >> i) & 1 = 1``,
so -1 has all 64 bits and the smallest bigint has only bit 63.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIT_POSITIONS = 64


def set_bits(mask) -> Column:
    """``array<int>`` of the positions set in ``mask`` (empty for 0, NULL for NULL)."""
    m = F.col(mask) if isinstance(mask, str) else mask
    positions = F.sequence(F.lit(0), F.lit(BIT_POSITIONS - 1))
    return F.when(m.isNotNull(), F.filter(positions, lambda i: F.call_function("shiftright", m, i).bitwiseAND(F.lit(1)) == 1))


def bitmask_expand(df: DataFrame, mask_col: str = "mask", bit_col: str = "bit") -> DataFrame:
    """One row per input row and set bit; the mask column is replaced by the bit."""
    keep = [c for c in df.columns if c != mask_col]
    return df.select(*keep, F.explode(set_bits(mask_col)).alias(bit_col))


def valid_bit(bit) -> Column:
    b = F.col(bit) if isinstance(bit, str) else bit
    return b.isNotNull() & (b >= 0) & (b < BIT_POSITIONS)


def mask_of(bit) -> Column:
    """Aggregate: bitwise OR of 2^bit over the group's rows (bits must be valid)."""
    b = F.col(bit) if isinstance(bit, str) else bit
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), b))


def bitmask_aggregate(df: DataFrame, keys: Sequence[str], bit_col: str = "bit", mask_col: str = "mask") -> DataFrame:
    """One mask per key over the rows with a valid bit; invalid bits never wrap around."""
    return df.where(valid_bit(bit_col)).groupBy(*keys).agg(mask_of(bit_col).alias(mask_col))


def invalid_bits(df: DataFrame, bit_col: str = "bit") -> DataFrame:
    """Rows whose bit is NULL or outside 0..63, with a reason."""
    b = F.col(bit_col)
    reason = F.when(b.isNull(), F.lit("bit is NULL")).otherwise(F.lit("bit outside 0..63"))
    return df.where(~F.coalesce(valid_bit(bit_col), F.lit(False))).withColumn("reason", reason)
