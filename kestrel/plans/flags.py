"""Per-user daily flag tables: masks to bit rows and bit rows to masks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.bitmask import bitmask_aggregate, bitmask_expand, invalid_bits
from kestrel.session import run_folder
from kestrel.sources.tables import read_table


def flag_mask_bits(masks: DataFrame) -> DataFrame:
    """One row (user_id, day, bit) per input row and set bit."""
    return bitmask_expand(masks.select("user_id", "day", "mask"), "mask", "bit")


def flag_bits_fold(bits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(masks per user and day over valid bits, quarantined rows with a reason)."""
    return bitmask_aggregate(bits, ["user_id", "day"], "bit", "mask"), invalid_bits(bits, "bit")


def flag_mask_bits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_mask_bits(read_table(spark, tables_dir, "flag_masks"))


def flag_bits_fold_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Fold the bits; rows with a NULL or out-of-range bit are written to ``quarantine_dir``."""
    masks, rejected = flag_bits_fold(read_table(spark, tables_dir, "flag_bits"))
    target = quarantine_dir or f"{run_folder(spark, 'flag_bits_fold')}/quarantine"
    rejected.write.mode("overwrite").parquet(target)
    return masks


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used to test the jobs above.
# ---------------------------------------------------------------------------

FLAG_MASK_BITS_DUCKDB = """
SELECT user_id, day, CAST(i AS INTEGER) AS bit
FROM flag_masks, range(0, 64) t(i)
WHERE mask IS NOT NULL AND ((mask >> i) & 1) = 1
"""

FLAG_BITS_FOLD_DUCKDB = """
SELECT user_id, day,
       bit_or(CASE WHEN bit = 63 THEN CAST(-9223372036854775808 AS BIGINT) ELSE CAST(1 AS BIGINT) << bit END) AS mask
FROM flag_bits WHERE bit BETWEEN 0 AND 63 GROUP BY user_id, day
"""
