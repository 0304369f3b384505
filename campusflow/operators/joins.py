"""Join helpers for sides whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``join_small_side``.
BROADCAST_ROW_LIMIT = 2_000_000
# Number of salts used to spread a hot join key over tasks when the small side is too big.
SALTS = 64


def join_small_side(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                    row_limit: int = BROADCAST_ROW_LIMIT, salts: int = SALTS) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` when the key may be hot (one value for many rows).

    The small side's row count is measured first. Within ``row_limit`` it is broadcast, so rows
    sharing a key are joined wherever they lie. Beyond it, the join is salted: big-side rows get
    a salt from a hash of their own columns and the small side is replicated once per salt, so
    one key's rows spread over ``salts`` tasks instead of one.
    """
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    salt = F.pmod(F.xxhash64(*big.columns), F.lit(salts))
    big_salted = big.withColumn("_salt", salt)
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return big_salted.join(small_salted, [*on, "_salt"], how).drop("_salt")
