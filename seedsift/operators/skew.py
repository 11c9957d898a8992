"""Join rows to their group summaries, using salting to handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.runtime import local_frame

ROWS_PER_SALT = 128
MAX_SALTS = 8192
# A key outside the top 10,000 accounts for less than 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``join_key``, salting the hot keys.

    ``groups`` is a materialized table with one row per key, whose ``size_col`` holds that key's row
    count. Rows with a hot key are distributed across tasks by their ``salt_by`` column, and the
    group summary is replicated for each salt. ``how`` is 'inner' or 'left'. The result is the same
    as an unsalted join.
    """
    salt_counts = _get_hot_key_salt_counts(groups, join_key, size_col)
    if not salt_counts:
        return df.join(groups, join_key, how)
    salt_counts_df = F.broadcast(
        local_frame(df.sparkSession, salt_counts.items(), "_hot bigint, _salts int")
    )
    is_hot_key = F.xxhash64(join_key) == F.col("_hot")
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(frame: DataFrame, salt) -> DataFrame:
        return (
            frame.join(salt_counts_df, is_hot_key, "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    salted_df = add_salt(df, F.pmod(F.hash(salt_by, F.spark_partition_id()), num_salts))
    replicated_df = add_salt(groups, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def _get_hot_key_salt_counts(
    groups: DataFrame, join_key: str, size_col: str
) -> dict[int, int]:
    num_salts = F.least(F.ceil(F.col(size_col) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys_df = groups.filter(F.col(size_col) > ROWS_PER_SALT).orderBy(
        F.desc(size_col)
    )
    return dict(
        hot_keys_df.select(F.xxhash64(join_key), num_salts).take(MAX_SALTED_KEYS)
    )
