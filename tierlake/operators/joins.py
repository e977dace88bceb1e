"""A lookup join for facts whose join keys may be heavily skewed.

Lookup tables such as the customer list grow with the data, so they are broadcast only after their
size has been measured. Larger ones are shuffled, and keys that would overload one task are salted:
their facts are spread over several tasks and their lookup rows are replicated to each.
Skew on the lookup side is left to adaptive query execution (AQE), which can split either side of
an inner join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from tierlake.session import cached, checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_CONF = "spark.tierlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Sentinel size for a lookup that scales with the facts and is not worth measuring.
UNBOUNDED_BYTES = 2**63

# Prefer a shuffled hash join to a sort-merge join up to this multiple of the broadcast limit.
_HASH_JOIN_FACTOR = 2

# In-memory size per row and per field, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8

# Hot key detection and salting granularity.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SALT_BUCKETS_PER_TASK = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, or -1 if the session disables broadcasts."""
    static_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive_threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", static_threshold
    )
    if adaptive_threshold.startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def _value_bytes(value: Column, dtype: DataType) -> Column | int:
    overhead = lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    if isinstance(dtype, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(dtype, AtomicType):
        return _FIELD_BYTES
    elif isinstance(dtype, StructType):
        data_bytes = overhead + sum(
            _value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        data_bytes = aggregate(
            value, overhead, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    else:
        raise TypeError(f"Cannot measure a column of type {dtype.simpleString()}")
    return coalesce(data_bytes, lit(0)) + _FIELD_BYTES


def row_bytes(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return the uncompressed size of each row, counting only `columns` if given."""
    fields = [df.schema[name] for name in columns or df.columns]
    sizes = (_value_bytes(col(field.name), field.dataType) for field in fields)
    return sum(sizes, lit(_ROW_OVERHEAD_BYTES).cast("bigint"))


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of `df`. File sizes are unreliable, as compression ratios vary."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def _key_hash(name: str, value: Column) -> Column:
    return xxhash64(lit(name), value)


class HotKeys:
    """Values of the given fact columns that are too frequent to join in a single task.

    They are detected in one sampling pass, run when a join first needs them and reused by later
    joins. To skip that pass, supply `key_counts`, which maps each column to its values and their
    `count`. False positives and negatives affect only performance, never results.
    """

    def __init__(
        self,
        facts: DataFrame | None,
        columns: Sequence[str],
        key_counts: Mapping[str, DataFrame] | None = None,
    ):
        self._facts = facts
        self._columns = list(columns)
        self._counted = key_counts

    def _hash_counts(self) -> DataFrame:
        hashes = {
            name: _key_hash(name, col(name)).alias("_hot") for name in self._columns
        }
        if self._counted:
            count_dfs = (
                self._counted[name].select(hashes[name], "count") for name in hashes
            )
            return (
                reduce(DataFrame.union, count_dfs)
                .groupBy("_hot")
                .agg(F.sum("count").alias("count"))
            )
        sample = self._facts.select(self._columns).sample(_SAMPLE_FRACTION, seed=0)
        exploded_hashes = explode(array(*hashes.values())).alias("_hot")
        return sample.select(exploded_hashes).groupBy("_hot").count()

    @cached_property
    def salts(self) -> DataFrame | None:
        """Each hot key's hash and number of salt buckets, or None if there are no hot keys.

        A bucket holds a fixed fraction of the average rows per task, and a key is hot if it needs
        more than one. The size of this table and the number of replicated keys therefore scale
        with the task count rather than the data volume.
        """
        if self._facts is None:
            return None
        spark = self._facts.sparkSession
        count = col("count")
        with cached(self._hash_counts()) as counts:
            num_rows = (counts.agg(F.sum(count)).first()[0] or 0) / len(self._columns)
            bucket_size = max(
                num_rows / (get_shuffle_partitions(spark) * _SALT_BUCKETS_PER_TASK),
                _MIN_SAMPLED_ROWS,
            )
            hot_df = counts.filter(count > bucket_size).select(
                "_hot", ceil(count / bucket_size).alias("_slices")
            )
            salts = checkpoint(hot_df.repartition(1))
        return None if salts.isEmpty() else salts


# Disables salting, for facts that are already aggregated by their join key.
NO_HOT_KEYS = HotKeys(None, ())


def _with_salt_counts(df: DataFrame, key_hash: Column, salts: DataFrame) -> DataFrame:
    joined = df.join(broadcast(salts), key_hash == col("_hot"), "left")
    return joined.drop("_hot").fillna({"_slices": 1})


def _salt_facts(facts: DataFrame, key_hash: Column, salts: DataFrame) -> DataFrame:
    # Hashing the partition id spreads identical rows too. Unlike a random number or a row counter,
    # it is independent of row order, so a retried task assigns every row the same salt.
    integral_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *integral_cols), col("_slices"))
    return (
        _with_salt_counts(facts, key_hash, salts)
        .withColumn("_salt", salt)
        .drop("_slices")
    )


def _replicate_lookup(
    lookup: DataFrame, key_hash: Column, salts: DataFrame
) -> DataFrame:
    salt = explode(sequence(lit(0), col("_slices") - 1))
    return (
        _with_salt_counts(lookup, key_hash, salts)
        .withColumn("_salt", salt)
        .drop("_slices")
    )


def _join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    def match_key(key: str) -> Column:
        # Plain equality gives a shorter join key, and is equivalent when one side has no nulls.
        left_col = col(key)
        right_col = col(rename_map[key])
        use_null_safe = null_safe and right.schema[key].nullable
        return (
            left_col.eqNullSafe(right_col) if use_null_safe else left_col == right_col
        )

    rename_map = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(rename_map), [*map(match_key, keys), *conditions], how
    )
    return joined.drop(*rename_map.values())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named `keys` using null-safe equality, keeping the left side's key columns."""
    return _join_on(left, right, keys, how, null_safe=True)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    hot_keys: HotKeys | None = None,
    null_safe: bool = True,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates skewed fact keys.

    Only the first of `keys` is checked for skew. `lookup_bytes` is the lookup's measured size; if
    omitted, the lookup is checkpointed and measured here. `hot_keys` may come from any table with
    the same key distribution as the facts, which avoids computing expensive facts twice; by
    default the facts themselves are sampled. With `null_safe`, null keys match each other.
    `conditions` are additional join predicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Copied lookup rows would be returned twice by a {how} join")
    if lookup_bytes is None:
        lookup = checkpoint(lookup)
        lookup_bytes = measure_bytes(lookup)
    limit = get_broadcast_limit(facts.sparkSession)
    if lookup_bytes <= limit:
        return _join_on(facts, broadcast(lookup), keys, how, null_safe, conditions)

    skewed_key = keys[0]
    salts = (hot_keys or HotKeys(facts, [skewed_key])).salts
    if salts is not None:
        key_hash = _key_hash(
            skewed_key, col(skewed_key).try_cast(facts.schema[skewed_key].dataType)
        )
        facts = _salt_facts(facts, key_hash, salts)
        lookup = _replicate_lookup(lookup, key_hash, salts)
        keys = [*keys, "_salt"]
    # Without a hint, Spark would estimate from compressed file sizes and might still broadcast.
    # A hash join avoids sorting the facts, and is safe as long as the whole lookup fits in one task.
    strategy = "shuffle_hash" if lookup_bytes <= _HASH_JOIN_FACTOR * limit else "merge"
    return _join_on(
        facts, lookup.hint(strategy), keys, how, null_safe, conditions
    ).drop("_salt")
