"""Join a very large, skewed fact table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from isotherm.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.isotherm.broadcastLimitBytes"
ROWS_PER_SHARD_SETTING = "spark.isotherm.rowsPerShard"

_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
_ROWS_PER_SHARD = 2_000_000
# Shard counts are estimated from a sample. They affect only partitioning, never the join result.
_SAMPLED_PER_SHARD = 200
# Maximum number of keys to salt. Any key outside the top N accounts for at most 1/N of the rows.
_BUSIEST_KEYS = 100_000
# Key frequencies in a stream are not known in advance, so every key is salted across this many shards.
_STREAM_SHARDS = 32
# Maximum Bloom filter size in 64-bit words. With 20 million keys, the false positive rate is about 6%.
_SIEVE_WORDS = 2_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sieve_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` without shuffling all rows of a hot key to one task.

    ``lookup`` is measured first. If it fits the broadcast limit, ``facts`` is not shuffled at all. Otherwise each
    hot key is salted across shards, and its lookup rows are replicated to every shard.

    For selective joins, set ``sieve_by`` to a subset of the join keys. A Bloom filter on those columns then keeps
    fact rows that cannot match ``lookup`` out of the shuffle, without changing the result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if not set(sieve_by) <= set(keys):
        raise ValueError(
            f"a lookup can be sieved only by its keys, not by {list(sieve_by)}"
        )
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    # Equal values of different types have different hashes.
    bloom_keys = [
        key
        for key in sieve_by
        if facts.schema[key].dataType == lookup.schema[key].dataType
    ]
    if not bloom_keys:
        return _salted_join(facts, lookup, list(keys), how)
    candidates, unmatched = _split_by_bloom_filter(facts, lookup, bloom_keys)
    joined = _salted_join(candidates, lookup, list(keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def fits_broadcast(table: DataFrame) -> bool:
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT_BYTES)
        )
    )
    return size_in_bytes(table) <= limit


def size_in_bytes(table: DataFrame) -> int:
    """Measure the uncompressed size of a table by scanning its rows. Nested columns are not supported."""
    fields = table.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError(f"cannot measure nested columns: {table.schema.simpleString()}")
    row_bytes = F.lit(16 + 8 * len(fields)).cast("bigint")
    for field in fields:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches, using a Bloom filter on the lookup's ``keys``."""
    digest = F.xxhash64(*keys)
    word_index = F.pmod(digest, F.lit(_SIEVE_WORDS))
    mask = (
        _bit_mask(digest, 40)
        .bitwiseOR(_bit_mask(digest, 48))
        .bitwiseOR(_bit_mask(digest, 56))
    )
    bloom_filter = checkpoint(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = facts.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*facts.columns), probed.filter(
        ~might_match
    ).select(*facts.columns)


def _bit_mask(digest: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the six bits of ``digest`` starting at ``offset``."""
    bit_index = F.shiftright(digest, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if facts.isStreaming:
        facts, lookup = (
            side.withColumn("_shards", F.lit(_STREAM_SHARDS))
            for side in (facts, lookup)
        )
    else:
        skewed_keys = _find_skewed_keys(facts, keys)
        facts, lookup = (
            _with_shard_count(side, skewed_keys, keys) for side in (facts, lookup)
        )
    # Salt by input partition id: unlike a row hash, it also spreads duplicate rows, and unlike a random salt, it is
    # deterministic across task retries.
    salted = facts.withColumn(
        "_shard", F.pmod(F.hash(F.spark_partition_id()), F.col("_shards"))
    )
    replicated = lookup.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    joined = salted.drop("_shards").join(
        replicated.drop("_shards").hint("merge"), [*keys, "_shard"], how
    )
    return joined.drop("_shard")


def _find_skewed_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Find keys (including null) that need multiple shards. Checkpointed so both sides see the same shard counts."""
    rows_per_shard = int(
        facts.sparkSession.conf.get(ROWS_PER_SHARD_SETTING, str(_ROWS_PER_SHARD))
    )
    sampled_per_shard = min(_SAMPLED_PER_SHARD, rows_per_shard)
    sample = facts.select(*keys).sample(sampled_per_shard / rows_per_shard, seed=0)
    shard_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / sampled_per_shard).cast("int").alias("_shards")
    )
    skewed_keys = (
        shard_counts.filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"))
        .limit(_BUSIEST_KEYS)
    )
    return checkpoint(
        skewed_keys.select(
            *(F.col(key).alias(f"_busy_{key}") for key in keys), "_shards"
        )
    )


def _with_shard_count(
    table: DataFrame, skewed_keys: DataFrame, keys: list[str]
) -> DataFrame:
    join_condition = [F.col(key).eqNullSafe(F.col(f"_busy_{key}")) for key in keys]
    shard_count = F.coalesce("_shards", F.lit(1)).alias("_shards")
    return table.join(F.broadcast(skewed_keys), join_condition, "left").select(
        *table.columns, shard_count
    )
