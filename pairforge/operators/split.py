"""Seeded, partition-independent ranking, the train/held-out split and batching.

Rows are ordered by the MD5 hex of ``'<seed>:' + id`` (ties by id). A global
rank is computed without a single-partition window: the hash is uniform, so
its leading hex digits cut the rows into ``16**prefix`` even buckets; their
counts (a table of at most ``16**prefix`` rows, broadcast) give each bucket's
offset, and ``row_number`` runs within each bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairforge.operators.spread import join_totals

TEST_SIZE = 0.2
SEED = 42
PREFIX_DIGITS = 4


def seeded_key(seed: int | str, key: Column, *middle: Column | str) -> Column:
    """Lowercase hex MD5 of ``'<seed>:' [+ middle + ':'] + key``."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for m in middle:
        pieces += [m if isinstance(m, Column) else F.lit(m), F.lit(":")]
    pieces.append(key.cast("string"))
    return F.md5(F.concat(*pieces))


def hex_rank(
    rows: DataFrame,
    hex_col: str,
    tie_col: str,
    group_cols: tuple[str, ...] = (),
    rank_col: str = "rank",
    total_col: str = "n_rows",
    prefix_digits: int = PREFIX_DIGITS,
) -> DataFrame:
    """Add the 1-based rank of ``hex_col`` (ties by ``tie_col``) and the row count.

    ``hex_col`` must be a lowercase hex string of uniform distribution (a hash),
    so that its leading digits split the rows evenly. Ranks restart per
    ``group_cols``. The result does not depend on partitioning.
    """
    bucket = F.conv(F.substring(F.col(hex_col), 1, prefix_digits), 16, 10).cast("int")
    keyed = rows.withColumn("_bucket", bucket)
    grp = list(group_cols)
    counts = keyed.groupBy(*grp, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*grp).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*grp)
    offsets = counts.select(
        *grp,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias(total_col),
    )
    # At most 16**prefix_digits rows per group: a bounded table, safe to broadcast.
    within = Window.partitionBy(*grp, "_bucket").orderBy(F.col(hex_col), F.col(tie_col))
    return (
        keyed.join(F.broadcast(offsets), [*grp, "_bucket"])
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def held_out_count(n: Column, test_size: float = TEST_SIZE) -> Column:
    """ceil(test_size * n), with the product in double precision."""
    return F.ceil(F.lit(float(test_size)) * n.cast("double"))


def train_valid_split(
    rows: DataFrame, id_col: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: the first ceil(test_size * n) rows in seeded hash order are 'valid'.

    Sizes are exact and membership does not depend on input order or
    partitioning. Rows with equal content but different ids may fall on
    both sides. The last held-out id is found from bucket counts and the ids of
    one bucket; each row is then compared with it, so no other column moves.
    """
    place = F.struct(seeded_key(seed, F.col(id_col)).alias("key"), F.col(id_col).alias("id"))
    ids = rows.select(place.alias("_place")).withColumn("_bucket", F.substring("_place.key", 1, PREFIX_DIGITS))
    # At most 16**PREFIX_DIGITS rows, so one task can add them up.
    counts = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    wanted = held_out_count(F.sum("_n").over(Window.partitionBy()), test_size)
    edge = counts.select("_bucket", (wanted - upto + F.col("_n")).alias("_take"), "_n")
    edge = edge.where(F.col("_take").between(F.lit(1), F.col("_n"))).select("_bucket", "_take")
    ranked = ids.join(F.broadcast(edge), "_bucket").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_place"))
    )
    last = ranked.where(F.col("_rank") == F.col("_take")).select("_place").scalar()
    return rows.withColumn("split", F.when(place <= last, F.lit("valid")).otherwise(F.lit("train")))


def first_overflow(sizes: DataFrame, room: int) -> tuple[str, int] | None:
    """The first ``key`` in order at which the running total of ``size`` exceeds ``room``, and the total before it.

    ``key`` is a hash, so its leading digits cut the rows into even buckets:
    the bucket comes from their totals, the key from that bucket's rows alone.
    """
    buckets = sizes.groupBy(F.substring("key", 1, PREFIX_DIGITS).alias("bucket")).agg(F.sum("size").alias("size"))

    def crossing(rows: DataFrame, by: str, before: int):
        upto = F.sum("size").over(Window.orderBy(by).rowsBetween(Window.unboundedPreceding, 0)) + before
        found = rows.select(by, "size", upto.alias("upto")).where(F.col("upto") > room).orderBy(by).first()
        return found and (found[by], found["upto"] - found["size"])

    bucket = crossing(buckets, "bucket", 0)  # at most 16**PREFIX_DIGITS rows
    return bucket and crossing(sizes.where(F.substring("key", 1, PREFIX_DIGITS) == bucket[0]), "key", bucket[1])


def grouped_split(rows: DataFrame, key_col: str, id_col: str, scratch: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Add ``split`` so that rows with equal keys are on one side.

    ``key_col`` is a hash of what must not be on both sides. Groups are taken in
    its order. One that fits into the places still free of ceil(test_size * n)
    is 'valid'; any other is 'train', and later groups are still tried. Between
    two groups that don't fit, every group of at most the free size is taken, so
    the result is a few ranges of keys, each with a largest size. Group sizes
    are stored in the folder ``scratch``.
    """
    groups = rows.groupBy(F.col(key_col).alias("key")).agg(F.count(F.lit(1)).alias("size"))
    groups.write.mode("overwrite").parquet(scratch)
    groups = rows.sparkSession.read.parquet(scratch)
    free = groups.select(held_out_count(F.coalesce(F.sum("size"), F.lit(0)), test_size)).first()[0]
    key, size = F.col(key_col), F.coalesce(F.col("_size"), F.lit(1))
    valid, after = F.lit(False), ""
    while free > 0:
        found = first_overflow(groups.where((F.col("key") > after) & (F.col("size") <= free)), free)
        fits = (key > after) & (size <= free)
        if found is None:
            valid = valid | fits
            break
        valid = valid | (fits & (key < found[0]))
        after, free = found[0], free - found[1]
    several = groups.where("size > 1").select(F.col("key").alias(key_col), F.col("size").alias("_size"))
    sized = join_totals(rows, several, key_col, spread_by=id_col)
    return sized.withColumn("split", F.when(valid, F.lit("valid")).otherwise(F.lit("train"))).drop("_size")


# SQL statement of the 80/20 split of the pair examples (rows of summary_pairs
# with both sides present, keyed by their pair ids), for DuckDB.
PAIR_SPLIT_SQL = """
WITH ids AS (
    SELECT sha256(document || chr(31) || summary)
             || '-' || CAST(row_number() OVER (PARTITION BY document, summary) AS VARCHAR) AS pair_id
    FROM summary_pairs WHERE document IS NOT NULL AND summary IS NOT NULL
), ranked AS (
    SELECT pair_id, row_number() OVER (ORDER BY md5('42:' || pair_id), pair_id) AS rk, count(*) OVER () AS n
    FROM ids
)
SELECT pair_id, CASE WHEN rk <= ceil(0.2 * n) THEN 'valid' ELSE 'train' END AS split FROM ranked
"""

# SQL statement of split_leakage: held-out pair examples whose document also
# appears in the train split, with the number of train copies (DuckDB).
SPLIT_LEAKAGE_SQL = """
WITH ids AS (
    SELECT document,
           sha256(document || chr(31) || summary)
             || '-' || CAST(row_number() OVER (PARTITION BY document, summary) AS VARCHAR) AS pair_id
    FROM summary_pairs WHERE document IS NOT NULL AND summary IS NOT NULL
), ranked AS (
    SELECT pair_id, document, row_number() OVER (ORDER BY md5('42:' || pair_id), pair_id) AS rk,
           count(*) OVER () AS n
    FROM ids
), split AS (
    SELECT pair_id, document, CASE WHEN rk <= ceil(0.2 * n) THEN 'valid' ELSE 'train' END AS split FROM ranked
), train_docs AS (
    SELECT document, count(*) AS n_train_copies FROM split WHERE split = 'train' GROUP BY document
)
SELECT s.pair_id, t.n_train_copies FROM split s JOIN train_docs t ON s.document = t.document
WHERE s.split = 'valid'
"""
