"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into m segments, each with its own index. Once all were
probed with up to r flipped bits, every code within m * r + m - 1 bits has been
seen. Each query's radius grows until that covers its k-th verified distance,
so nothing can be missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.session import checkpoint_root

SEGMENTS = 4
BITS = 64 // SEGMENTS


def segment(code: Column, number: int) -> Column:
    """One segment of a 64-bit code."""
    return F.shiftrightunsigned(code, BITS * number).bitwiseAND(F.lit((1 << BITS) - 1))


def segments() -> Column:
    """The code's segments with their numbers, one row each."""
    parts = (F.struct(F.lit(i).alias("seg"), segment(F.col("code"), i).alias("part")) for i in range(SEGMENTS))
    return F.explode(F.array(*parts))


def first_ids(rows: DataFrame, by: str, order: list[str], k: int) -> DataFrame:
    """The first k rows of each group; Spark cuts groups down before it moves them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): the k nearest other rows of each query row.

    ``codes`` has id (unique) and code (long); rows with a null code are
    ignored. Distances are Hamming distances; smaller ids win ties. With fewer
    than k other rows, all of them are returned.
    """
    spark = codes.sparkSession
    checkpoint_root(spark)
    codes = codes.where("code is not null").select("id", "code").checkpoint()
    want = min(k, codes.count() - 1)
    # Of rows with equal codes only the k + 1 smallest ids can be among anyone's k nearest.
    index = first_ids(codes, "code", ["id"], k + 1).select("id", "code", segments().alias("s"))
    index = index.select("id", "code", "s.*").checkpoint()
    active = codes.where(is_query).select(F.col("id").alias("query_id"), "code", F.lit(64).alias("bound")).checkpoint()
    best = spark.createDataFrame([], "query_id long, id long, distance int")
    done = []
    # Radii up to 2 need few probes and share the first round.
    for radii in [range(3), *(range(r, r + 1) for r in range(3, BITS + 1))]:
        if want < 1 or active.isEmpty():
            break
        flips = (sum(1 << b for b in bits) for r in radii for bits in combinations(range(BITS), r))
        masks = F.expr(f"explode(array({', '.join(f'{flip}L' for flip in flips)}))")
        asked = active.select("query_id", F.col("code").alias("wanted"), "bound", segments().alias("s"))
        asked = asked.select("query_id", "wanted", "bound", "s.*", masks.alias("mask"))
        probes = asked.select("query_id", "wanted", "bound", "seg", F.col("part").bitwiseXOR(F.col("mask")).alias("part"))
        distance = F.bit_count(F.col("wanted").bitwiseXOR(F.col("code")))
        seen = probes.join(index, ["seg", "part"]).where((distance <= F.col("bound")) & (F.col("id") != F.col("query_id")))
        best = best.union(seen.select("query_id", "id", distance.alias("distance"))).distinct()
        best = first_ids(best, "query_id", ["distance", "id"], k).checkpoint()
        covered = SEGMENTS * radii[-1] + SEGMENTS - 1
        last = best.where(F.col("rank") == want).select("query_id", F.col("distance").alias("kth"))
        state = active.join(last, "query_id", "left").withColumn("over", F.coalesce(F.col("kth") <= covered, F.lit(False)))
        state = state.checkpoint()
        done.append(best.join(state.where("over"), "query_id", "left_semi"))
        active = state.where("not over").select("query_id", "code", F.coalesce("kth", "bound").alias("bound"))
        best = best.join(active, "query_id", "left_semi").select("query_id", "id", "distance")
    out = spark.createDataFrame([], "query_id long, rank int, id long, distance int")
    for part in done:
        out = out.union(part.select("query_id", "rank", "id", "distance"))
    return out


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(id, code) of (vec_id, embedding): 64 signs of the vector, null for a null vector.

    Bit i is the sign of component i, plus components i + 64, i + 128 and so
    on of wider vectors. Missing and null components count as 0.
    """
    total = "aggregate(sequence(i, size(embedding) - 1, 64), 0D, (total, j) -> total + coalesce(get(embedding, j), 0))"
    sign = F.expr(
        f"aggregate(sequence(0, 63), 0L, (code, i) -> code | if(i < size(embedding) and {total} > 0, shiftleft(1L, i), 0L))"
    )
    return vectors.select(F.col("vec_id").alias("id"), F.when(F.col("embedding").isNotNull(), sign).alias("code"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest sign codes of every hundredth vector, against the whole table."""
    codes = sign_codes(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    found = nearest_codes(codes, F.col("id") % 100 == 0)
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")
