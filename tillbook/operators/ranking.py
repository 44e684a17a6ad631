"""Top-k ranking with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, score_col: str, tiebreak_col: str) -> DataFrame:
    """Return the `k` rows with the highest `score_col`, ranked in `rank_no`. Ties sort by ascending `tiebreak_col`.

    Each task computes a local top `k`, and only those rows are merged and ranked.
    """
    entry = F.struct(
        F.negative(score_col), tiebreak_col, F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(F.desc(score_col), tiebreak_col)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).selectExpr(
        "col.row.*", "pos + 1 AS rank_no"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, ranked as in `top_k`.

    Spark rewrites the row number filter as a window group limit that also runs before the shuffle, so each task
    emits at most `k` rows per group regardless of group size. By default this applies up to k = 1,000.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col), tiebreak_col)
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= k
    )
