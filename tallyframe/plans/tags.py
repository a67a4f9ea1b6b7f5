"""Queries over comma-separated tag lines.

Tokens follow Java's ``String.split``: trailing empty tokens are dropped,
an empty line is one empty token and a line of only commas has none.
Tokens compare as exact text (no trimming, case folding or Unicode
normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import simple_lower, tokens
from tallyframe.operators.aggregates import count_by_key
from tallyframe.operators.order import top_k
from tallyframe.plans.sql_parts import TAG_TOKENS
from tallyframe.storage import saved


def explode_tokens(lines: DataFrame, sep: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line (``token`` column), plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens("line", sep)).alias("token"))


def token_frequencies(tag_lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all tag lines."""
    return count_by_key(explode_tokens(tag_lines), "token", "n")


def token_frequencies_by_file(tag_lines: DataFrame) -> DataFrame:
    """Occurrences of each token per source file."""
    return count_by_key(explode_tokens(tag_lines, keep=("src_file",)), ["src_file", "token"], "n")


def top_tokens(tag_lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by byte order, ranked 1..k."""
    top = top_k(token_frequencies(tag_lines), k, [F.col("n").desc(), F.col("token").asc()])
    return top.select("rank", "token", "n")


def approx_heavy_tags(tag_lines: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Tokens holding at least ``share`` of all occurrences, found with bounded memory.

    A sketch that tracks about ``k`` tokens finds the candidates (see
    :func:`tallyframe.operators.sketches.heavy_hitters`), which are then
    counted exactly with a broadcast semi-join.
    """
    from tallyframe.operators.sketches import heavy_hitters

    return heavy_hitters(explode_tokens(tag_lines), "token", share=share, k=k).select(
        "token", F.col("n").alias("est_n")
    )


def tag_variants(tag_lines: DataFrame) -> DataFrame:
    """Normal forms (spaces trimmed, lower-cased) that cover two or more written tags.

    Tags are counted per written form first (map-side combined), so the
    grouping by normal form sees one row per distinct written tag.
    """
    per_tag = count_by_key(explode_tokens(tag_lines), "token", "n").withColumn("norm", simple_lower(F.trim(F.col("token"))))
    agg = per_tag.groupBy("norm").agg(
        F.array_sort(F.collect_list("token")).alias("variants"), F.sum("n").alias("n_tokens")
    )
    return agg.where(F.size("variants") >= 2)


def related_tags(tag_lines: DataFrame, k: int = 5) -> DataFrame:
    """For each tag the ``k`` tags whose lines overlap most with its own (shared lines over lines with either).

    Equal tag sets are counted once with their number of lines, and each pair
    of tags is counted in one direction, before it is turned both ways.
    """
    sets = F.array_sort(F.array_distinct(F.filter(tokens("line"), lambda t: t != "")))
    lines = saved(tag_lines.select(sets.alias("tags")).groupBy("tags").agg(F.count(F.lit(1)).alias("n")))
    alone = lines.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n_tag"))
    firsts = lines.select("tags", "n", F.explode("tags").alias("one"))
    pairs = firsts.select("one", F.explode(F.filter("tags", lambda t: t > F.col("one"))).alias("other"), "n")
    both = pairs.groupBy("one", "other").agg(F.sum("n").alias("n_both"))
    for side in ("one", "other"):
        both = both.join(alone.select(F.col("tag").alias(side), F.col("n_tag").alias(f"n_{side}")), side)
    both = both.withColumn("similarity", F.col("n_both") / (F.col("n_one") + F.col("n_other") - F.col("n_both")))
    ways = F.array(*[F.struct(F.col(a).alias("token"), F.col(b).alias("related")) for a, b in (("one", "other"), ("other", "one"))])
    closest = Window.partitionBy("token").orderBy(F.desc("similarity"), "related")
    ranked = both.select(F.inline(ways), "n_both", "similarity").withColumn("rank", F.row_number().over(closest))
    return ranked.where(F.col("rank") <= k).select("token", "rank", "related", "n_both", "similarity")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOKEN_FREQUENCIES_SQL = f"WITH {TAG_TOKENS} SELECT token, count(*) AS n FROM tag_t GROUP BY token"

TOKEN_FREQUENCIES_BY_FILE_SQL = f"WITH {TAG_TOKENS} SELECT src_file, token, count(*) AS n FROM tag_t GROUP BY 1, 2"

TOP_TOKENS_SQL = f"""
WITH {TAG_TOKENS}, c AS (SELECT token, count(*) AS n FROM tag_t GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM c QUALIFY rank <= 100
"""

TAG_VARIANTS_SQL = f"""
WITH {TAG_TOKENS}
SELECT lower(trim(token, ' ')) AS norm, list_sort(list(DISTINCT token)) AS variants, count(*) AS n_tokens
FROM tag_t GROUP BY 1 HAVING count(DISTINCT token) >= 2
"""

RELATED_TAGS_SQL = f"""
WITH {TAG_TOKENS},
d AS (SELECT DISTINCT line_id, token FROM tag_t WHERE token <> ''),
c AS (SELECT token, count(*) AS n FROM d GROUP BY 1),
b AS (
  SELECT x.token, y.token AS related, count(*) AS n_both
  FROM d x JOIN d y ON x.line_id = y.line_id AND x.token <> y.token GROUP BY 1, 2
),
s AS (
  SELECT b.*, n_both / (c.n + r.n - n_both) AS similarity
  FROM b JOIN c ON c.token = b.token JOIN c r ON r.token = b.related
)
SELECT token, CAST(row_number() OVER (PARTITION BY token ORDER BY similarity DESC, related) AS INTEGER) AS rank,
  related, n_both, similarity
FROM s QUALIFY rank <= 5
"""
