"""Queries over movie catalogue lines and rating lines (``::``-separated).

Catalogue fields: movie_id, title, genres (``|``-joined). Rating fields:
user_id, movie_id, rating, rated_at (epoch seconds). A few popular movies
draw a large share of all ratings, so every query reduces ratings to one row
per movie (or per movie and value) with a map-side-combined aggregate
before it joins the catalogue; the join then sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import field, floor_to_hour, ntz_micros, seconds_between, with_fields
from tallyframe.operators.aggregates import count_having
from tallyframe.operators.joins import lookup_join, without_match
from tallyframe.operators.order import top_k, with_positions
from tallyframe.operators.sets import union_tagged
from tallyframe.plans.parsing import MOVIE_SEP, RATING_SEP, distinct_ratings, ok_rows, parse_ratings_full
from tallyframe.plans.upserts import current_movies
from tallyframe.sinks.text import as_text
from tallyframe.plans.sql_parts import MOVIE_CURRENT, MOVIE_PARSED, RATING_PARSED

POOR_RATING = "1"


def _split(lines: DataFrame, sep: str) -> DataFrame:
    return with_fields(lines, sep)


def rating_fields(rating_lines: DataFrame) -> DataFrame:
    """Rating lines with at least three fields: user_id, movie_id and the rating text."""
    f = F.col("_f")
    return _split(rating_lines, RATING_SEP).where(F.col("_n") >= 3).select(
        "line_id", field(f, 1).alias("user_id"), field(f, 2).alias("movie_id"), field(f, 3).alias("rating")
    )


def rating_rejects(rating_lines: DataFrame) -> DataFrame:
    """Rating lines with fewer than three fields, with the reason."""
    s = _split(rating_lines, RATING_SEP).where(F.col("_n") < 3)
    return s.select("line_id", "src_file", "line", F.lit("too_few_fields").alias("reason"))


def movie_fields(movie_lines: DataFrame) -> DataFrame:
    """Catalogue lines with at least three fields: movie_id, title, genres."""
    f = F.col("_f")
    return _split(movie_lines, MOVIE_SEP).where(F.col("_n") >= 3).select(
        "line_id", field(f, 1).alias("movie_id"), field(f, 2).alias("title"), field(f, 3).alias("genres")
    )


def movie_rejects(movie_lines: DataFrame) -> DataFrame:
    """Catalogue lines with fewer than three fields, with the reason."""
    s = _split(movie_lines, MOVIE_SEP).where(F.col("_n") < 3)
    return s.select("line_id", "src_file", "line", F.lit("too_few_fields").alias("reason"))


def movie_rating_counts(rating_lines: DataFrame) -> DataFrame:
    """Per movie: rating lines (3+ fields, repeats included) and those written exactly '1'."""
    r = rating_fields(rating_lines)
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("rating") == POOR_RATING).alias("n_ones")
    )


def poorly_rated_counts(rating_lines: DataFrame, more_than: int = 10) -> DataFrame:
    """Movies with more than ``more_than`` ratings written exactly '1'."""
    return count_having(rating_fields(rating_lines), "movie_id", F.col("rating") == POOR_RATING, more_than, "n_ones")


def current_genre_strings(movie_lines: DataFrame) -> DataFrame:
    """``movie_id, genre``: the whole genres field of each movie's current catalogue line."""
    return current_movies(movie_lines).select("movie_id", F.col("genres").alias("genre"))


def with_genre_report(movie_ids: DataFrame, genres: DataFrame) -> DataFrame:
    """Attach the genre string (null when uncatalogued) and the ``Genre = ...`` report."""
    joined = lookup_join(movie_ids.select("movie_id"), genres, "movie_id", "left")
    return joined.select("movie_id", "genre", F.concat(F.lit("Genre = "), as_text("genre")).alias("report"))


def poorly_rated(rating_lines: DataFrame, movie_lines: DataFrame, more_than: int = 10) -> DataFrame:
    """Poorly rated movies with the genre string of their current catalogue line."""
    counts = poorly_rated_counts(rating_lines, more_than)
    return with_genre_report(counts, current_genre_strings(movie_lines))


def poorly_rated_by_genre(rating_lines: DataFrame, movie_lines: DataFrame, more_than: int = 10) -> DataFrame:
    """Number of poorly rated movies per genre part (null genre counts as null)."""
    pr = poorly_rated(rating_lines, movie_lines, more_than)
    parts = pr.select(
        "movie_id",
        F.explode_outer(F.array_distinct(F.split(F.col("genre"), r"\|", -1))).alias("genre"),
    )
    return parts.groupBy("genre").agg(F.count_distinct("movie_id").alias("n_movies"))


def movie_rating_union(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Movie and rating lines stacked as ``source, line_id, key, value`` (UNION ALL)."""
    m = movie_fields(movie_lines)
    r = rating_fields(rating_lines)
    return union_tagged(
        [
            ("movie", m, {"line_id": F.col("line_id"), "key": F.col("movie_id"), "value": F.col("genres")}),
            ("rating", r, {"line_id": F.col("line_id"), "key": F.col("movie_id"), "value": F.col("rating")}),
        ]
    )


def sorted_movie_ids(movie_lines: DataFrame) -> DataFrame:
    """Catalogue movie ids in byte order (ties by line_id) with 1-based positions."""
    m = movie_fields(movie_lines).select("movie_id", "line_id")
    return with_positions(m, ["movie_id", "line_id"], "pos").select("pos", "movie_id", "line_id")


def rating_events(rating_lines: DataFrame) -> DataFrame:
    """OK ratings, one per (user_id, movie_id, rated_at); repeats count once."""
    return distinct_ratings(parse_ratings_full(rating_lines.select("line_id", "arrived_at", "line")))


def movie_genres(movie_lines: DataFrame) -> DataFrame:
    """One row per current catalogue movie and distinct genre part."""
    cur = current_movies(movie_lines).where(F.col("genres") != "(no genres listed)")
    return cur.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre"))


def genre_rating_profile(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Ratings, mean stars and rated movies per genre of the movies' current genres.

    Ratings are first reduced to one row per movie, then joined to the
    movie's distinct genres, so a popular movie is never a hot join key.
    """
    per_movie = rating_events(rating_lines).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_sum")
    )
    joined = per_movie.join(movie_genres(movie_lines), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_stars"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def unrated_movies(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Current catalogue movies that no rating line names."""
    rated = rating_fields(rating_lines).select("movie_id").distinct()
    return without_match(current_movies(movie_lines).select("movie_id", "title"), rated, "movie_id")


def ratings_without_movie(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Rated movie ids with no current catalogue row: ratings and distinct users."""
    unknown = without_match(rating_events(rating_lines), current_movies(movie_lines).select("movie_id"), "movie_id")
    return unknown.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )


def movie_rating_histogram(rating_lines: DataFrame) -> DataFrame:
    """Ratings per movie and star value (repeats of a rating count once)."""
    return rating_events(rating_lines).groupBy("movie_id", "stars").agg(F.count(F.lit(1)).alias("n"))


def rating_activity_daily(rating_lines: DataFrame) -> DataFrame:
    """Ratings, distinct raters and distinct movies per UTC day of the rating time.

    Users and movies are counted apart: two distinct counts in one aggregate
    would repeat every rating three times.
    """
    r = rating_events(rating_lines).withColumn("day", F.to_date("rated_at"))
    by_user = r.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    users = by_user.groupBy("day").agg(F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"))
    movies = r.select("day", "movie_id").distinct().groupBy("day").agg(F.count("movie_id").alias("n_movies"))
    return users.join(movies, "day").select("day", "n_ratings", "n_users", "n_movies")


def late_rating_report(rating_lines: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per arrival day: ok rating lines, those arriving over an hour late, and the worst delay."""
    ok = parse_ratings_full(rating_lines.select("line_id", "arrived_at", "line")).where(F.col("status") == "ok")
    delay = seconds_between("rated_at", "arrived_at")
    return ok.select(F.to_date("arrived_at").alias("day"), delay.alias("delay")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay") > late_seconds).alias("n_late"),
        F.max("delay").alias("max_delay"),
    )


def ratings_against_public(club_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Each club rating with the number and mean of the public's earlier ratings of that movie.

    Both kinds of ratings are put in order within each movie and hour, and one
    row per hour carries the sums of all hours before. So the ratings of a
    popular movie are spread over many tasks.
    """
    own = ok_rows(parse_ratings_full(club_lines)).select("line_id", "user_id", "movie_id", "stars", "rated_at")
    public = distinct_ratings(parse_ratings_full(rating_lines)).select("movie_id", "rated_at", F.col("stars").alias("public"))
    both = own.unionByName(public, allowMissingColumns=True).withColumn("hour", floor_to_hour("rated_at"))
    n, total = F.count("public"), F.sum("public")
    earlier_hours = Window.partitionBy("movie_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = both.groupBy("movie_id", "hour").agg(n.alias("n"), total.alias("total"))
    carried = hourly.select("movie_id", "hour", F.sum("n").over(earlier_hours).alias("n_before"), F.sum("total").over(earlier_hours).alias("total_before"))
    earlier_seconds = Window.partitionBy("movie_id", "hour").orderBy(ntz_micros("rated_at")).rangeBetween(Window.unboundedPreceding, -1)
    placed = both.select("*", n.over(earlier_seconds).alias("n_within"), total.over(earlier_seconds).alias("total_within"))
    n_public = F.col("n_within") + F.coalesce("n_before", F.lit(0))
    stars = F.coalesce("total_within", F.lit(0.0)) + F.coalesce("total_before", F.lit(0.0))
    return placed.where("line_id is not null").join(carried, ["movie_id", "hour"]).select(
        "line_id", "user_id", "movie_id", "stars", n_public.alias("n_public"), F.when(n_public > 0, stars / n_public).alias("public_mean")
    )


def ratings_per_user(rating_lines: DataFrame) -> DataFrame:
    """Per user: distinct ratings and their mean stars."""
    return rating_events(rating_lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("avg_stars")
    )


def top_rated_movies(rating_lines: DataFrame, movie_lines: DataFrame, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """The ``k`` movies with the best mean stars among those with ``min_ratings`` or more."""
    per_movie = rating_events(rating_lines).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("avg_stars")
    )
    qualified = per_movie.where(F.col("n_ratings") >= min_ratings)
    top = top_k(qualified, k, [F.col("avg_stars").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()])
    titles = current_movies(movie_lines).select("movie_id", "title")
    return lookup_join(top, titles, "movie_id", "left").select("rank", "movie_id", "title", "n_ratings", "avg_stars")


def approx_distinct_raters_per_movie(rating_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (relative SD ``rsd``)."""
    r = rating_fields(rating_lines)
    return r.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("est_users"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RATING3 = """
r3 AS (
  SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM rating_lines
),
r3v AS (SELECT line_id, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating FROM r3 WHERE len(f) >= 3)"""

MOVIE_RATING_COUNTS_SQL = f"""
WITH {_RATING3}
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (WHERE rating = '1') AS n_ones FROM r3v GROUP BY movie_id
"""

POORLY_RATED_SQL = f"""
WITH {_RATING3}, {MOVIE_CURRENT},
poor AS (SELECT movie_id FROM r3v WHERE rating = '1' GROUP BY movie_id HAVING count(*) > 10)
SELECT p.movie_id, m.genres AS genre, 'Genre = ' || coalesce(m.genres, 'null') AS report
FROM poor p LEFT JOIN movie_cur m USING (movie_id)
"""

POORLY_RATED_BY_GENRE_SQL = f"""
WITH {_RATING3}, {MOVIE_CURRENT},
poor AS (SELECT movie_id FROM r3v WHERE rating = '1' GROUP BY movie_id HAVING count(*) > 10),
pg AS (SELECT p.movie_id, m.genres FROM poor p LEFT JOIN movie_cur m USING (movie_id)),
parts AS (
  SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM pg WHERE genres IS NOT NULL
  UNION ALL
  SELECT movie_id, NULL FROM pg WHERE genres IS NULL
)
SELECT genre, count(DISTINCT movie_id) AS n_movies FROM parts GROUP BY genre
"""

MOVIE_RATING_UNION_SQL = f"""
WITH {_RATING3}, {MOVIE_PARSED}
SELECT 'movie' AS source, line_id, movie_id AS key, genres AS value FROM movie_p WHERE n >= 3
UNION ALL
SELECT 'rating', line_id, movie_id, rating FROM r3v
"""

SORTED_MOVIE_IDS_SQL = f"""
WITH {MOVIE_PARSED}
SELECT row_number() OVER (ORDER BY movie_id, line_id) AS pos, movie_id, line_id FROM movie_p WHERE n >= 3
"""

GENRE_RATING_PROFILE_SQL = f"""
WITH {RATING_PARSED}, {MOVIE_CURRENT},
mg AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
  FROM movie_cur WHERE genres <> '(no genres listed)'
)
SELECT genre, count(*) AS n_ratings, avg(stars) AS avg_stars, count(DISTINCT r.movie_id) AS n_movies
FROM rating_d r JOIN mg USING (movie_id) GROUP BY genre
"""

UNRATED_MOVIES_SQL = f"""
WITH {_RATING3}, {MOVIE_CURRENT}
SELECT movie_id, title FROM movie_cur WHERE movie_id NOT IN (SELECT movie_id FROM r3v WHERE movie_id IS NOT NULL)
"""

RATINGS_WITHOUT_MOVIE_SQL = f"""
WITH {RATING_PARSED}, {MOVIE_CURRENT}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM rating_d WHERE movie_id NOT IN (SELECT movie_id FROM movie_cur) GROUP BY movie_id
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
WITH {RATING_PARSED}
SELECT movie_id, stars, count(*) AS n FROM rating_d GROUP BY 1, 2
"""

RATING_ACTIVITY_DAILY_SQL = f"""
WITH {RATING_PARSED}
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  count(DISTINCT movie_id) AS n_movies
FROM rating_d GROUP BY 1
"""

LATE_RATING_REPORT_SQL = f"""
WITH {RATING_PARSED},
d AS (SELECT CAST(arrived_at AS DATE) AS day, epoch(arrived_at) - epoch(rated_at) AS delay FROM rating_ok)
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE delay > 3600) AS n_late, CAST(max(delay) AS BIGINT) AS max_delay
FROM d GROUP BY day
"""

CLUB_RATINGS_VS_PUBLIC_SQL = f"""
WITH {RATING_PARSED},
club AS (WITH {RATING_PARSED.replace("FROM rating_lines", "FROM club_rating_lines")} SELECT * FROM rating_ok)
SELECT c.line_id, c.user_id, c.movie_id, c.stars, count(p.line_id) AS n_public, avg(p.stars) AS public_mean
FROM club c LEFT JOIN rating_d p ON p.movie_id = c.movie_id AND p.rated_at < c.rated_at
GROUP BY c.line_id, c.user_id, c.movie_id, c.stars
"""

RATINGS_PER_USER_SQL = f"""
WITH {RATING_PARSED}
SELECT user_id, count(*) AS n_ratings, avg(stars) AS avg_stars FROM rating_d GROUP BY user_id
"""

TOP_RATED_MOVIES_SQL = f"""
WITH {RATING_PARSED}, {MOVIE_CURRENT},
pm AS (SELECT movie_id, count(*) AS n_ratings, avg(stars) AS avg_stars FROM rating_d GROUP BY movie_id HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
  pm.movie_id, m.title, n_ratings, avg_stars
FROM pm LEFT JOIN movie_cur m USING (movie_id)
QUALIFY rank <= 20
"""
