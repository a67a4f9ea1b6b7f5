"""URL filtering by rules and, where no rule fits, by two character language models.

One model learns from the URLs that the rules allow, the other from those
they block. Both are Markov models of variable order: the chance of a
character after the three before it leans on the chance after the last two,
the more so the less often those three were seen, and so on down to no
context. A URL is blocked if its log-likelihood difference per character
lies below a limit that held-out URLs of both kinds fix.

Everything is DataFrame expressions. Characters are reduced to 32 symbols,
so there are at most 32^4 character sequences to count, broadcast and score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.storage import saved

ORDER = 3
LEAN = 4.0
HELD_OUT = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[UrlRule], field: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else null. Of equally long ones the first in the list wins."""
    choices = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.lit(getattr(rule, field)),
        )
        for rule in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _symbols(url: Column) -> Column:
    """The URL after its scheme in 32 symbols: a-z, 0 for digits, ``/``, ``.``, ``-``, ``*`` for others, ``^`` around it."""
    rest = F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", ""), _UPPER, _LOWER)
    plain = F.regexp_replace(F.translate(rest, "123456789", "000000000"), r"[^a-z0/.\-]", "*")
    return F.concat(F.lit("^" * ORDER), plain, F.lit("^"))


def _sequences(symbols: Column) -> Column:
    """One row for each character, as the character after the ``ORDER`` before it."""
    places = F.sequence(F.lit(1), F.length(symbols) - ORDER)
    return F.explode(F.transform(places, lambda i: F.substring(symbols, i, F.lit(ORDER + 1))))


def _likelihoods(counted: DataFrame) -> DataFrame:
    """Log-likelihood difference (allowed minus blocked) of each ``sequence``, from its counts in both kinds of URLs."""
    kinds = ("allowed", "blocked")
    totals = counted.agg(*[F.sum(k).alias(k) for k in kinds]).first()
    if not totals["allowed"] or not totals["blocked"]:
        return counted.select("sequence", F.lit(0.0).alias("difference"))
    chances = {k: F.lit(1 / 32) for k in kinds}
    rows = counted
    for order in range(ORDER + 1):
        tail = F.substring("sequence", ORDER + 1 - order, order + 1)
        context = F.substring("sequence", ORDER + 1 - order, order)
        seen = rows.groupBy(tail.alias("tail")).agg(*[F.sum(k).alias(f"{k}_seen") for k in kinds])
        rows = rows.withColumn("tail", tail).join(F.broadcast(seen), "tail").drop("tail")
        if order:
            after = counted.groupBy(context.alias("context")).agg(*[F.sum(k).alias(f"{k}_after") for k in kinds])
            rows = rows.withColumn("context", context).join(F.broadcast(after), "context").drop("context")
        else:
            rows = rows.withColumns({f"{k}_after": F.lit(totals[k]) for k in kinds})
        chance = {k: (F.col(f"{k}_seen") + LEAN * chances[k]) / (F.col(f"{k}_after") + LEAN) for k in kinds}
        rows = rows.withColumns({f"{k}_chance": chance[k] for k in kinds}).drop(*[f"{k}_{x}" for k in kinds for x in ("seen", "after")])
        chances = {k: F.col(f"{k}_chance") for k in kinds}
    return rows.select("sequence", (F.log("allowed_chance") - F.log("blocked_chance")).alias("difference"))


def _limit(judged: DataFrame) -> float:
    """The difference per character that best parts held-out allowed from held-out blocked URLs, both kinds weighing alike."""
    steps = (
        judged.groupBy(F.round("difference", 2).alias("at"))
        .agg(F.count_if(F.col("known") == "allow").alias("allow"), F.count_if(F.col("known") == "block").alias("block"))
        .orderBy("at")
        .collect()
    )
    allow, block = sum(r["allow"] for r in steps), sum(r["block"] for r in steps)
    if not allow or not block:
        return 0.0
    best, limit, passed, caught = 1.0, steps[0]["at"] - 0.005, 0, 0
    for row in steps:
        passed, caught = passed + row["allow"], caught + row["block"]
        wrong = passed / allow + 1 - caught / block
        if wrong < best:
            best, limit = wrong, row["at"] + 0.005
    return limit


def judged_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``url_score`` (the difference per character).

    The verdict is the longest fitting rule's, else the models'. Where rules
    decide no URLs of one kind there is nothing to learn from, and URLs
    without a rule are allowed, as are null and empty ones. Each input row
    gives one row; input columns with the added names are replaced.
    """
    ruled = (
        pages.drop("host", "path", "rule", "verdict", "url_score", "symbols")
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "symbols": _symbols(F.col("url"))})
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules, "name"))
        .withColumn("verdict", longest_rule(F.col("host"), F.col("path"), rules, "verdict"))
    )
    distinct = saved(
        ruled.groupBy("symbols")
        # URLs that look alike here but are ruled both ways teach nothing.
        .agg(F.when(F.min("verdict") == F.max("verdict"), F.min("verdict")).alias("known"))
        .withColumn("learn", F.col("known").isNotNull() & (F.pmod(F.crc32("symbols"), F.lit(HELD_OUT)) > 0))
    )
    counted = (
        distinct.select(_sequences(F.col("symbols")).alias("sequence"), "known", "learn")
        .groupBy("sequence")
        .agg(
            F.count_if(F.col("learn") & (F.col("known") == "allow")).alias("allowed"),
            F.count_if(F.col("learn") & (F.col("known") == "block")).alias("blocked"),
        )
    )
    likelihoods = saved(_likelihoods(saved(counted)))
    # At most 32^4 short rows, whatever the number of URLs.
    scored = saved(
        distinct.select("symbols", "known", "learn", _sequences(F.col("symbols")).alias("sequence"))
        .join(F.broadcast(likelihoods), "sequence")
        .groupBy("symbols")
        .agg(F.avg("difference").alias("difference"), F.first("known").alias("known"), F.first("learn").alias("learn"))
    )
    limit = _limit(scored.where(~F.col("learn") & F.col("known").isNotNull()))
    empty = F.length("symbols") == ORDER + 1
    models = F.when((F.col("url_score") < limit) & ~empty, "block").otherwise("allow")
    return (
        ruled.join(scored.select("symbols", F.col("difference").alias("url_score")), "symbols", "left")
        .withColumn("verdict", F.coalesce("verdict", models))
        .drop("symbols")
    )
