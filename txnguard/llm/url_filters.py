"""Filtering captures by the block list that was in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: List intervals sent to every task; longer lists are joined by shuffling.
BROADCAST_INTERVALS = 500_000


def list_intervals(entries: DataFrame) -> DataFrame:
    """``domain, action, since, until`` from dated entries ``domain, action, listed_at``.

    An entry holds from its time until the domain's next entry; the last one has no end
    (null). Of entries at the same time, ``allow`` comes after ``block`` and ``remove`` last. Entries
    without a domain or time are left out.
    """
    known = entries.where("domain is not null and listed_at is not null").select(
        F.lower("domain").alias("domain"), "action", "listed_at").distinct()
    order = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).otherwise(2)
    later = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at", order))
    return (known.select("domain", "action", F.col("listed_at").alias("since"), later.alias("until"))
            .where("until is null or until > since").where("action in ('block', 'allow')"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All columns of ``captures`` (``url``, ``fetched_at``) with ``host, listed_domain, listed_since, blocked`` added.

    The entry in force at ``fetched_at`` for the host or the nearest domain above it decides:
    ``block`` blocks and ``allow`` lets pass. A capture without entry, host or time passes.
    Existing columns named like an added one are replaced.
    """
    intervals = list_intervals(entries)
    if intervals.count() <= BROADCAST_INTERVALS:
        intervals = F.broadcast(intervals)
    added = ("host", "listed_domain", "listed_since", "blocked")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = captures.select(*[x for x in captures.columns if x not in added], F.nullif(host, F.lit("")).alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("domain"), (-i).alias("depth")))
    found = (rows.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
             .select("host", "fetched_at", F.explode(domains).alias("d")).select("host", "fetched_at", "d.*")
             .join(intervals, "domain").where("fetched_at >= since and (until is null or fetched_at < until)")
             .groupBy("host", "fetched_at").agg(F.max(F.struct("depth", "domain", "since", "action")).alias("entry"))
             .select("host", "fetched_at", F.col("entry.domain").alias("listed_domain"), F.col("entry.since").alias("listed_since"),
                     (F.col("entry.action") == "block").alias("blocked")))
    return (rows.join(found, ["host", "fetched_at"], "left")
            .select(*[rows[x] for x in rows.columns], "listed_domain", "listed_since", F.coalesce("blocked", F.lit(False)).alias("blocked")))
