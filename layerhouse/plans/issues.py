"""Support-ticket analytics: resolution times, year-end backlog, subjects, near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.parse import in_years, label, seconds_between, strip_space
from layerhouse.operators.minhash import similar_pairs, word_set


def resolution_stats(tickets: DataFrame, first: int, last: int) -> DataFrame:
    """Closed tickets per close year and service, with their durations in hours."""
    closed = tickets.where(in_years(F.col("end_time"), first, last))
    invalid = F.col("start_time").isNull() | (F.col("end_time") < F.col("start_time"))
    hours = F.when(~invalid, (seconds_between("start_time", "end_time") / 3600).cast("double"))
    return closed.groupBy(F.year("end_time").alias("year"), label("service").alias("service")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(invalid).alias("invalid"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def backlog(tickets: DataFrame, first: int, last: int) -> DataFrame:
    """Tickets open at each 1 January after years ``first..last``, per service.

    A ticket is open at the start of year y+1 if it started before it and had
    not ended by then; each ticket is expanded to exactly the years it is
    open at, so no year grid is joined.
    """
    end_year = F.coalesce(F.year("end_time") - 1, F.lit(last))
    lo = F.greatest(F.lit(first), F.year("start_time"))
    hi = F.least(F.lit(last), end_year)
    spans = tickets.where(F.col("start_time").isNotNull()).select(
        "user_id",
        "start_time",
        label("service").alias("service"),
        F.when(lo <= hi, F.sequence(lo, hi)).alias("_years"),
    )
    return (
        spans.select("user_id", "start_time", "service", F.explode("_years").alias("year"))
        .groupBy("year", "service")
        .agg(
            F.count(F.lit(1)).alias("open_tickets"),
            F.count_distinct("user_id").alias("users"),
            F.min("start_time").alias("oldest_start"),
        )
    )


def normalised_title(c) -> F.Column:
    """Trimmed, inner white-space runs made one blank, lower-cased."""
    return F.lower(strip_space(F.regexp_replace(c, r"\s+", " ")))


def title_counts(tickets: DataFrame) -> DataFrame:
    """Tickets and still-open tickets per normalised title and year opened."""
    t = tickets.select(
        normalised_title(F.col("title")).alias("title"),
        F.year("start_time").alias("year"),
        "end_time",
    ).where((F.col("title") != "") & F.col("year").isNotNull())
    return t.groupBy("title", "year").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("end_time").isNull()).alias("still_open")
    )


def near_duplicates(tickets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of one user's tickets, earlier start first, whose description word
    sets have Jaccard index >= ``threshold`` (found by MinHash LSH, verified exactly)."""
    docs = (
        tickets.select("user_id", "start_time", "description")
        .where(
            F.col("user_id").isNotNull()
            & F.col("start_time").isNotNull()
            & F.col("description").isNotNull()
        )
        .distinct()
        .select(
            "user_id",
            "start_time",
            F.xxhash64("user_id", "start_time", "description").alias("doc_id"),
            word_set(F.col("description")).alias("words"),
        )
    )
    pairs = similar_pairs(docs, "user_id", "doc_id", "words", threshold)
    starts_a = docs.select(F.col("doc_id").alias("id_a"), F.col("start_time").alias("start_a"))
    starts_b = docs.select(F.col("doc_id").alias("id_b"), F.col("start_time").alias("start_b"))
    joined = pairs.join(starts_a, "id_a").join(starts_b, "id_b")
    # Order each pair by start; equal starts are not paired.
    first = F.when(F.col("start_a") < F.col("start_b"), F.col("start_a")).otherwise(F.col("start_b"))
    second = F.when(F.col("start_a") < F.col("start_b"), F.col("start_b")).otherwise(F.col("start_a"))
    return joined.where(F.col("start_a") != F.col("start_b")).select(
        "user_id", first.alias("start_a"), second.alias("start_b"), "similarity"
    )
