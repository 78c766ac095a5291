"""Lookups as joins: currency rates as of a date, and a search result's first page.

The rate lookup is an as-of join written as two equi-joins. Each fixing is
valid from its date until the day before the pair's next fixing; expanding that
range into days (a few per fixing) lets a request join on (pair, day) by
equality. Requests dated after a pair's last fixing, or asking for the latest
rate, join on the last fixing's date. No request is compared with more than
one rate row, so a pair that gets a third of all requests costs nothing extra
beyond AQE splitting its skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.retrieval import parse_hits


def _valid_date(text):
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def rate_validity_days(rates: DataFrame) -> DataFrame:
    """(base, quote, day, rate_date, rate): every day a fixing is the latest one.

    The last fixing of each pair covers only its own date; later dates are
    mapped onto it by the lookup. A fixing delivered twice counts once, so no
    request can match two rows.
    """
    w = Window.partitionBy("base", "quote").orderBy("rate_date")
    spans = rates.dropDuplicates(["base", "quote", "rate_date"]).select("base", "quote", "rate_date", "rate",
                         F.lead("rate_date").over(w).alias("_next"))
    days = F.when(F.col("_next").isNull(), F.array(F.col("rate_date"))).otherwise(
        F.sequence(F.col("rate_date"), F.date_sub(F.col("_next"), 1)))
    return spans.select("base", "quote", F.explode(days).alias("day"), "rate_date", "rate")


def exchange_rate_join(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Answer (request_id, currency_from, currency_to, currency_date) with a rate or an error.

    Codes are upper-cased (not trimmed) and must then have 3 characters, else
    'invalid_currency'. A NULL or 'latest' date (any case) asks for the pair's
    last fixing; any other date must be valid 'YYYY-MM-DD', else
    'invalid_date'. The rate is the pair's fixing with the greatest date on
    or before the requested date; none gives 'no_rate'.
    """
    req = requests.select(
        "request_id",
        F.upper("currency_from").alias("currency_from"),
        F.upper("currency_to").alias("currency_to"),
        F.col("currency_date").alias("_date_text"))
    code_ok = (F.length("currency_from") == 3) & (F.length("currency_to") == 3)
    wants_latest = F.col("_date_text").isNull() | (F.lower("_date_text") == "latest")
    req = req.withColumns({
        "_code_ok": F.coalesce(code_ok, F.lit(False)),
        "_latest": wants_latest,
        "_date": _valid_date(F.col("_date_text")),
    })
    last = rates.groupBy("base", "quote").agg(F.max("rate_date").alias("_last"))
    keyed = (req.join(last, (req.currency_from == last.base) & (req.currency_to == last.quote), "left")
             .withColumn("_day", F.when(F.col("_latest") | (F.col("_date") >= F.col("_last")), F.col("_last"))
                         .otherwise(F.col("_date")))
             .drop("base", "quote"))
    days = rate_validity_days(rates)
    joined = keyed.join(
        days, (keyed.currency_from == days.base) & (keyed.currency_to == days.quote) & (keyed._day == days.day),
        "left")
    error = (F.when(~F.col("_code_ok"), F.lit("invalid_currency"))
             .when(~F.col("_latest") & F.col("_date").isNull(), F.lit("invalid_date"))
             .when(F.col("rate").isNull(), F.lit("no_rate")))
    return joined.select(
        "request_id", "currency_from", "currency_to",
        F.when(error.isNull(), F.col("rate_date")).alias("rate_date"),
        F.when(error.isNull(), F.col("rate")).alias("rate"),
        error.alias("error"))


def top_hit_join(results: DataFrame, pages: DataFrame, hits: str = "hits") -> DataFrame:
    """Each result's first hit with its page's html as context ('' when missing).

    The hit id is read as an integer whether written as a number or a string.
    The page join is an ordinary equi-join; Spark broadcasts the pages only
    when their measured size is under the broadcast threshold, and AQE splits
    a page that many results point at.
    """
    first = F.get(parse_hits(hits), 0)
    res = results.select("result_id", first.id.try_cast("bigint").alias("page_id"),
                         first.title.alias("title"))
    pg = pages.select(F.col("page_id").alias("_pid"), "html")
    return (res.join(pg, res.page_id == pg._pid, "left")
            .select("result_id", "page_id", "title", F.coalesce("html", F.lit("")).alias("context")))


def rate_gaps(rates: DataFrame) -> DataFrame:
    """(base, quote, missing_date): weekdays between a pair's first and last fixing with no fixing.

    The calendar per pair is generated from its own first and last dates (a few
    dozen rows per pair), then the fixings are removed by an anti-join.
    """
    span = rates.groupBy("base", "quote").agg(F.min("rate_date").alias("_lo"), F.max("rate_date").alias("_hi"))
    days = span.select("base", "quote", F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    weekdays = days.filter(~F.dayofweek("missing_date").isin(1, 7))
    have = rates.select("base", "quote", F.col("rate_date").alias("missing_date"))
    return weekdays.join(have, ["base", "quote", "missing_date"], "left_anti")


def dangling_hits(results: DataFrame, pages: DataFrame, hits: str = "hits") -> DataFrame:
    """(result_id, rank, hit_id, reason) for every hit whose id is not an integer
    ('not_a_page_id') or names no page ('missing_page'); rank is 1-based."""
    exploded = results.select("result_id", F.posexplode(parse_hits(hits)).alias("_pos", "_hit"))
    rows = exploded.select("result_id", (F.col("_pos") + 1).alias("rank"), F.col("_hit.id").alias("hit_id"),
                           F.col("_hit.id").try_cast("bigint").alias("_pid"))
    known = pages.select(F.col("page_id").alias("_pid"))
    bad_id = rows.filter(F.col("_pid").isNull()).select("result_id", "rank", "hit_id",
                                                         F.lit("not_a_page_id").alias("reason"))
    missing = (rows.filter(F.col("_pid").isNotNull()).join(known, "_pid", "left_anti")
               .select("result_id", "rank", "hit_id", F.lit("missing_page").alias("reason")))
    return bad_id.unionByName(missing)
