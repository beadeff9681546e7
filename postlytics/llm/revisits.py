"""Completes not-modified captures of a web archive from the latest earlier full response of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.grouping import saved

#: Headers of a not-modified response that say nothing about the stored body, or only concern one connection.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, `www.`, default port, fragment, tracking parameters or final
    slash; host in lower case and parameters in order. Null stays null."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    address, query = F.substring_index(bare, "?", 1), F.regexp_extract(bare, r"\?(.*)$", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(address, r"^[^/]*", 0)), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"/.*$", 0), r"/+$", "")
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """First value of a header, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored response's headers, with those that the not-modified response may replace or add."""
    new = F.filter(F.coalesce(update, F.array().cast("array<struct<name:string,value:string>>")),
                   lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*NOT_MERGED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, refers_to, outcome, headers, body) for every revisit record.

    `records` has record_id, record_type ('response' or 'revisit'), url, captured_at, status, headers (an array of
    name and value) and body. A revisit refers to the latest response with status 200 that was captured strictly
    earlier under the same canonical URL; of several at that instant, to the largest record_id. The outcome is
    `resolved` if the entity tags agree or, where one of them has none, the modification dates; `changed` if they
    differ; `unverified` if there is nothing to compare; and `missing` if there is no earlier response, or the url
    or time is null. Only resolved revisits get merged headers and the stored body. Rows with the same record_id are copies of
    one record: a revisit that is stored twice gives two equal rows, however often its response is stored. If such copies
    differ, the smallest result is taken. Other columns are not read.

    Records are dealt out by ranges of URL and time, and the last response of each range is handed on to the next, so
    a page that fills the archive is spread over many tasks. Bodies take no part until the pairs are known.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    events = (records.where(full | (F.col("record_type") == "revisit"))
              .select(canonical_url(F.col("url")).alias("page"), F.col("captured_at"), F.coalesce(full, F.lit(False)).alias("full"),
                      "record_id", "headers")
              .where("page is not null and captured_at is not null"))
    order = ["captured_at", "full", "record_id"]
    ranged = saved(events.repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    within = Window.partitionBy("page", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    handed_on = (ranged.groupBy("page", "part").agg(F.max(F.when(F.col("full"), F.struct(*order, "headers"))).alias("latest"))
                 .withColumn("before", F.last("latest", ignorenulls=True).over(
                     Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
                 .where("before is not null").select("page", "part", F.struct("before.record_id", "before.headers").alias("before")))
    found = (ranged.withColumn("seen", F.last(response, ignorenulls=True).over(within)).where("not full")
             .join(handed_on, ["page", "part"], "left")
             .select("record_id", "headers", F.coalesce("seen", "before").alias("stored")))

    def tag(headers: str) -> Column:
        return F.regexp_replace(header(F.col(headers), "etag"), r"^W/", "")

    old_date, new_date = header(F.col("stored.headers"), "last-modified"), header(F.col("headers"), "last-modified")
    same = F.coalesce(tag("stored.headers") == tag("headers"), old_date == new_date)
    outcome = (F.when(F.col("stored").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified"))
    judged = found.select("record_id", F.col("stored.record_id").alias("refers_to"), outcome.alias("outcome"),
                          F.when(outcome == "resolved", merged_headers(F.col("stored.headers"), F.col("headers"))).alias("headers"))
    # a record that is stored several times is one record
    judged = judged.groupBy("record_id").agg(F.min(F.struct("refers_to", "outcome", "headers")).alias("one")).select("record_id", "one.*")
    revisits = records.where("record_type = 'revisit'").select("record_id")
    wanted = judged.where("outcome = 'resolved'").select(F.col("refers_to").alias("body_of"))
    bodies = (records.where(full).select(F.col("record_id").alias("body_of"), "body").join(wanted, "body_of", "left_semi")
              .groupBy("body_of").agg(F.min("body").alias("body")))
    return (revisits.join(judged, "record_id", "left")
            .join(bodies, (F.col("refers_to") == F.col("body_of")) & (F.col("outcome") == "resolved"), "left")
            .select("record_id", "refers_to", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "headers", "body"))
