"""Resolution of "not modified" captures of web pages to the full response they stand for.

A crawler that gets "304 Not Modified" stores headers but no page.  Such a revisit
belongs to the latest earlier full response of the same canonical address.  The
as-of join goes by time slices: within a slice a running window finds the latest
response, and a table of each slice's last response carries it to later slices.  So
no task gets all captures of a hot address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
# Headers of a "not modified" answer that update the stored response (RFC 9110, 15.4.5).
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
TRACKING_PARAMETERS = "^(utm_[a-z]+|ref|fbclid|gclid)="


def canonical_url(url: Column) -> Column:
    """An address without scheme, "www.", default port, fragment, tracking parameters or final slash.

    The host is in lower case and the other parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ only in case the last value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e.key)))
    last = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e.key) == name), -1).value
    return F.map_from_arrays(names, F.transform(names, last))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers, updated by the permitted ones of a revisit."""
    allowed = F.map_filter(fresh, lambda name, _: name.isin(PERMITTED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def _same_validator(stored: Column, fresh: Column) -> Column:
    """Whether entity tags agree or, where one is missing, modification dates; true without either."""
    tag = lambda headers: F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")
    date = lambda headers: F.try_element_at(headers, F.lit("last-modified"))
    return F.coalesce(tag(stored) == tag(fresh), date(stored) == date(fresh), F.lit(True))


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Give every revisit the page and headers of the response it confirms.

    `captures` holds (record_id, url, captured_at, status, headers, html): full
    responses have status 200, revisits 304, other rows pass through unresolved.
    Returns these columns, with `headers` merged and `html` filled in for resolved
    revisits, and
    - source_id: the record that holds the page (its own id for a full response);
    - outcome: full, resolved, changed (the latest earlier response has another
      validator), unmatched (there is none) or other.

    Only strictly earlier responses count; of several at one instant the one with the
    largest record id.  A row with a null address or time is unmatched and never a
    source, nor is a response with a null id.  Ids are expected to be unique; copies of
    a response's row count once.  Other columns are dropped.
    """
    keyed = captures.select(
        "record_id",
        "url",
        "captured_at",
        "status",
        lower_names(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_micros("captured_at") / (slice_seconds * 1_000_000)).alias("slice"),
    )
    is_source = (F.col("status") == 200) & F.col("record_id").isNotNull() & F.col("page").isNotNull() & F.col("slice").isNotNull()
    source = F.struct("captured_at", "record_id", "headers")
    rows = keyed.withColumn("source", F.when(is_source, source))
    # revisits come before responses of the same instant, so they never see them
    running = (
        Window.partitionBy("page", "slice")
        .orderBy("captured_at", F.col("source").isNotNull(), "record_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = rows.withColumn("latest", F.last("source", ignorenulls=True).over(running))
    # one row per address and slice with captures
    ends = rows.groupBy("page", "slice").agg(F.max_by("source", F.when(is_source, F.struct("captured_at", "record_id"))).alias("end"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "slice", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, ["page", "slice"], "left").withColumn("latest", F.coalesce("latest", "carried"))

    latest = F.col("latest")
    outcome = (
        F.when(F.col("status") == 200, "full")
        .when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
        .when(latest.isNull(), "unmatched")
        .when(_same_validator(latest.headers, F.col("headers")), "resolved")
        .otherwise("changed")
    )
    resolved = F.col("outcome") == "resolved"
    matched = found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "status",
        F.when(resolved, merged_headers(latest.headers, F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, latest.record_id).when(F.col("outcome") == "full", F.col("record_id")).alias("source_id"),
        "outcome",
    )
    # the second key spreads rows without a source over all tasks
    full = captures.where("status = 200 AND record_id IS NOT NULL").select(F.col("record_id").alias("source_id"), "html")
    pages = full.groupBy("source_id", F.xxhash64("source_id").alias("spread")).agg(F.max("html").alias("html"))
    spread = matched.withColumn("spread", F.xxhash64(F.coalesce("source_id", "record_id")))
    return spread.join(pages, ["source_id", "spread"], "left").select(
        "record_id", "url", "captured_at", "status", "headers", "html", "source_id", "outcome"
    )
