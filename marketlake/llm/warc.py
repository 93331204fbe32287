"""Resolution of not-modified captures in web archives.

A crawler that finds a page unchanged stores a revisit record without a body. Its content is that
of the latest earlier full response for the same page, with the headers that a not-modified
answer may update taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import land

# Headers that a not-modified answer carries for the stored response to take over.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a final slash go; the host is
    lower-cased.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/]+$", ""))


def _header(headers: Column, name: str) -> Column:
    """A header's value, whatever the case of its name; null if absent."""
    found = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.try_element_at(found, F.lit(1))["value"]


def _merged(stored: Column, fresh: Column) -> Column:
    """``stored`` headers with those of ``UPDATED_HEADERS`` replaced that ``fresh`` has."""
    none = F.from_json(F.lit("{}"), "map<string,string>")
    permitted = F.map_filter(F.coalesce(fresh, none), lambda k, _: F.lower(k).isin(*UPDATED_HEADERS))
    names = F.transform(F.map_keys(permitted), F.lower)
    kept = F.map_filter(F.coalesce(stored, none), lambda k, _: ~F.array_contains(names, F.lower(k)))
    return F.map_concat(kept, permitted)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give each revisit the content of the latest earlier full response for its page.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
    ``status``, ``headers``, ``digest`` of the content, and ``payload``. Returns each revisit's
    ``record_id``, ``page`` (the canonical address), ``captured_at``, ``outcome``, ``response_id``,
    merged ``headers`` and ``payload``.

    The outcome is ``resolved`` if the strongest validator that both records have agrees: entity
    tag (weak comparison), else modification date, else digest. It is ``unverified`` if they share
    none, and ``changed`` if it differs; a changed page keeps the revisit's own headers and has no
    payload. Without an earlier response, or with a null address or time, it is ``missing``. Of
    responses of the same moment the one with the largest id counts. Repeated revisits stay repeated; of
    repeated responses one counts.

    The search for the response works by page and hour, with each hour's last response carried
    on, so that a page captured very often is spread over many tasks.
    """
    headers = F.col("headers")
    tag = F.regexp_replace(_header(headers, "etag"), r"^W/", "")
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind", "status", "headers", "digest",
        F.struct(tag.alias("tag"), _header(headers, "last-modified").alias("modified"), F.col("digest").alias("digest")).alias("checks"),
    )
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull()
    rows = rows.withColumn("moment", F.unix_micros("captured_at")).withColumn("hour", F.floor(F.col("moment") / 3_600_000_000))
    rows = rows.withColumn("response", F.when(full, F.struct("moment", "record_id", "checks")))
    rows = rows.where(full | (F.col("kind") == "revisit"))

    earlier = Window.partitionBy("page", "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    revisits = rows.withColumn("found", F.max("response").over(earlier)).where("kind = 'revisit'")
    hours = rows.groupBy("page", "hour").agg(F.max("response").alias("response"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.max("response").over(before).alias("carried"))
    revisits = revisits.join(carried, ["page", "hour"], "left").withColumn("found", F.coalesce("found", "carried"))

    agrees = F.coalesce(*[F.col("checks")[c] == F.col("found.checks")[c] for c in ("tag", "modified", "digest")])
    outcome = (
        F.when(F.col("found").isNull() | F.col("page").isNull() | F.col("moment").isNull(), "missing")
        .when(agrees.isNull(), "unverified").when(agrees, "resolved").otherwise("changed")
    )
    revisits = revisits.withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "outcome", F.when(F.col("outcome") != "missing", F.col("found.record_id")).alias("response_id"), "headers"
    )
    revisits = land(revisits, "revisits")
    content = captures.where(full).select(F.col("record_id").alias("stored_id"), F.col("headers").alias("stored"), "payload")
    content = content.dropDuplicates(["stored_id"])
    usable = F.col("outcome").isin("resolved", "unverified")
    joined = revisits.join(content, (F.col("response_id") == F.col("stored_id")) & usable, "left")
    merged = F.when(usable, _merged(F.col("stored"), F.col("headers"))).otherwise(F.col("headers"))
    return joined.select("record_id", "page", "captured_at", "outcome", "response_id", merged.alias("headers"), "payload")
