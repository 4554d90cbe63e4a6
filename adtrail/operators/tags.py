"""Tag generators: one log record to zero or more weighted tags.

A tag is a string such as ``LC09``, ``APP<name>``, ``K<word>`` or
``D00020001 `` (network codes end in one space). Each generator returns the
caller's key columns plus ``tag`` and ``weight`` (1 per occurrence).

Generators that need no side table are array expressions over one row, so all
of them together cost one ``explode``. The three that use a side table join it
once: the app dictionary (resolved name), the stop list (keywords) and the
area cache (business areas). Side tables are broadcast only after their size
is checked (:mod:`adtrail.operators.sizing`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import explode_kept, log_with_defaults, non_blank, utf16_length
from .app_dict import with_resolved_app_name
from ..functions.geohash import with_geohash8
from .geo import area_cache_refresh, areas_at_points, in_box, parsed_point, with_cells
from .sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Province or city placeholder ("unknown") that gets no location tag.
UNKNOWN_PLACE = "未知"

# Operating-system codes for client 1 (Android), 2 (iOS), 3 and anything else.
OS_CODES = ("D00010001", "D00010002", "D00010003", "D00010004")

# Network codes for Wifi, 4G, 3G, 2G and anything else; each ends in one space.
NETWORK_CODES = (("Wifi", "D00020001 "), ("4G", "D00020002 "), ("3G", "D00020003 "), ("2G", "D00020004 "))
NETWORK_OTHER = "D00020005 "

# Carrier codes for China Mobile, China Unicom, China Telecom and anything else.
CARRIER_CODES = (("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003"))
CARRIER_OTHER = "D00030004"

# Keywords of 3 to 8 UTF-16 code units become tags.
KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH = 3, 8

def _weight_one() -> Column:
    return F.lit(1).cast("bigint")


def _tag_array(*tags: Column) -> Column:
    """An array of the given tags with nulls (absent tags) removed."""
    return F.array_compact(F.array(*tags))


def ad_slot_tags() -> Column:
    """``LC`` + two-digit slot type for types >= 1, and ``LN`` + a non-blank slot name."""
    code = F.col("adspacetype")
    return _tag_array(
        F.when(code > F.lit(0), F.format_string("LC%02d", code)),
        F.when(non_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))),
    )


def app_tag(name_col: str = "resolved_name") -> Column:
    """``APP`` + the resolved app name; no tag when the name is unresolved (null)."""
    return _tag_array(F.concat(F.lit("APP"), F.col(name_col)))


def channel_tags() -> Column:
    """``CN`` + the channel id, untrimmed; an empty channel gives the bare ``CN``."""
    return F.array(F.concat(F.lit("CN"), F.coalesce(F.col("channelid"), F.lit(""))))


def os_tags() -> Column:
    """Operating-system code from ``client``."""
    c = F.col("client")
    code = (F.when(c == 1, OS_CODES[0]).when(c == 2, OS_CODES[1]).when(c == 3, OS_CODES[2])
            .otherwise(OS_CODES[3]))
    return F.array(code)


def network_tags() -> Column:
    """Network code from ``networkmannername`` (exact, case-sensitive), with its trailing space."""
    c = F.col("networkmannername")
    code = None
    for name, tag in NETWORK_CODES:
        code = F.when(c == name, tag) if code is None else code.when(c == name, tag)
    return F.array(code.otherwise(NETWORK_OTHER))


def carrier_tags() -> Column:
    """Carrier code from ``ispname`` (exact)."""
    c = F.col("ispname")
    code = None
    for name, tag in CARRIER_CODES:
        code = F.when(c == name, tag) if code is None else code.when(c == name, tag)
    return F.array(code.otherwise(CARRIER_OTHER))


def location_tags() -> Column:
    """``ZP`` + province and ``ZC`` + city, each unless it is exactly 未知."""
    p = F.coalesce(F.col("provincename"), F.lit(""))
    c = F.coalesce(F.col("cityname"), F.lit(""))
    return _tag_array(
        F.when(p != F.lit(UNKNOWN_PLACE), F.concat(F.lit("ZP"), p)),
        F.when(c != F.lit(UNKNOWN_PLACE), F.concat(F.lit("ZC"), c)),
    )


def keyword_candidates() -> Column:
    """Parts of ``keywords`` split at '|' whose UTF-16 length is 3 to 8 (stop words not yet removed)."""
    parts = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    return F.filter(parts, lambda w: utf16_length(w).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH))


def context_tags(name_col: str = "resolved_name") -> Column:
    """Every tag of a record that needs no side table beyond the resolved app name.

    Ad slot, app, location, operating system, network, carrier and channel.
    """
    return F.concat(ad_slot_tags(), app_tag(name_col), location_tags(), os_tags(), network_tags(),
                    carrier_tags(), channel_tags())


def explode_tags(df: DataFrame, keys: Sequence[str], tags: Column) -> DataFrame:
    """One ``keys..., tag, weight`` row per element of an array of tags."""
    return explode_kept(df, keys, tags, "tag").withColumn("weight", _weight_one())


def _single(log: DataFrame, tags: Column, keys: Sequence[str]) -> DataFrame:
    return explode_tags(log_with_defaults(log), keys, tags)


def tags_ad_slot(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, ad_slot_tags(), keys)


def tags_channel(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, channel_tags(), keys)


def tags_os(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, os_tags(), keys)


def tags_network(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, network_tags(), keys)


def tags_carrier(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, carrier_tags(), keys)


def tags_location(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return _single(log, location_tags(), keys)


def tags_app(log: DataFrame, app_dict: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``APP`` + the resolved name (dictionary only for the placeholder 其他)."""
    resolved = with_resolved_app_name(log_with_defaults(log), app_dict)
    return explode_tags(resolved, keys, app_tag())


def remove_stop_words(words_df: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop rows whose ``word_col`` equals a stop word exactly (anti join, stop list size-checked)."""
    stop = stop_words.select(F.col("word").alias("__stop")).distinct()
    stop, _ = broadcast_if_small(stop)
    return words_df.join(stop, F.col(word_col) == F.col("__stop"), "left_anti")


def tags_keywords(log: DataFrame, stop_words: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``K`` + each keyword of length 3 to 8 that is not a stop word; repeats count."""
    words = explode_kept(log_with_defaults(log), keys, keyword_candidates(), "word")
    kept = remove_stop_words(words, stop_words)
    return kept.select(*keys, F.concat(F.lit("K"), "word").alias("tag"), _weight_one().alias("weight"))


def cell_area_tags(cache: DataFrame) -> DataFrame:
    """``geohash, tag``: one row per comma part of each cached area name."""
    parts = cache.select("geohash", F.explode("areas").alias("area"))
    return parts.select("geohash", F.explode(F.filter(F.split("area", ",", -1), lambda p: p != F.lit("")))
                        .alias("tag"))


def business_area_tags(log: DataFrame, cache: DataFrame, keys: Sequence[str],
                       broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Area tags (no prefix) of in-box records from an already refreshed cache."""
    cells = with_cells(log).select(*keys, "geohash")
    side, _ = broadcast_if_small(cell_area_tags(cache), broadcast_rows)
    return cells.join(side, "geohash", "inner").select(*keys, "tag", _weight_one().alias("weight"))


def tags_business_area(log: DataFrame, cache: DataFrame, responses: DataFrame,
                       keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Business-area tags of in-box records, after filling missing cells from the responses."""
    log = log_with_defaults(log)
    refreshed = area_cache_refresh(log, cache, responses)
    return business_area_tags(log, refreshed, keys)


def tags_business_direct(log: DataFrame, responses: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``BN`` + each distinct area geocoded at the record's exact coordinate; no box, no cache.

    Blank or invalid coordinates read as 0.0.
    """
    points = parsed_point(log_with_defaults(log)).select(*keys, "long_d", "lat_d")
    names = areas_at_points(responses).select(
        F.col("long").alias("long_d"), F.col("lat").alias("lat_d"), F.explode("areas").alias("area"))
    side, _ = broadcast_if_small(names)
    joined = points.join(side, ["long_d", "lat_d"], "inner")
    return joined.select(*keys, F.concat(F.lit("BN"), "area").alias("tag"), _weight_one().alias("weight"))


def tagged_records(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame, keys: Sequence[str],
                   cache: DataFrame | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Bag union of all tags of each record: ``keys..., tag, weight``, before any aggregation.

    ``log`` must already hold ``keys``. Business-area tags are added when
    ``cache`` (an already refreshed area cache) is given. The plan depends on
    which side tables pass the broadcast size check (``broadcast_rows``):

    * stop list and cell-area table both small: the log is read once
      (:func:`tagged_records_one_scan`);
    * only the stop list small: context and keyword tags in one read, area
      tags from a second read joined to the cache by shuffle;
    * neither: separate branches per kind of tag (:func:`tagged_records_by_kind`).
    """
    stops = stop_words.select(F.col("word").alias("__stop")).distinct()
    stops, stops_small = broadcast_if_small(stops, broadcast_rows)
    cells, cells_small = None, True
    if cache is not None:
        cells, cells_small = broadcast_if_small(cell_area_tags(cache), broadcast_rows)
    if stops_small and cells_small:
        return tagged_records_one_scan(log, app_dict, stops, keys, cells)
    if stops_small:
        return (tagged_records_one_scan(log, app_dict, stops, keys)
                .unionByName(business_area_tags(log, cache, keys, broadcast_rows)))
    return tagged_records_by_kind(log, app_dict, stop_words, keys, cache)


def tagged_records_one_scan(log: DataFrame, app_dict: DataFrame, stops: DataFrame, keys: Sequence[str],
                            cells: DataFrame | None = None) -> DataFrame:
    """All tags of each record from a single read of the log.

    Each record yields typed items: its context tags (kind 0), its keyword
    candidates (kind 1) and, for in-box records when ``cells`` is given, its
    geohash cell (kind 2). One explode turns them into rows; keyword rows that
    equal a stop word (``stops.__stop``) are dropped and cell rows become the
    cell's area tags (``cells``: ``geohash, tag``). Both side tables are
    expected to be broadcast, so the item rows are never shuffled for them.
    """
    def item(kind: int):
        return lambda v: F.named_struct(F.lit("k"), F.lit(kind), F.lit("v"), v)

    records = with_resolved_app_name(log, app_dict)
    parts = [F.transform(context_tags(), item(0)), F.transform(keyword_candidates(), item(1))]
    if cells is not None:
        records = with_geohash8(parsed_point(records), "long_d", "lat_d", "__cell")
        parts.append(F.array(item(2)(F.when(in_box(), F.col("__cell")))))
    items = explode_kept(records, keys, F.concat(*parts), "__item")
    rows = items.select(*keys, F.col("__item.k").alias("__k"), F.col("__item.v").alias("__v")).where(
        F.col("__v").isNotNull())
    rows = rows.join(stops, (F.col("__k") == F.lit(1)) & (F.col("__v") == F.col("__stop")), "left_anti")
    tag = F.when(F.col("__k") == F.lit(0), F.col("__v")).when(
        F.col("__k") == F.lit(1), F.concat(F.lit("K"), F.col("__v")))
    if cells is not None:
        areas = cells.select(F.col("geohash").alias("__area_cell"), F.col("tag").alias("__area"))
        rows = rows.join(areas, (F.col("__k") == F.lit(2)) & (F.col("__v") == F.col("__area_cell")), "left")
        tag = tag.otherwise(F.col("__area"))
    return (rows.select(*keys, tag.alias("tag")).where(F.col("tag").isNotNull())
            .withColumn("weight", _weight_one()))


def tagged_records_by_kind(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame, keys: Sequence[str],
                           cache: DataFrame | None = None) -> DataFrame:
    """All tags of each record as a union of context, keyword and area tag branches.

    Each branch reads only the log columns it needs and joins only its own
    rows to its side table, so it also suits side tables too large to
    broadcast.
    """
    resolved = with_resolved_app_name(log, app_dict)
    context = explode_tags(resolved, keys, context_tags())
    words = explode_kept(log, keys, keyword_candidates(), "word")
    keywords = remove_stop_words(words, stop_words).select(
        *keys, F.concat(F.lit("K"), "word").alias("tag"), _weight_one().alias("weight"))
    out = context.unionByName(keywords)
    if cache is not None:
        out = out.unionByName(business_area_tags(log, cache, keys))
    return out


# A caller-supplied tag rule: a function of the records that returns either a
# Column (a tag string or an array of tags per record) or a DataFrame of
# ``key, tag`` rows with an optional ``weight``.
TagRule = Callable[[DataFrame], "Column | DataFrame"]


def custom_tags(records: DataFrame, rules: Sequence[TagRule], key: str = "sessionid") -> DataFrame:
    """Apply caller-supplied tag rules: ``key, tag, weight`` rows, bag union of all rules.

    A rule that returns a Column is evaluated on each record and exploded (a
    null tag or array gives nothing). A rule that returns a DataFrame (for
    rules that join a side table) is taken as it is, with weight 1 when it has
    no weight column.
    """
    out = None
    for rule in rules:
        result = rule(records)
        if isinstance(result, Column):
            element = F.when(result.isNotNull(), result)
            part = records.select(F.col(key).alias("key"), element.alias("__t"))
            kind = part.schema["__t"].dataType.simpleString()
            tags = F.col("__t") if kind.startswith("array") else F.array("__t")
            part = part.select("key", F.explode(F.array_compact(tags)).alias("tag"))
            part = part.withColumn("weight", _weight_one())
        else:
            part = result.withColumnRenamed(key, "key")
            if "weight" not in part.columns:
                part = part.withColumn("weight", _weight_one())
            part = part.select("key", F.col("tag").cast("string"), F.col("weight").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("custom_tags needs at least one rule")
    return out
