"""Identity resolution: device ids seen together belong to one person.

Two graphs are built, both as edge DataFrames labelled by
:func:`adtrail.operators.components.connected_components`:

* From the ad log, the ids of one record are linked as a star from the
  record's first id to each of its ids (linear in ids per record, never all
  pairs). A person is a group of ids, labelled by its smallest id.
* From id records (``record_id, ids``), records sharing an id are linked. Each
  id links every record holding it to the smallest such record, again a star,
  so an id shared by a large share of all records costs one edge per record.

A person's profile sums the tags of all records of its ids; every member id
also appears as a tag of weight 0.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .components import connected_components
from .profiles import identified_records, sum_weights
from .tags import context_tags, keyword_candidates, remove_stop_words, tagged_records
from .app_dict import with_resolved_app_name
from ..functions.text import explode_kept

# Stop words that a query plan may hold.
STOP_LIST_IN_PLAN = 5000

_TAG_STRUCT = "array<struct<tag:string,weight:bigint>>"


def _tag_weight(tag: F.Column, weight: int) -> F.Column:
    """A ``tag, weight`` struct; named explicitly, as aliases inside lambdas are not kept."""
    return F.named_struct(F.lit("tag"), tag.cast("string"), F.lit("weight"), F.lit(weight).cast("bigint"))


def identity_edges(log: DataFrame) -> DataFrame:
    """``src, dst``: the first id of each identified record to each of its ids, self-loop included."""
    recs = identified_records(log)
    firsts = recs.select(F.col("user_ids")[0].alias("src"), "user_ids")
    return explode_kept(firsts, ["src"], F.col("user_ids"), "dst").distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """``id, component``: each id of an identified record with its group's smallest id."""
    return connected_components(identity_edges(log))


def with_record_key(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add key columns that name each record the same way on every evaluation.

    For a file scan the key is the file and the row's position in it (the
    scan's ``_metadata``), so recomputing a lost partition, or reading the log
    twice in one plan, gives every row the same key. Other inputs get a
    generated id and are stored to the checkpoint folder, which fixes the id
    for every later read.
    """
    try:
        keyed = (log.withColumn("__file", F.col("_metadata.file_path"))
                 .withColumn("__row", F.col("_metadata.row_index")))
        keyed.schema
        return keyed, ["__file", "__row"]
    except AnalysisException:
        return log.withColumn("__row", F.monotonically_increasing_id()).checkpoint(eager=True), ["__row"]


def identity_vertices(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``id, tags``: one vertex row per id per identified record.

    The first id carries the record's tags (without business areas), weight 1
    each with repeats kept, followed by every id of the record as a weight-0
    tag; the other ids carry ``[]``. A stop list of up to ``STOP_LIST_IN_PLAN`` words
    is part of the plan, so records are read once and never shuffled. With a longer one
    the keywords are joined to it and regrouped per record by a stable record key (see
    :func:`with_record_key`).
    """
    stops = [r.word for r in stop_words.select("word").where("word IS NOT NULL").distinct().limit(STOP_LIST_IN_PLAN + 1).collect()]
    if len(stops) <= STOP_LIST_IN_PLAN:
        words = F.filter(keyword_candidates(), lambda w: ~w.isin(stops)) if stops else keyword_candidates()
        joined = with_resolved_app_name(identified_records(log), app_dict).withColumn(
            "__kw", F.transform(words, lambda w: F.concat(F.lit("K"), w)))
    else:
        keyed, key = with_record_key(log)
        recs = with_resolved_app_name(identified_records(keyed), app_dict)
        words = explode_kept(recs, key, keyword_candidates(), "word")
        kept = (remove_stop_words(words, stop_words)
                .groupBy(*key).agg(F.collect_list(F.concat(F.lit("K"), "word")).alias("__kw")))
        joined = recs.join(kept, key, "left")
    all_tags = F.concat(context_tags(), F.coalesce("__kw", F.array().cast("array<string>")))
    weighted = F.concat(
        F.transform(all_tags, lambda t: _tag_weight(t, 1)),
        F.transform("user_ids", lambda t: _tag_weight(t, 0)),
    )
    # Identified records always hold an id, so the outer explode adds no row;
    # it spares the optimizer the filter a plain explode would infer.
    rows = joined.select(weighted.alias("__payload"), F.posexplode_outer("user_ids").alias("pos", "id"))
    return rows.select("id", F.when(F.col("pos") == 0, F.col("__payload"))
                       .otherwise(F.array().cast(_TAG_STRUCT)).alias("tags"))


def component_attach(components: DataFrame, vertices: DataFrame) -> DataFrame:
    """``component, id, tags``: each vertex row with the component of its id.

    ``components`` is ``id, component`` (one row per id) and ``vertices`` is
    ``id, tags`` (any number of rows per id). Vertices whose id has no
    component label themselves. The join is by id; a hot id's many vertex
    rows meet a single label row. Labels are stored first, as adaptive execution only
    splits joins of two plain tables.
    """
    joined = vertices.join(components.select("id", "component").checkpoint(), "id", "left")
    return joined.select(F.coalesce("component", "id").alias("component"), "id", "tags")


def profiles_from_vertices(attached: DataFrame) -> DataFrame:
    """``component, tag, weight``: the tags of attached vertices summed per component."""
    tags = explode_kept(attached, ["component"], F.col("tags"), "__t")
    return sum_weights(tags.select("component", F.col("__t.tag").alias("tag"), F.col("__t.weight").alias("weight")),
                       ("component", "tag"))


def unified_profiles(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame,
                     cache: DataFrame | None = None) -> DataFrame:
    """``component, tag, weight``: every record's tags summed per person.

    Tags are first summed per first id (a partial aggregate over the log),
    then the much smaller per-id profiles are joined to the components once
    and summed again. Member ids are added as weight-0 tags. ``cache`` is an
    already refreshed area cache that adds business-area tags.
    """
    recs = identified_records(log)
    edges = identity_edges(log)
    comps = connected_components(edges)
    per_id = sum_weights(tagged_records(recs, app_dict, stop_words, ["user_id"], cache))
    keyed = per_id.join(comps.select(F.col("id").alias("user_id"), "component"), "user_id", "inner")
    members = comps.select("component", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return sum_weights(keyed.select("component", "tag", "weight").unionByName(members), ("component", "tag"))


def record_id_pairs(id_records: DataFrame) -> DataFrame:
    """``record_id, id``: distinct usable ids of each record (null and '' skipped)."""
    pairs = id_records.select("record_id", F.explode("ids").alias("id"))
    return pairs.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).distinct()


def record_linkage(id_records: DataFrame) -> DataFrame:
    """``record_id, component``: records sharing ids, directly or not, labelled by the smallest record."""
    ensure_checkpoint_dir(id_records.sparkSession)
    pairs = record_id_pairs(id_records)
    # Stored, so that the join can split the records of an id that very many share.
    firsts = pairs.groupBy("id").agg(F.min("record_id").alias("first")).checkpoint()
    edges = pairs.join(firsts, "id").select(F.col("record_id").alias("src"), F.col("first").alias("dst"))
    comps = connected_components(edges, id_records.select(F.col("record_id").alias("id")))
    return comps.select(F.col("id").alias("record_id"), "component")


def identity_map(id_records: DataFrame, linkage: DataFrame | None = None) -> DataFrame:
    """``id, component``: each usable id with the person of the records holding it."""
    linkage = linkage if linkage is not None else record_linkage(id_records)
    joined = record_id_pairs(id_records).join(linkage, "record_id")
    return joined.groupBy("id").agg(F.min("component").alias("component"))


def component_members(id_records: DataFrame, linkage: DataFrame | None = None) -> DataFrame:
    """``component, ids``: the sorted distinct ids of each person; ``[]`` when it has none.

    Ids are made distinct per person before they are gathered, so the one
    unavoidable per-person step only sees each id once.
    """
    linkage = linkage if linkage is not None else record_linkage(id_records)
    members = record_id_pairs(id_records).join(linkage, "record_id").select("component", "id").distinct()
    gathered = members.groupBy("component").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    people = linkage.select("component").distinct()
    return (people.join(gathered, "component", "left")
            .select("component", F.coalesce("ids", F.array().cast("array<string>")).alias("ids")))


def shared_ids(log: DataFrame) -> DataFrame:
    """``id, records, partners``: how often each device id occurs, and with how many other ids.

    An id with very many partners is a placeholder that would merge strangers. Each
    record gives the pairs of its at most 15 ids, an id with itself included. Pairs are counted by both ids, so
    the partners of such an id are spread over all tasks, and only their number is gathered.
    """
    ids = explode_kept(identified_records(log), ["user_ids"], F.col("user_ids"), "id")
    pairs = explode_kept(ids, ["id"], F.col("user_ids"), "other").groupBy("id", "other").agg(F.count(F.lit(1)).alias("n"))
    alone = F.col("id") == F.col("other")
    return pairs.groupBy("id").agg(F.sum(F.when(alone, F.col("n"))).alias("records"), F.count_if(~alone).alias("partners"))


def update_labels(labels: DataFrame, new_log: DataFrame) -> DataFrame:
    """Add new records to stored person labels: ``id, old_component, component`` for every id.

    ``labels`` is ``id, component``. Persons stored before count as one vertex each, named by
    their label, so only the new records' links are solved, however many records the labels came from. As a label is
    its group's smallest id, the smallest label of merged persons is the smallest id of all.
    ``old_component`` is null for ids not stored before.
    """
    ensure_checkpoint_dir(new_log.sparkSession)
    edges = identity_edges(new_log).checkpoint()
    nodes = edges.select(F.col("dst").alias("id")).distinct().join(labels, "id", "left").select(
        "id", F.col("component").alias("old_component"), F.coalesce("component", "id").alias("node")).checkpoint()
    ends = {side: nodes.select(F.col("id").alias(side), F.col("node").alias(f"{side}_node")) for side in ("src", "dst")}
    joined = edges.join(ends["src"], "src").join(ends["dst"], "dst").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
    merged = connected_components(joined).select(F.col("id").alias("node"), F.col("component").alias("merged")).checkpoint()
    # Only labels that a smaller one replaces matter to the ids stored before.
    moved = merged.where("node != merged")
    stored = labels.join(moved, labels["component"] == moved["node"], "left").select(
        "id", F.col("component").alias("old_component"), F.coalesce("merged", "component").alias("component"))
    added = nodes.where("old_component IS NULL").join(merged, "node").select("id", "old_component", F.col("merged").alias("component"))
    return stored.unionByName(added)
