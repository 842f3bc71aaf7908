"""Mixing sources to target weights by pivotal rounding.

A source's target over its size is how often each of its documents should be
taken: a whole number of copies and a fraction. The fractions are rounded so
that each source's words stay where they are: two documents meet, and words
move from one to the other until one of them has a whole copy or none. Who
gives is drawn so that every document keeps its chance. The other document
goes on to meet the next. This runs in groups of bounded size; their last
documents meet in the next level of a tree, until each source has one left,
which is rounded to the nearer side. What that adds or drops is made good by
the one document of the source whose size comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.store import stored

GROUP = 64
"""Documents that meet in one group, about."""

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words each source should give: ``source``, ``n`` (documents),
    ``source_size`` and ``target``.

    Sources in order of code points, null last, take the ``weights`` in turn
    and share all words by them. None gives more than ``most`` times its size;
    what it cannot give is shared among the others. In order of size over
    weight, the sources that reach their limit come first, so one pass finds
    how many do.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = weighted.withColumn("place", F.row_number().over(order)).withColumn("level", (F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest))
    share = F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("place"))).over(everything)
    return level.withColumn("share", share).select("source", "n", "source_size", F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target"))


def _meet(done: Column, new: Column) -> Column:
    """One meeting: the document held so far and the next one; the settled
    document joins ``settled``, the other is held."""
    a, b = done["held"], new
    chance = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], F.lit("meet")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    a_has, b_has = a["size"] * a["part"], b["size"] * b["part"]
    a_room, b_room = a["size"] - a_has, b["size"] - b_has
    to_a, to_b = F.least(a_room, b_has), F.least(a_has, b_room)
    a_gains = chance * (to_a + to_b) < to_b
    a_settles = F.when(a_gains, a_room <= b_has).otherwise(a_has < b_room)
    whole = F.when(a_gains, a_room <= b_has).otherwise(b_room <= a_has)
    step = F.struct(a_settles.alias("a_settles"), whole.cast("int").alias("whole"), (a_has + b_has).alias("words"))

    def settle(s: Column) -> Column:
        settled, held = F.when(s["a_settles"], a).otherwise(b), F.when(s["a_settles"], b).otherwise(a)
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (s["words"] - s["whole"] * settled["size"]) / held["size"]))
        return F.struct(
            F.array_append(done["settled"], F.struct(settled["doc_id"].alias("doc_id"), settled["size"].alias("size"), s["whole"].cast("double").alias("part"))).alias("settled"),
            F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"), part.alias("part")).alias("held"),
        )

    return F.get(F.transform(F.array(step), settle), F.lit(0))


def _round(rows: DataFrame) -> DataFrame:
    """One level of the tree: ``rows`` with ``open`` false once settled."""
    item = F.struct("doc_id", "size", "part")
    met = rows.groupBy("source", "place").agg(F.sort_array(F.collect_list(item)).alias("items"))
    none = F.slice("items", 1, 0)
    folded = F.aggregate(F.slice("items", 2, F.size("items")), F.struct(none.alias("settled"), F.get("items", F.lit(0)).alias("held")), _meet)
    result = met.select("source", "place", folded.alias("r"))
    every = F.concat(F.transform("r.settled", lambda d: F.struct(d.alias("d"), F.lit(False).alias("open"))), F.array(F.struct(F.col("r.held").alias("d"), F.lit(True).alias("open"))))
    return result.select("source", "place", F.explode(every).alias("e")).select("source", "place", "e.d.*", "e.open")


def _evened(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """Take or drop one copy in each source if that brings it closer to its
    target."""
    wanted = F.col("target") - F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))) * F.col("source_size")
    taken = rounded.groupBy("source").agg(F.sum(F.col("size") * F.col("part")).alias("words"))
    missing = taken.join(targets, taken["source"].eqNullSafe(targets["source"])).select(taken["source"].alias("of"), (wanted - F.col("words")).alias("missing"))
    change = F.col("size") * (1 - 2 * F.col("part"))
    gap = F.abs(F.col("missing") - change)
    flipped = (
        rounded.where("size > 0")
        .join(missing, F.col("source").eqNullSafe(F.col("of")))
        .where(gap < F.abs("missing"))
        .groupBy("of")
        .agg(F.min_by("doc_id", F.struct(gap, "doc_id")).alias("flipped"))
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("doc_id") == F.col("flipped"))
    return rounded.join(flipped, same, "left").select("source", "doc_id", "size", F.when(F.col("flipped").isNotNull(), 1 - F.col("part")).otherwise(F.col("part")).alias("part"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How often to take each document so that sources have their weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``; see
    :func:`source_targets` for the targets. Returns a row per row of ``docs``:
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both its
    source's, in words), ``copies`` (0 to ``most``) and ``taken`` (words). A
    source's taken words differ from its target by less than half a document.
    Null, empty and blank texts have no words and no copies; null is a source
    like any other. Reruns agree: chance comes from hashes of the ids. Other
    columns are left out.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = stored(source_targets(sized, weights, most))
    goal = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sized["source"].eqNullSafe(targets["source"])
    rows = sized.join(targets, same).select(
        sized["source"],
        "doc_id",
        "size",
        (goal - F.floor(goal)).alias("part"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP)).alias("place"),
    )
    empty = rows.where("size = 0").select("source", "doc_id", "size", F.lit(0.0).alias("part"))
    waiting, settled = rows.where("size > 0"), [empty]
    widest = (targets.agg(F.max("n")).first()[0] or 0) / GROUP
    while True:
        level = stored(_round(waiting))
        settled.append(level.where("not open").select("source", "doc_id", "size", "part"))
        waiting = level.where("open").select("source", "doc_id", "size", "part", F.floor(F.col("place") / GROUP).alias("place"))
        if widest <= 1:
            break
        widest /= GROUP
    result = waiting.select("source", "doc_id", "size", F.round("part").alias("part"))
    for part in settled:
        result = result.union(part)
    result = _evened(result, targets)
    copies = F.when(F.col("size") > 0, F.floor(goal) + F.col("part")).otherwise(0).cast("int")
    return (
        result.join(targets, result["source"].eqNullSafe(targets["source"]))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
