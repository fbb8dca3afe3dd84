"""Mix sources to target weights by pivotal dependent rounding.

A source's target asks for a fractional number of copies of each of its documents.
Rounding each document alone would miss the target by chance.  Instead, documents
meet in pairs and pass words between them: one document's chance of another copy rises and
the other's falls, so that their expected words stay the same, until one chance is 0 or 1.
What is left of a group of documents is one undecided document; those meet again in
groups, up a tree, until each source has one, which goes to its nearer side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .common import uniform

_NEAR = 1e-9  # a chance this close to 0 or 1 is decided


def source_targets(sized: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Words asked of each source: (source, source_size, target).

    Sources in code-point order, null last, take the ``weights`` in turn and share all
    words in that proportion.  No source gives more than ``most`` times its own words;
    the excess goes to the others by weight.  There is one row per source, so the
    ordered sums here run over the list of sources, not over documents.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    # The source with the least room per weight fills up first: by then those before it are full.
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
              .withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    # The first source that isn't filled sets the share per weight of all that follow.
    share = F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(share * F.col("weight"), F.col("cap")))
    return shared.select("source", "source_size", target.alias("target"))


def _pair(state: Column, doc: Column, seed: int) -> Column:
    """Let the undecided document of ``state`` meet ``doc``; the decided one joins ``done``."""
    held = state["held"]
    rise = F.least((1 - held["chance"]) * held["words"], doc["chance"] * doc["words"])
    fall = F.least(held["chance"] * held["words"], (1 - doc["chance"]) * doc["words"])
    moved = F.when(uniform(held["id"], doc["id"], F.lit(seed)) * (rise + fall) < fall, rise).otherwise(-fall)

    def changed(one: Column, words: Column) -> Column:
        chance = one["chance"] + words / one["words"]
        chance = F.when(chance < _NEAR, 0.0).when(chance > 1 - _NEAR, 1.0).otherwise(chance)
        return F.struct(one["id"].alias("id"), chance.alias("chance"), one["words"].alias("words"))

    def settle(pair: Column) -> Column:
        open_ones = F.filter(pair, lambda one: (one["chance"] > 0) & (one["chance"] < 1))
        decided = F.filter(pair, lambda one: (one["chance"] == 0) | (one["chance"] == 1))
        return F.struct(F.get(open_ones, F.lit(0)).alias("held"), F.concat(state["done"], decided).alias("done"))

    # An array of one binds the pair to a name, so that it is worked out once.
    met = F.array(F.array(changed(held, moved), changed(doc, -moved)))
    return F.when(held.isNull(), F.struct(doc.alias("held"), state["done"].alias("done"))).otherwise(
        F.get(F.transform(met, settle), F.lit(0)))


def round_copies(docs: DataFrame, group_size: int = 64, seed: int = 1) -> DataFrame:
    """Decide which documents get one more copy: (id, extra) with extra 0 or 1.

    ``docs`` has id, source, chance (between 0 and 1, exclusive) and words (above 0).
    For each source, the words of the chosen documents add up to the sum of
    chance * words, but for half of one document at most.
    """
    kind = docs.select(F.struct("id", "chance", "words").alias("d")).schema["d"].dataType
    counts = docs.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count(F.lit(1)) / group_size).alias("groups"))
    most = counts.agg(F.max("groups")).first()[0] or 0
    level = (docs.join(counts, F.col("source").eqNullSafe(F.col("s")))
             .select("source", F.pmod(F.xxhash64("id", F.lit(seed)), "groups").alias("group"), "id", "chance", "words"))
    decided = []
    while most:
        start = F.struct(F.lit(None).cast(kind).alias("held"), F.array().cast(f"array<{kind.simpleString()}>").alias("done"))
        order = F.struct(F.xxhash64("id", F.lit(seed + 1)).alias("order"), "id", "chance", "words")
        met = F.aggregate(F.sort_array(F.collect_list(order)), start,
                          lambda state, d: _pair(state, F.struct(d["id"].alias("id"), d["chance"].alias("chance"),
                                                                 d["words"].alias("words")), seed))
        folded = checkpoint(level.groupBy("source", "group").agg(met.alias("met")).select("source", "group", "met.*"))
        decided.append(folded.select(F.explode("done").alias("d")).select("d.id", F.col("d.chance").cast("int").alias("extra")))
        left = folded.where("held is not null").select("source", F.floor(F.col("group") / group_size).alias("group"), "held.*")
        if most == 1:
            decided.append(left.select("id", F.round("chance").cast("int").alias("extra")))
            break
        level, most = left, -(-most // group_size)
    return reduce(DataFrame.unionByName, decided) if decided else docs.select("id", F.lit(0).alias("extra"))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0,
                id_col: str = "doc_id", source_col: str = "source", seed: int = 1) -> DataFrame:
    """How often the mix takes each document: (id, source_size, target, copies), one row per id.

    ``sized`` has the id, source and size (words) of every document.  A source's copies
    add up to its target but for half a document at most; none is taken more than ``most``
    times, rounded up.  The same rows give the same mix in any order and partitioning.

    Null sources are one source, null sizes count as 0.  Rows that share an id are taken
    together, as a unit in their least source.  Documents without words carry nothing
    to pass on: each is drawn by itself.  An empty table gives an empty result.
    """
    units = checkpoint(sized.groupBy(F.col(id_col).alias("id"))
                       .agg(F.min(source_col).alias("source"), F.sum(F.coalesce("size", F.lit(0))).alias("size")))
    targets = checkpoint(source_targets(units, weights, most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    asked = (units.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("whole", F.floor(ratio + _NEAR)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0))))
    open_ones = asked.where((F.col("chance") > _NEAR) & (F.col("size") > 0))
    extra = round_copies(open_ones.select("id", "source", "chance", F.col("size").cast("double").alias("words")), seed=seed)
    alone = (F.col("size") == 0) & (uniform("id", F.lit(seed + 3)) < F.col("chance"))
    return (asked.join(extra.withColumnRenamed("id", "i"), F.col("id").eqNullSafe(F.col("i")), "left")
            .select(F.col("id").alias(id_col), "source_size", "target",
                    (F.col("whole") + F.coalesce("extra", alone.cast("int"))).cast("int").alias("copies")))
