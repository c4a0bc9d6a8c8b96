"""Mix sources to target shares of all words by entropy balancing.

Of all ways to weigh documents so that every source gives its target of words, this one
changes the documents least (in relative entropy).  Its rates are exponential in a document's
length, with one factor per source that Newton steps on the convex dual find.  The steps run on
counts of documents by source and length, which hold all that the rates depend on.

Rates then become whole copies.  Documents are rounded in order of length, so that errors of
neighbours cancel, and the last copy of a few documents is cut to meet the target exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.session import land

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which documents of one source and length are split for numbering.
PARTS = 1024
#: Relative distance from a target at which its factor counts as found.
CLOSE = 1e-7


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, origin, size): words per document; ``origin`` stands for its source, NULL included, last in order."""
    origin = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", origin.alias("origin"), size.alias("size"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given ones in turn over the sources in code point order, NULL last.

    All rows of ``sources``, one per source, are numbered in one task.
    """
    nth = F.row_number().over(Window.orderBy("origin")) - 1
    return sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[nth % len(weights)])


def with_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target``: all words shared by weight, none above ``most`` times its source's own.

    What a full source leaves is shared among the others.  Sources fill up in order of words per
    weight, so the common level is the first one that its own source can bear.
    """
    by_room = Window.orderBy("room", "origin")
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    s = sources.withColumn("room", most * F.col("source_size") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    s = s.withColumn("level", left / F.sum("weight").over(after))
    level = F.coalesce(F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "origin", "level"))).over(everything)["level"], F.max("room").over(everything))
    return s.withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("weight") * level)).drop("room", "level")


def rate(most: int) -> Column:
    return F.when(F.col("target") > 0, F.least(F.lit(float(most)), F.exp(F.col("factor") * F.col("size") / F.col("longest")))).otherwise(0.0)


def balance(counts: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``factor`` to every source: with it, the expected words of the source meet its target.

    Each pass sums words and slope per source over ``counts`` and takes a Newton step on the
    logarithm of the words.  Below the natural size that is convex and never steps too far;
    above it, where rates reach ``most``, a step out of the known bounds is halved back into them.
    """
    full = F.log(F.lit(float(most))) * F.col("longest") / F.col("shortest") * (1 + 1e-9)
    state = sources.select(
        "origin", "target", "longest",
        F.when(F.col("target") >= most * F.col("source_size"), full).otherwise(0.0).alias("factor"),
        F.when(F.col("target") >= F.col("source_size"), 0.0).alias("low"),
        F.when(F.col("target") < F.col("source_size"), 0.0).otherwise(full).alias("high"),
    )
    r, share = rate(most), F.col("size") / F.col("longest")
    while True:
        sums = counts.join(state, "origin").groupBy(*state.columns).agg(
            F.sum(F.col("n") * F.col("size") * r).alias("words"),
            F.sum(F.when(r < most, F.col("n") * F.col("size") * share * r)).alias("slope"),
        )
        gap = F.log(F.try_divide("words", "target"))
        met = (F.col("target") == 0) | (F.abs(gap) < CLOSE)
        sums = sums.withColumns({
            "low": F.when(gap < 0, F.col("factor")).otherwise(F.col("low")),
            "high": F.when(gap >= 0, F.col("factor")).otherwise(F.col("high")),
            "next": F.col("factor") - gap * F.try_divide("words", "slope"),
        })
        inside = F.col("next").isNotNull() & (F.col("low").isNull() | (F.col("next") > F.col("low"))) & (F.col("next") < F.col("high"))
        step = F.when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        moved = land(sums.select(
            "origin", "target", "longest", F.when(met, F.col("factor")).otherwise(step).alias("factor"), "low", "high",
            (~met & (step != F.col("factor"))).alias("moved"),
        ), "factors")
        state = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return sources.join(state.select("origin", "factor"), "origin", "left")


def copies_by_length(counts: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """How the documents of each source and length are taken, by their number ``first`` to ``last`` among them.

    Each has ``copies`` whole copies.  Going through the rows of a source, the k-th document then
    gains or loses what ``fix`` still asks for after ``before`` and the ``room`` of those ahead of it.
    """
    by_size = Window.partitionBy("origin").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    rated = counts.join(sources, "origin").withColumn("rate", rate(most))
    rated = rated.withColumn("upto", F.sum(F.col("n") * F.col("rate")).over(by_size))
    whole = F.floor(F.col("upto") + 0.5) - F.floor(F.col("upto") - F.col("n") * F.col("rate") + 0.5)
    rated = rated.withColumn("all", F.least(F.greatest(whole, F.lit(0)), most * F.col("n")))
    each, more = F.floor(F.col("all") / F.col("n")), F.col("all") % F.col("n")
    source = Window.partitionBy("origin")
    rated = rated.withColumn("fix", F.round("target").cast("long") - F.sum(F.col("all") * F.col("size")).over(source))
    kinds = F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("first"), more.alias("last"), (each + 1).alias("copies")),
        F.struct((more + 1).alias("first"), F.col("n").alias("last"), each.alias("copies")),
    ))
    kinds = rated.select("origin", "size", "source_size", "target", "rate", "fix", kinds.alias("kind")).select("*", "kind.*").drop("kind")
    kinds = kinds.where("first <= last").withColumn("room", F.when(F.col("fix") > 0, most - F.col("copies")).otherwise(F.col("copies")) * F.col("size"))
    by_room = source.orderBy(F.desc("room"), "size", "first").rowsBetween(Window.unboundedPreceding, -1)
    return kinds.withColumn("before", F.coalesce(F.sum((F.col("last") - F.col("first") + 1) * F.col("room")).over(by_room), F.lit(0)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words to take from every document so that sources share the mix by weight.

    Weights repeat over the sources in code point order, NULL last.  The mix has as many words
    as all documents; no document is taken more than ``most`` times.  Returns doc_id, size (words),
    source_size, target (words of its source in the mix), taken (words, repeats counted; what
    exceeds whole copies is the start of one more) and rate.  A source's taken words add up to
    its target, rounded.

    A NULL or empty text has no words and gives none.  Of documents equal in source and length,
    those with smaller ids may be taken more often.  Repeated rows count one by one.  An empty table gives
    no rows.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    sized = land(measured(docs), "document-sizes").withColumn("part", part)
    cells = land(sized.groupBy("origin", "size", "part").agg(F.count(F.lit(1)).alias("n")), "size-parts")
    counts = land(cells.groupBy("origin", "size").agg(F.sum("n").alias("n")), "size-counts")
    sources = counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.greatest(F.max("size"), F.lit(1)).alias("longest"),
        F.coalesce(F.min(F.when(F.col("size") > 0, F.col("size"))), F.lit(1)).alias("shortest"),
    )
    sources = land(with_targets(repeating_weights(sources, weights), most), "targets")
    kinds = land(copies_by_length(counts, balance(counts, sources, most), most), "copies")

    ahead = Window.partitionBy("origin", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n").join(kinds, ["origin", "size"])
    inside = Window.partitionBy("origin", "size", "part").orderBy("doc_id")
    placed = sized.withColumn("nth", F.row_number().over(inside)).join(cells, ["origin", "size", "part"])
    nth = F.col("nth") + F.col("ahead")
    due = F.abs("fix") - F.col("before") - (nth - F.col("first")) * F.col("room")
    change = F.signum("fix").cast("long") * F.greatest(F.lit(0), F.least("room", due))
    return placed.where((nth >= F.col("first")) & (nth <= F.col("last"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + change).alias("taken"), "rate"
    )
