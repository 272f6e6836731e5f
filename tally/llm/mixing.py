"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.columns import number_rows, word_count
from tally.session import cut_lineage

# Documents of a source are spread over so many cells per size class.
CELLS = 16
# Size classes per e-fold of the size; documents of a class differ by under 2%.
SIZE_CLASSES = 64


def water_level(sources: DataFrame, budget: float) -> float:
    """The level L at which the targets min(cap, L * weight) add up to `budget`.

    Clamps every source whose share reaches its cap, shares the rest of the
    budget among the others by weight, and repeats until no source is above
    its cap. Each step brings two sums to the driver, never the sources. A
    budget above all caps clamps every source (the level is infinite).
    """
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        clamped, free = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)).cast("double"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).cast("double")).first()
        if not free:
            return float("inf")
        raised = (budget - clamped) / free
        if raised <= level * (1 + 1e-12):
            return max(level, 0.0)
        level = raised


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add `weight`: the given weights in turn, over sources in code-point
    order with null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(choices, (place % len(weights)).cast("int")))


def source_targets(sizes: DataFrame, weigh, share: float, max_epochs: float) -> DataFrame:
    """One row per source: source_size, weight, target (in size units).

    `weigh` adds a `weight` column to the table of sources; the targets add up
    to `share` times the total size unless every source reaches its cap of
    `max_epochs` times its size."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = cut_lineage(weigh(totals).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    total = totals.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = water_level(totals, share * total)
    target = F.col("cap") if level == float("inf") else F.least("cap", F.col("weight") * F.lit(level))
    return totals.select("source", "source_size", "weight", target.alias("target"))


def _extra_copies(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How many documents of each (source, size class) are taken once more than
    the source's whole repetitions, and those repetitions.

    Goes through a source's size classes from large to small. Each takes its
    own share, rounded up or down by a seeded draw, plus what the larger ones
    left over or took too much, so only the smallest documents' rounding
    remains. A source has a few hundred classes however many documents it has.
    """
    classes = (sizes.groupBy("__source", "__class").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
               .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), "__source", "__class"), F.lit(10007)) / 10007)
               .groupBy("__source").agg(F.sort_array(F.collect_list(
                   F.struct("__class", "n", "words", "draw")), asc=False).alias("classes")))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def take(state: Column, c: Column) -> Column:
        wanted = F.col("__part") * c["words"] + state["left"]
        mean = c["words"] / c["n"]
        n = F.when(mean > 0, F.greatest(F.lit(0.0), F.least(
            c["n"].cast("double"), F.floor(wanted / mean + c["draw"])))).otherwise(0.0)
        return F.struct((wanted - n * mean).alias("left"),
                        F.concat(state["taken"], F.array(n.cast("long"))).alias("taken"))

    begin = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<bigint>").alias("taken"))
    return (classes.join(targets, "__source")
            .withColumn("__whole", F.floor(epochs))
            .withColumn("__part", epochs - F.col("__whole"))
            .withColumn("taken", F.aggregate("classes", begin, take, lambda s: s["taken"]))
            .select("__source", "source_size", "target", "__whole",
                    F.explode(F.arrays_zip(F.col("classes.__class").alias("class"), F.col("taken").alias("extra")))
                    .alias("c"))
            .select("__source", "source_size", "target", "__whole", F.col("c.class").alias("__class"),
                    F.col("c.extra").alias("__extra")))


def mix_sources(docs: DataFrame, weigh, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                text: str = "text", size: Column | None = None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often every document enters a mix of its sources.

    Returns `carry`, source, size (words unless `size` says otherwise),
    source_size, target, `copies` and `taken` (copies times size). Each
    document of a source is taken floor(epochs) times, epochs being target over
    source size, and a seeded sample of them once more. The sample is drawn
    size class by size class, so the words taken meet the target to within
    about one small document, and a rerun draws the same rows.

    A null source is a source of its own. Null, empty and all-blank texts have
    size 0. Repeated rows are separate documents. An empty table gives no rows.
    """
    counted = word_count(F.col(text)) if size is None else size
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    drawn = F.xxhash64(F.lit(seed), *[F.col(c) for c in carry])
    sizes = cut_lineage(docs.select(*carry, "source", counted.alias("size")))
    targets = source_targets(sizes, weigh, share, max_epochs).select(named.alias("__source"), "source_size", "target")
    sizes = sizes.select("*", named.alias("__source"), drawn.alias("__drawn"),
                         F.floor(F.log1p("size") * SIZE_CLASSES).alias("__class"),
                         F.pmod(drawn, F.lit(CELLS)).alias("__cell"))
    ranked = number_rows(sizes, ["__source", "__class"], "__cell", ["__drawn", *carry], "__rank")
    copies = F.col("__whole") + (F.col("__rank") < F.col("__extra")).cast("long")
    return (ranked.join(_extra_copies(sizes, targets, seed), ["__source", "__class"])
            .withColumn("copies", copies)
            .select(*carry, "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weigh, share: float = 1.5, max_epochs: float = 2.0,
                    seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as `mix_sources` takes it, with
    the columns of `docs`. Documents taken no times are left out."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.withColumn("__key", key)
    copies = (mix_sources(keyed, weigh, share, max_epochs, seed, carry=("doc_id", "__key"))
              .filter("copies > 0").groupBy("doc_id", "__key", "source").agg(F.max("copies").alias("__copies")))
    same = [keyed[c].eqNullSafe(copies[c]) for c in ("doc_id", "__key", "source")]
    return (keyed.join(copies, same).select(keyed["*"], "__copies")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .drop("__key", "__copies", "__copy"))
