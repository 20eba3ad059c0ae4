"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents lie on a line in seeded order, cut into blocks of
equal length. Seats in every output shard go to the sources with the
highest quotients, target / (2 * seats + 1), which gives whole numbers of
blocks per shard and source; the source then hands out its next blocks,
from the start again once it has given all. Documents stay whole but for
the last one of a source.

Sources may be as many as web hosts: their sizes, targets, quotients and
blocks are tables, and only totals over all of them reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.tables import write_parquet

BLOCK_WORDS = 64
SHARDS = 16
MAX_REPEATS = 3
# Slots of a source's line; one slot's documents are ordered in one task.
SLOTS = 4096
# Sources whose shares are broadcast, under 50 MB; more of them are shuffled.
BROADCAST_SOURCES = 50_000

WORD = r"[^\x20\x09-\x0D]+"
# Places are ordered as unsigned numbers; with the top bit turned they sort so as signed ones.
TOP_BIT = -(1 << 63)


def cyclic_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in order."""
    return position % 3 + 1


def numbered(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with their ``position`` in ``order``, from 0; each task sorts one range of them."""
    ranges = write_parquet(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), path)
    # One row per task.
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).select(
        "range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"))
    own = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranges.withColumn("own", own).join(F.broadcast(starts), "range").select(
        *rows.columns, (F.col("before") + F.col("own")).alias("position"))


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Shares of all ``words`` by ``weight`` (whole numbers), none above ``max_repeats`` times its source.

    What a full source can't take is shared again by weight among the others,
    until no further one is full. Each round is one aggregate. Adds ``target``.
    """
    limit = F.when(F.col("weight") > 0, F.col("words") * max_repeats).otherwise(0)
    total = sources.agg(F.sum("words")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(unit) >= limit
        n, taken, weight = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, limit)),
                                       F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not weight:
            break
        full, unit = n, (total - (taken or 0)) / weight
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(unit)))


def seats(parties: DataFrame, numbers: list[int], folder: str) -> DataFrame:
    """Sainte-Laguë seats of each party (``position``, ``votes``) for several house sizes.

    A party's next seat has the quotient votes / (2 * seats + 1), and the
    highest quotients win; ties go to the earlier party. A party's rounded
    share is off by half a seat at most, so all but about two seats per party
    are certain from the totals, and only those are ranked. Returns position,
    house (index into ``numbers``) and seats.
    """
    votes, n = parties.filter("votes > 0").agg(F.sum("votes"), F.count(F.lit(1))).first()
    bounds = []
    for house, size in enumerate(numbers):
        least, most = size - n / 2 - 1, size + n / 2 + 1
        bounds.append(F.struct(F.lit(house).alias("house"), F.lit((votes or 0.0) / (2 * most)).alias("low"),
                               F.lit(votes / (2 * least) if n and least > 0 else float("inf")).alias("high")))
    above = lambda quotient: F.floor((F.col("votes") / F.col(quotient) + 1) / 2)
    shares = write_parquet(
        parties.filter("votes > 0").select("position", "votes", F.explode(F.array(*bounds)).alias("b"))
        .select("position", "votes", "b.*")
        .select("position", "votes", "house", above("high").alias("sure"), above("low").alias("possible")),
        f"{folder}/shares")
    totals = {r["house"]: r for r in shares.groupBy("house").agg(
        F.sum("sure").alias("sure"), F.sum(F.col("possible") - F.col("sure")).alias("open")).collect()}
    open_ = (shares.filter("possible > sure")
             .select("position", "votes", "house", F.explode(F.sequence("sure", F.col("possible") - 1)).alias("seat"))
             .select(F.col("position").alias("party"), "house", (F.col("votes") / (2 * F.col("seat") + 1)).alias("quotient")))
    ranked = numbered(open_, [F.col("house"), F.col("quotient").desc(), F.col("party")], f"{folder}/quotients")
    wins, before = F.lit(False), 0
    for house, size in enumerate(numbers if totals else []):
        wins |= (F.col("house") == house) & (F.col("position") < before + size - totals[house]["sure"])
        before += totals[house]["open"]
    won = ranked.filter(wins).groupBy(F.col("party").alias("position"), "house").agg(F.count(F.lit(1)).alias("won"))
    return shares.join(won, ["position", "house"], "left").select(
        "position", "house", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats"))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: Callable[[Column], Column] = cyclic_weights, seed: int = 17,
        block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """How often the mixture takes each document (``doc_id``, ``text``, ``source``).

    The mixture is as large as the input. ``weights`` gives a whole number
    per source by its position, in code-point order with NULL last. Returns
    doc_id, size (words), source_size, target (words wanted from the source),
    taken (words the mix takes, repeats counted), shards (the output shard of
    each copy, the last one possibly cut) and source. One row per input row;
    documents without words are never taken. Rows that repeat an id share a
    place on the line of their source.
    """
    folder = fresh_dir(docs.sparkSession, "mixture")
    sized = write_parquet(
        docs.select("doc_id", "source", _size("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place"))
        .withColumn("slot", F.shiftrightunsigned("place", 52).cast("int")), f"{folder}/sizes")
    slots = write_parquet(sized.groupBy("source", "slot").agg(F.sum("size").alias("in_slot")), f"{folder}/slots")

    # Strings sort by code point.
    sources = numbered(slots.groupBy("source").agg(F.sum("in_slot").alias("words")),
                       [F.col("source").isNull(), F.col("source")], f"{folder}/sources")
    sources = write_parquet(with_targets(write_parquet(
        sources.withColumn("weight", weights(F.col("position")).cast("long")), f"{folder}/weights")), f"{folder}/targets")
    wanted = sources.agg(F.sum(F.when(F.col("weight") > 0, F.col("words") * MAX_REPEATS)), F.sum("words")).first()
    blocks = min(wanted[0] or 0, wanted[1] or 0) // block_words
    quotas = seats(sources.select("position", F.col("target").alias("votes")),
                   [blocks * (j + 1) // shards for j in range(shards)], folder)

    # Where each shard's share of a source ends: whole rounds, and words into the next.
    given = F.least(F.col("seats") * block_words, F.col("words") * MAX_REPEATS)
    ends = quotas.join(sources, "position").select(
        "source", F.col("house").alias("shard"), F.floor(given / F.col("words")).alias("rounds"),
        (given % F.col("words")).alias("words"))
    before = F.sum("in_slot").over(Window.partitionBy("source").orderBy("slot")) - F.col("in_slot")
    hit = write_parquet(
        slots.withColumn("before", before).alias("s")
        .join(ends.alias("e"), _same_source("s", "e") & (F.col("words") >= F.col("before"))
              & (F.col("words") < F.col("before") + F.col("in_slot")))
        .select("s.source", "slot", "before", "shard", "rounds", "words"), f"{folder}/ends")
    line = Window.partitionBy("source", "slot").orderBy("place")
    cut_slots = bounded_broadcast(hit.select("source", "slot").distinct(), BROADCAST_SOURCES * shards)
    places = (sized.alias("d").join(cut_slots.alias("h"), _same_source("d", "h") & (F.col("d.slot") == F.col("h.slot")),
                                    "left_semi")
              .groupBy("source", "slot", "place").agg(F.sum("size").alias("here"))
              .withColumn("start", F.sum("here").over(line) - F.col("here")))
    into = F.col("words") - F.col("before") - F.col("start")
    cuts = (hit.alias("h").join(places.alias("p"), _same_source("h", "p") & (F.col("h.slot") == F.col("p.slot"))
                                & (into >= 0) & (into < F.col("here")))
            .select("h.source", F.struct("shard", "rounds", F.col("place").bitwiseXOR(F.lit(TOP_BIT)).alias("place"),
                                         (into / F.col("here")).alias("part")).alias("end"))
            .groupBy("source").agg(F.array_sort(F.collect_list("end")).alias("ends")))
    # Sources without words have no ends.
    plan = write_parquet(
        sources.alias("s").join(cuts.alias("c"), _same_source("s", "c"), "left")
        .select("s.source", F.col("words").alias("source_size"), "target", "ends"), f"{folder}/plan")

    key = F.col("place").bitwiseXOR(F.lit(TOP_BIT))
    last = F.element_at("ends", -1)
    partly = (F.when(key < last["place"], F.col("size"))
              .when(key == last["place"], F.round(F.col("size") * last["part"]).cast("long")).otherwise(0))
    copies = last["rounds"] + F.when(partly > 0, 1).otherwise(0)
    # A copy belongs to the first shard whose share ends behind its place in that round.
    shard_of = lambda copy: F.size(F.filter("ends", lambda e: (e["rounds"] < copy) | (
        (e["rounds"] == copy) & ((e["place"] < key) | ((e["place"] == key) & (e["part"] == 0))))))
    return (sized.alias("d").join(bounded_broadcast(plan, BROADCAST_SOURCES).alias("p"), _same_source("d", "p"))
            .withColumn("taken", F.coalesce(last["rounds"] * F.col("size") + partly, F.lit(0)))
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("doc_id", "size", "source_size", "target", "taken",
                    F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1),
                                                            shard_of))
                    .otherwise(F.array().cast("array<int>")).alias("shards"), "d.source"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: a row per copy of a document, with the columns of ``docs``.

    The last copy of a source's last document is cut after the words taken.
    ``n_chars``, where present, follows the text. Documents without words are
    left out. Rows that repeat an id, or have none, are each taken by their
    own source and size.
    """
    parts = mix(docs, **options).filter("taken > 0").dropDuplicates(["doc_id", "source", "size"]).select(
        "doc_id", "source", "size", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size"))),
            lambda i: F.least(F.col("size"), F.col("taken") - i * F.col("size")))).alias("words"))
    whole = F.col("d.text")
    head = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(r"[\x20\x09-\x0D]*" + WORD), 0),
                                F.lit(1), F.col("p.words").cast("int")), "")
    text = F.when(F.col("p.words") < F.col("p.size"), head).otherwise(whole)
    own = {c: F.col(f"d.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in own:
        own["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return (docs.alias("d").join(parts.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
                                 & _same_source("d", "p") & (_size("d.text") == F.col("p.size")))
            .select(*[c.alias(name) for name, c in own.items()]))
