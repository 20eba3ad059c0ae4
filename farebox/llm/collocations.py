"""Phrases whose words keep together: collocations of two and three words per language.

Phrases are counted as stripes: a prefix of two words keys a counter of the
words that follow it, the end of a piece of text among them. Tasks count
their own texts first; the stripes then meet by prefix and are added element
by element. One merged stripe gives the counts of all three-word phrases
that extend the prefix, the total of the prefix itself, and its largest
extension, which may make it redundant.

Words travel as 63-bit numbers. Only two frequent words make a frequent
prefix. The stripes of these few are dealt out by the following word, so that
no task gets all that comes after a pair like "of the".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import slices
from farebox.operators.joins import bounded_broadcast, is_small
from farebox.session import fresh_dir
from farebox.tables import write_parquet

# Words counted at a time; their numbers within such a part take 21 bits at most, so three fit into 63.
PART = 1 << 20
SLICE_BYTES = 6 << 20
# Words in a group of stripes that is merged at once.
GROUP_WORDS = 1 << 20
# A frequent word is more than one in this many, so no language has more of them.
FREQUENT = 1000
# Parts into which the stripe of two frequent words is dealt.
SPREAD = 64
BROADCAST_WORDS = 1_000_000

# Ends a piece; no word contains it.
END = b"."
END_ID = -1
# Lower-cases A-Z; what ends a piece becomes a full stop.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + END * 9)

WORDS = "lang string, id long, word string, f long"
STRIPES = "lang string, bucket int, first array<long>, second array<long>, next array<long>, f array<long>"
PHRASES = "lang string, first long, second long, third long, f long, longest long"
_KEYS = ["first", "second", "next"]


def _words(batches: Iterator[pa.RecordBatch], seed: int, size: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """By language, parts of the texts: distinct words, their ids, and the words in order by number.

    Every piece ends with ``END``. A part also holds the two words behind it,
    which phrases that begin in it may need.
    """
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for texts in slices(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), SLICE_BYTES):
                line = (END.join(texts.to_pylist()) + END).translate(_LETTERS).replace(END, b" " + END + b" ")
                words = pc.ascii_split_whitespace(pa.array([line], pa.large_binary()).cast(pa.large_string(), safe=False))
                words = words.flatten()
                words = words.filter(pc.not_equal(words, ""))
                for start in range(0, len(words), size):
                    part = words.slice(start, size + 2).dictionary_encode()
                    names = part.dictionary.cast(pa.large_binary()).to_pylist()
                    # The lowest bit is given up, so that no word is END.
                    ids = np.array([END_ID if w == END else xxhash.xxh3_64_intdigest(w, seed) >> 1 for w in names], np.int64)
                    yield lang, part.dictionary, ids, part.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _count_words(seed: int, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, ids, order in _words(batches, seed, size):
            times = np.bincount(order[:size], minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(ids), names.cast(pa.string()), pa.array(times)],
                ["lang", "id", "word", "f"]).filter(pa.array((times > 0) & (ids != END_ID)))

    return count


def _mix(*ids: np.ndarray) -> np.ndarray:
    state = np.zeros(1, np.uint64)
    for own in ids:
        state = (state ^ own.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        state = state ^ (state >> np.uint64(32))
    return state


def _stripes(groups: int, frequent: dict[str, np.ndarray], seed: int, size: int):
    """Counts stripes part by part, each group of prefixes in a row of its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, ids, order in _words(batches, seed, size):
            n = np.int64(len(names))
            first, second = order[:-1][:size], order[1:][:size]
            third = np.append(order, 0)[2:][:size]
            inside = (ids[first] != END_ID) & (ids[second] != END_ID)
            keys, times = np.unique((first[inside] * n + second[inside]) * n + third[inside], return_counts=True)
            pairs, third = np.divmod(keys, n)
            first, second, third = ids[pairs // n], ids[pairs % n], ids[third]
            often = np.isin(ids, frequent.get(lang, ids[:0]))
            spread = np.where(often[pairs // n] & often[pairs % n], _mix(third) % np.uint64(SPREAD), np.uint64(0))
            bucket = (_mix(first, second, spread.view(np.int64)) % np.uint64(groups)).astype(np.int32)
            by_bucket = np.argsort(bucket, kind="stable")
            sizes = np.bincount(bucket, minlength=groups)
            found = np.flatnonzero(sizes)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[found])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                 *[pa.ListArray.from_arrays(offsets, pa.array(v[by_bucket])) for v in (first, second, third, times)]],
                ["lang", "bucket", *_KEYS, "f"])

    return count


def _merge(least: int, frequent: dict[str, np.ndarray]):
    """Adds a group's stripes up; gives its frequent three-word phrases and the totals of its prefixes."""
    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang = key[0].as_py()
        total, waiting = None, []

        def added() -> pa.Table:
            parts = waiting if total is None else [total, *waiting]
            return (pa.concat_tables(parts).group_by(_KEYS, use_threads=False).aggregate([("f", "sum")])
                    .select([*_KEYS, "f_sum"]).rename_columns([*_KEYS, "f"]))

        for batch in batches:
            waiting.append(pa.table({c: batch.column(c).flatten() for c in [*_KEYS, "f"]}))
            if sum(map(len, waiting)) > max(GROUP_WORDS, len(total or [])):
                total, waiting = added(), []
        total = added()

        phrase = pc.and_(pc.greater_equal(total["f"], least), pc.not_equal(total["next"], END_ID))
        long, extension = total.filter(phrase), pc.if_else(phrase, total["f"], 0)
        prefixes = (total.append_column("extension", extension).group_by(["first", "second"], use_threads=False)
                    .aggregate([("f", "sum"), ("extension", "max")]))
        # The rest of a spread stripe is in other groups, so its totals count whatever they are.
        often = pa.array(frequent.get(lang, np.empty(0, np.int64)), pa.int64())
        partial = pc.and_(pc.is_in(prefixes["first"], often), pc.is_in(prefixes["second"], often))
        prefixes = prefixes.filter(pc.or_(pc.greater_equal(prefixes["f_sum"], least), partial))
        for found, third, f, longest in ((long, long["next"], long["f"], pa.nulls(len(long), pa.int64())),
                                         (prefixes, pa.nulls(len(prefixes), pa.int64()), prefixes["f_sum"],
                                          prefixes["extension_max"])):
            yield from pa.table({"lang": pa.array([lang] * len(found), pa.string()), "first": found["first"],
                                 "second": found["second"], "third": third, "f": f, "longest": longest}).to_batches()

    return merge


def collocations(docs: DataFrame, first: int, least: int = 10, within: int = 50,
                 seed: int = 0, part: int = PART) -> DataFrame:
    """The phrases of ``text`` that keep together most, per ``lang`` (NULL: ``und``).

    A-Z are lower-cased; full stops, commas, other stops and line ends cut a
    text into pieces, spaces and tabs those into words. Phrases of two and
    three words that occur at least ``least`` times are scored: their count
    squared over the product of their two parts' counts, in millionths, for
    the cut that scores lowest. A phrase is redundant if a longer one holds it
    and occurs ``within`` percent as often or more. Returns the ``first`` of
    each language: lang, rank, phrase, a (its count), l and r (those of its
    parts), n (words of the language) and score. NULL and empty texts have no
    words; languages without such phrases have no rows. ``part`` is the number
    of words that a task counts at a time.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = write_parquet(
        docs.mapInArrow(_count_words(seed, part), WORDS).groupBy("lang", "id")
        .agg(F.sum("f").alias("f"), F.min("word").alias("word"), F.max("word").alias("other")), f"{folder}/words")
    if words.filter("word <> other").head(1):
        # Two words share a number, which becomes likely with billions of words.
        return collocations(docs, first, least, within, seed + 1, part)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    often = words.join(totals, "lang").filter(F.col("f") * FREQUENT > F.col("n")).select("lang", "id").collect()
    frequent = {lang: np.array([r["id"] for r in often if r["lang"] == lang]) for lang in {r["lang"] for r in often}}
    n = words.agg(F.sum("f")).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // GROUP_WORDS)

    counts = write_parquet(
        docs.mapInArrow(_stripes(groups, frequent, seed, part), STRIPES).groupBy("lang", "bucket")
        .applyInArrow(_merge(least, frequent), PHRASES), f"{folder}/counts")
    pairs = counts.filter("third IS NULL").groupBy("lang", "first", "second").agg(
        F.sum("f").alias("f"), F.max("longest").alias("longest")).filter(F.col("f") >= least)
    triples = counts.filter("third IS NOT NULL").select("lang", "first", "second", "third", "f")
    return _ranked(write_parquet(pairs, f"{folder}/pairs"), triples, words.filter(F.col("f") >= least), totals, first, within)


def _ranked(pairs: DataFrame, triples: DataFrame, words: DataFrame, totals: DataFrame, first: int, within: int) -> DataFrame:
    """Scores the counted phrases, drops redundant ones and takes the first of each language."""
    small = is_small(words, BROADCAST_WORDS)

    def word(table: DataFrame, column: str) -> DataFrame:
        own = words.select("lang", F.col("id").alias(column), F.col("word").alias(f"{column}_word"), F.col("f").alias(f"{column}_f"))
        return table.join(bounded_broadcast(own, small=small), ["lang", column])

    def score(left: str, right: str):
        wide = lambda c: F.col(c).cast("decimal(19,0)")
        return F.struct(F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"),
                                        wide(left) * wide(right)).alias("score"),
                        F.lit(int(left == "start")).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("f").alias("before"))
    two = pairs.join(before, ["lang", "first", "second"], "left").filter(
        100 * F.greatest("longest", F.coalesce("before", F.lit(0))) < within * F.col("f")).withColumnRenamed("f", "a")
    two = word(word(two, "first"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", score("first_f", "second_f").alias("cut"))

    three = triples.withColumnRenamed("f", "a")
    three = three.join(pairs.select("lang", "first", "second", F.col("f").alias("start")), ["lang", "first", "second"])
    three = three.join(pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("f").alias("rest")),
                       ["lang", "second", "third"])
    three = word(word(word(three, "first"), "second"), "third").select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
        F.least(score("first_f", "rest"), score("start", "third_f")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    found = two.union(three).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= first)
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
