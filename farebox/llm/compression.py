"""Quality rules from compression: how well a text packs tells repetition from noise.

Whole documents and fixed chunks are compressed with zstandard. Ordinary
prose packs within a band that depends on its length; repeated text packs
far better, random strings hardly at all. Wide bands hold for any text.
Narrower ones come from the table at hand: texts of one language and about
one length pack much alike, and what lies far from their median is no prose.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import slices
from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.tables import write_parquet

# From this many bytes on: lowest and highest ratio of raw to packed size.
# Random letters and spaces pack at up to 1.61, 1.63, 1.65 and 1.67 from 1,024 bytes on; prose packs better.
BANDS = [
    (0, 0.0, 3.0),
    (256, 1.0, 3.0),
    (1_024, 1.62, 3.3),
    (1_536, 1.66, 3.3),
    (4_096, 1.68, 3.8),
    (16_384, 1.7, 4.5),
    (65_536, 1.7, 6.0),
]
CHUNK_BYTES = 4_096
# A document fails when more than this share of its whole chunks does.
BAD_CHUNKS = 0.25
# Lengths are compared in steps of this many to a doubling.
STEPS = 2
# A text may lie this many usual distances from its group's median, and this share of it in any case.
DISTANCES = 6
LEEWAY = 0.1
# Different texts that a group needs to have limits of its own.
MIN_TEXTS = 20
MIN_WORDS = 50
MAX_REPEATED = 0.5

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            ratio double, bad_chunks long, base_failed boolean, kept boolean"""


def repeated_words(ids: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more; ``ids`` numbers the words."""
    if len(ids) < 4:
        return 0
    _, pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:],
                                  return_inverse=True, return_counts=True)
    covered = np.zeros(len(ids), bool)
    again = times[windows] > 1
    for i in range(3):
        covered[i:len(again) + i] |= again
    return int(covered.sum())


def in_band(n_bytes: int, ratio: float) -> bool:
    _, low, high = BANDS[bisect.bisect_right(BANDS, n_bytes, key=lambda b: b[0]) - 1]
    return low <= ratio <= high


def _judge(text: bytes, n_words: int, word_ids: np.ndarray, pack) -> tuple:
    bare = text.translate(None, WHITE_SPACE)
    # Bytes that continue a character don't count as code points.
    chars = int(np.count_nonzero((np.frombuffer(bare, np.uint8) & 0xC0) != 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = repeated_words(word_ids)
    ratio = len(text) / len(pack(text)) if text else 0.0
    bad = whole = 0
    if len(text) >= 2 * CHUNK_BYTES:
        for at in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES):
            whole += 1
            bad += not in_band(CHUNK_BYTES, CHUNK_BYTES / len(pack(text[at:at + CHUNK_BYTES])))
    failed = n_words < MIN_WORDS or repeated > MAX_REPEATED * n_words
    kept = not failed and in_band(len(text), ratio) and bad <= BAD_CHUNKS * whole
    return n_words, chars, symbols, len(lines) - len(set(lines)), repeated, ratio, bad, failed, kept


def quality(text: Column) -> Column:
    """Word and repetition counts of ``text``, its compression ratio and the verdict ``kept``.

    Words are runs of anything but ASCII white space. NULL and empty texts
    have no words and fail. A text fails as well with under 50 words, with
    over half its words in repeated three-word windows, with a ratio outside
    its length's band, or with over a quarter of its chunks outside theirs.
    """
    @F.arrow_udf(SCHEMA)
    def judge(column: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        rows = []
        for part in slices(column):
            words = pc.ascii_split_whitespace(part.cast(pa.large_string(), safe=False))
            flat = words.flatten().dictionary_encode()
            ids = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            blank = pc.index(flat.dictionary, "").as_py()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
            for i, text in enumerate(part.to_pylist()):
                own = ids[ends[i]:ends[i + 1]]
                own = own[own != blank]
                rows.append(_judge(text, len(own), own, pack))
        names = [f.split()[0] for f in SCHEMA.replace("\n", " ").split(",")]
        kinds = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.bool_(), pa.bool_()]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds)], names)

    # Spark would run a deterministic function once for a filter and again, in further workers, for the columns.
    return judge.asNondeterministic()(text)


def judged(docs: DataFrame) -> DataFrame:
    """Documents (``text``, ``lang``) as ``doc``, each with its ``quality``, judged by the table's own limits too.

    The limits of a language and length are the median ratio of its texts,
    give or take six times the median distance from it, or a tenth of it if
    that is more. Texts that fail otherwise don't count, and equal texts
    count once. Groups of under 20 texts have no such limits. Returns one
    row per input row; a NULL language is a language of its own.
    """
    group = [F.col("lang").alias("own_lang"), F.floor(STEPS * F.log2(F.octet_length("text"))).alias("own_step")]
    folder = fresh_dir(docs.sparkSession, "packing")
    packed = write_parquet(
        docs.select(*group, F.octet_length("text").alias("n_bytes"), quality(F.col("text")).alias("q"))
        # Rounded ratios take few values, so exact medians of any number of texts stay small.
        .filter("q.kept").select(F.col("own_lang").alias("lang"), F.col("own_step").alias("step"), "n_bytes",
                                 F.round("q.ratio", 3).alias("ratio")).distinct(), f"{folder}/packed")
    middles = write_parquet(packed.groupBy("lang", "step").agg(F.median("ratio").alias("middle"))
                            .select(F.col("lang").alias("own_lang"), F.col("step").alias("own_step"), "middle"),
                            f"{folder}/middles")
    same = F.expr("own_lang <=> lang AND own_step = step")
    limits = write_parquet(
        packed.join(bounded_broadcast(middles), same).groupBy("lang", "step", "middle")
        .agg(F.count(F.lit(1)).alias("texts"), F.median(F.abs(F.col("ratio") - F.col("middle"))).alias("distance"))
        .filter(F.col("texts") >= MIN_TEXTS)
        .select("lang", "step", "middle", F.greatest(DISTANCES * F.col("distance"), LEEWAY * F.col("middle")).alias("reach")),
        f"{folder}/limits")
    rows = docs.select(F.struct("*").alias("doc"), *group, quality(F.col("text")).alias("quality"))
    far = F.abs(F.col("quality.ratio") - F.col("middle")) > F.col("reach")
    kept = F.col("quality.kept") & ~F.coalesce(far, F.lit(False))
    return (rows.join(bounded_broadcast(limits), same, "left")
            .select("doc", F.col("quality").withField("kept", kept).alias("quality")))
