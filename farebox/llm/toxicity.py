"""A toxicity classifier that doesn't hold group names against a text.

Words are scored by their letter sequences and a text by its distinct
words. Labels alone would teach that groups which are often insulted are
toxic words. So for labelled texts that name a group, the name is swapped
for another of its kind, and the training penalises the change in score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import slices
from farebox.operators.joins import bounded_broadcast

# Labelled texts that training reads at most, those with the lowest hash of their id.
MAX_TRAINING = 20_000
# Letter sequences that may carry weight: the ones most typical of either label.
MAX_FEATURES = 20_000
MIN_TEXTS = 3
GRAM = 5
SLOTS = 1 << 22
PENALTY = 1.0
# Training texts per step of the arithmetic.
BLOCK = 512

# Names of groups that can stand in for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["mothers", "fathers"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "arab"],
    ["immigrants", "refugees", "citizens"], ["old", "young"], ["disabled", "deaf", "blind"],
]

_EDGES = b".,;:!?\"'()[]{}<>*_-#$%&|"


def grams(word: bytes) -> list[int]:
    """Slots of a lower-case word's letter sequences, its edges marked."""
    word = b"<" + word.strip(_EDGES) + b">"
    return list({zlib.crc32(word[i:i + GRAM]) % SLOTS for i in range(max(len(word) - GRAM, 0) + 1)})


def _words(part: pa.Array) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of a slice and, per text, the numbers of its own."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(part.cast(pa.large_string(), safe=False)))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    flat = words.flatten().dictionary_encode()
    ids = flat.indices.to_numpy(zero_copy_only=False)
    return (flat.dictionary.cast(pa.large_binary()).to_pylist(),
            [np.unique(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])])


@dataclass
class ToxicityModel:
    """Weights by slot; a text's score is the logistic of their sum over its distinct words."""

    bias: float
    weights: dict[int, float]
    _known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def word(self, word: bytes) -> float:
        """Summed weight of a word's letter sequences."""
        return sum(self.weights.get(g, 0.0) for g in grams(word))

    def scores(self, column: pa.Array) -> np.ndarray:
        out = []
        for part in slices(column):
            words, own = _words(part)
            if len(self._known) > 1_000_000:
                self._known.clear()
            for w in words:
                if w not in self._known:
                    self._known[w] = self.word(w)
            values = np.array([self._known[w] for w in words])
            out += [values[x].sum() for x in own]
        return 1 / (1 + np.exp(-np.clip(np.array(out, float) + self.bias, -50, 50)))


def _gram_counts(rows: DataFrame) -> DataFrame:
    """Texts of each label per slot, over all training rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((2, SLOTS), np.int32)
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            toxic, at = batch.column("toxic").to_numpy(zero_copy_only=False), 0
            for part in slices(batch.column("text")):
                words, own = _words(part)
                for w in words:
                    if w not in known:
                        known[w] = grams(w)
                sizes = np.array([len(known[w]) for w in words], np.int64)
                slots = np.array([g for w in words for g in known[w]], np.int64)
                # Every text's words, then every word's slots, each slot once a text.
                word = np.concatenate(own).astype(np.int64)
                text = np.repeat(np.arange(len(own)), [len(x) for x in own])
                many = sizes[word]
                shift = (np.cumsum(sizes) - sizes)[word] - (np.cumsum(many) - many)
                pairs = np.unique(np.repeat(text, many) * SLOTS + slots[np.repeat(shift, many) + np.arange(many.sum())])
                np.add.at(times, (toxic[at + pairs // SLOTS], pairs % SLOTS), 1)
                at += len(own)
        used = np.flatnonzero(times.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(times[0, used].astype(np.int64)), pa.array(times[1, used].astype(np.int64))],
            ["slot", "clean", "toxic"])

    return (rows.mapInArrow(count, "slot long, clean long, toxic long")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _examples(rows: DataFrame, slots: np.ndarray, terms: dict[bytes, bytes]) -> DataFrame:
    """Per training row: label, places in ``slots`` of its words' sequences, and the same after swapping group names."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(own: list[bytes], known: dict) -> list[int]:
            found = []
            for w in own:
                if w not in known:
                    known[w] = [used[g] for g in grams(w) if g in used]
                found += known[w]
            return found

        known: dict = {}
        used = {slot: i for i, slot in enumerate(slots.tolist())}
        for batch in batches:
            plain, swapped = [], []
            for part in slices(batch.column("text")):
                words, own = _words(part)
                for x in own:
                    mine = [words[i] for i in x]
                    plain.append(counts(mine, known))
                    named = [w for w in mine if w.strip(_EDGES) in terms]
                    rest = {terms[w.strip(_EDGES)] for w in named}
                    swapped.append(counts([w for w in mine if w not in named and w not in rest] + sorted(rest), known)
                                   if named else None)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(plain, kind), pa.array(swapped, kind)],
                                             ["toxic", "plain", "swapped"])

    return rows.mapInArrow(describe, "toxic int, plain array<int>, swapped array<int>")


def train(docs: DataFrame, labels: DataFrame, identity_terms: list[list[str]] = IDENTITY_TERMS,
          penalty: float = PENALTY, max_training: int = MAX_TRAINING) -> ToxicityModel:
    """Fit the classifier to texts (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``: 0 or 1).

    Reads at most ``max_training`` labelled texts, chosen by a hash of their
    id. Rows without a label are ignored. With labels of one kind only, or
    none, every text gets the share of toxic labels as its score.
    """
    chosen = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training))
    rows = docs.select("doc_id", "text").join(bounded_broadcast(chosen, max_training), "doc_id").select("toxic", "text")

    # Shares of each label's own texts: toxic ones are few, so raw counts would hide what marks them.
    texts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    least = 0.5 / max(sum(texts.values()), 1)
    typical = F.log((F.col("toxic") / max(texts.get(1, 0), 1) + least)
                    / (F.col("clean") / max(texts.get(0, 0), 1) + least))
    total = F.col("toxic") + F.col("clean")
    common = (_gram_counts(rows).filter(total >= MIN_TEXTS)
              .withColumn("toxic_share", typical)
              .orderBy(F.desc(F.col("toxic") * F.col("toxic_share")), "slot").limit(MAX_FEATURES).collect())
    terms = {a.encode(): b.encode() for kind in identity_terms for a, b in zip(kind, kind[1:] + kind[:1])}
    slots = np.unique(np.array([r["slot"] for r in common if r["toxic_share"] > 0]
                               + [g for t in terms for g in grams(t)], np.int64))
    if not len(slots):
        slots = np.array([0], np.int64)
    examples = _examples(rows, slots, terms).toArrow()
    toxic = examples.column("toxic").to_numpy().astype(float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(bias, {})
    return _fit(toxic, examples.column("plain"), examples.column("swapped"), slots, bias, penalty)


class _Entries:
    """Sequences of each text, held as one flat array and read in blocks, so memory stays near its size."""

    def __init__(self, rows: pa.ChunkedArray, n_slots: int):
        self._n_slots, self._n_rows = n_slots, len(rows)
        self._places = pc.list_flatten(rows).to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy())]).astype(np.int64)
        self._blocks = [(i, min(i + BLOCK, len(rows)), ends[i:i + BLOCK + 1]) for i in range(0, len(rows), BLOCK)]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Summed weight of each text."""
        out = np.zeros(self._n_rows)
        for start, stop, ends in self._blocks:
            total = np.concatenate([[0.0], np.cumsum(weights[self._places[ends[0]:ends[-1]]])])
            out[start:stop] = np.diff(total[ends - ends[0]])
        return out

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Each text's value, summed over the texts of every sequence."""
        out = np.zeros(self._n_slots)
        for start, stop, ends in self._blocks:
            out += np.bincount(self._places[ends[0]:ends[-1]], np.repeat(values[start:stop], np.diff(ends)),
                               self._n_slots)
        return out


def _fit(toxic: np.ndarray, plain: pa.ChunkedArray, swapped: pa.ChunkedArray, slots: np.ndarray, bias: float,
         penalty: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Logistic regression with a squared penalty on score changes under swaps (Adam on all rows)."""
    named = pc.is_valid(swapped)
    texts, before, after = (_Entries(x, len(slots)) for x in (plain, plain.filter(named), swapped.filter(named)))
    pairs = pc.sum(named).as_py() or 0
    w = np.zeros(len(slots) + 1)
    w[-1] = bias
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(texts.sums(w) + w[-1], -50, 50)))
        wrong = (score - toxic) / len(toxic)
        slope = np.append(texts.spread(wrong), wrong.sum())
        slope[:-1] += decay * w[:-1]
        if pairs:
            change = (after.sums(w) - before.sums(w)) * 2 * penalty / pairs
            slope[:-1] += after.spread(change) - before.spread(change)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(float(w[-1]), dict(zip(slots.tolist(), w[:-1].tolist())))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of ``text`` from 0 to 1, higher where a toxic label is likelier; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column), pa.float64())

    return score(text)
