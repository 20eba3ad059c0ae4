"""Secrets in texts: known forms by pattern, unknown ones by the entropy of a sliding window.

Random keys use their alphabet evenly, words don't. A window slides over
every long run of key characters; its Shannon entropy follows from counts
that change by one character in and one out per step. Each window is held to
the limit of its own characters, so a name before a key doesn't hide it.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.batches import slices

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
MIN_VALUE, MIN_ACCESS = 12, 18

WINDOW = 20
# Bits per character over a window from which a run looks random, by the characters it uses.
MIN_ENTROPY = {"hex": 3.0, "mixed": 3.7}
# The same for whole values of 16 to 19 characters, which are shorter than a window.
SHORT_ENTROPY = {"hex": 2.8, "mixed": 3.6}
SHORT = 16
VALUE = re.compile(r"[^=]+")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")

# Runs that look random and are public by nature.
ALLOWED = re.compile(
    r"(?i)[a-z_/=+-]+"                                          # words and paths without digits
    r"|[0-9_/=+-]+"                                             # numbers and dates
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"  # record ids (UUID)
    r"|[a-z]+(?:[_/=+-]+[a-z]+|[_/=+-]+[0-9]{1,4})*"            # paths with short numbers
    r"|.*(?:0123456789|abcdefghij|example).*")                  # alphabets and documentation

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_PLOGP = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_windows(run: str) -> list[tuple[int, int]]:
    """Stretches of ``run`` covered by windows of high entropy, merged."""
    # entropy = log2(W) - sum(c log2 c) / W, so high entropy is a small sum
    most_hex, most_mixed = (WINDOW * (math.log2(WINDOW) - MIN_ENTROPY[k]) for k in ("hex", "mixed"))
    all_hex = HEX_DIGITS.issuperset(run)
    other = letter = -1  # where the last character that is no hex digit stands, and the last hex letter
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        total += _PLOGP[c + 1] - _PLOGP[c] if c < WINDOW else 0.0
        counts[char] = c + 1
        if char not in HEX_DIGITS:
            other = i
        elif char > "9":
            letter = i
        if i >= WINDOW:
            out = run[i - WINDOW]
            c = counts[out]
            total += _PLOGP[c - 1] - _PLOGP[min(c, WINDOW)]
            counts[out] = c - 1
        start = i - WINDOW + 1
        # Digits alone are a key only where the whole run is one; elsewhere they are numbers.
        is_hex = all_hex or other < start <= letter
        if start >= 0 and total <= (most_hex if is_hex else most_mixed) + 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def random_values(run: str) -> list[tuple[int, int]]:
    """Values of ``run``, split at ``=``, that are shorter than a window and look random as a whole."""
    found = []
    for m in VALUE.finditer(run):
        value = m[0]
        if SHORT <= len(value) < WINDOW and not ALLOWED.fullmatch(value):
            entropy = math.log2(len(value)) - sum(_PLOGP[value.count(c)] for c in set(value)) / len(value)
            if entropy >= SHORT_ENTROPY["hex" if HEX_DIGITS.issuperset(value) else "mixed"]:
                found.append(m.span())
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans by start, those that touch made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, stop) of every suspected secret, by start and then kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    for run in CANDIDATE.finditer(text):
        found += [(run.start() + m.start(), 2, run.start() + m.end()) for m in HEX.finditer(run[0])]
        if not ALLOWED.fullmatch(run[0]):
            found += [(run.start() + a, 3, run.start() + b)
                      for a, b in merged(random_windows(run[0]) + random_values(run[0]))]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def secret_spans(text: Column) -> Column:
    """Suspected secrets of ``text`` as an array of (kind, start, stop), in code points.

    ``assign``, ``access`` and ``hex`` come from patterns, ``entropy`` from
    the sliding window. NULL and empty texts have none.
    """
    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "stop": b} for a, k, b in find_secrets(t.decode())]
                         for part in slices(column) for t in part.to_pylist()], kind)

    return scan(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
