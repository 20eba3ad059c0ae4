"""Collocations, byte-level tokens and conversation repair against brute force, on rows made up here."""

import itertools
import os
import tracemalloc
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, collocations as phrases
from farebox.llm.collocations import collocations
from farebox.llm.conversation_repair import repair_plans, repaired_turns
from farebox.llm.queries import conversation_repairs

RANKS = "byte_bpe_multi_50k.tiktoken"


def brute_phrases(rows, first, least=10, within=50):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        holders = defaultdict(int)
        for p, a in likely.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    holders[part] = max(holders[part], a)
        found = []
        for p, a in likely.items():
            if 100 * holders[p] >= within * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("part, group", [(phrases.PART, phrases.GROUP_WORDS), (50, 300)])
def test_collocations_equal_brute_force(spark, monkeypatch, part, group):
    monkeypatch.setattr(phrases, "GROUP_WORDS", group)
    pick, rows = random.Random(5), []
    words = ["of", "the", "Of", "new", "york", "city", "é", "a-b", "x", "ha", "zwei"]
    for i in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " . "]) for _ in range(60))
        rows.append((i, text + " new york city ha ha ha ha", pick.choice(["en", "en", "de", None]), "clash", 1))
    rows += [(1, None, "en", "", 0), (2, "", "fr", "", 0), (3, " .,\n", None, "", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, word string, f int").repartition(5)
    for first in (7, 10_000):
        found = sorted(tuple(r) for r in collocations(docs, first, part=part).collect())
        assert found == brute_phrases([(r[2], r[1]) for r in rows], first)
    assert collocations(docs.limit(0), 5).count() == 0


def test_words_with_one_number_are_numbered_anew(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "one two three " * 12)], "lang string, text string")
    expected = brute_phrases([("en", "one two three " * 12)], 5)
    real = phrases._count_words

    def clashing(seed, size):
        if seed:
            return real(seed, size)

        def count(batches):
            for batch in real(seed, size)(batches):
                yield batch.set_column(1, "id", phrases.pa.array([7] * len(batch), phrases.pa.int64()))
        return count

    monkeypatch.setattr(phrases, "_count_words", clashing)
    assert sorted(tuple(r) for r in collocations(docs, 5).collect()) == expected


def test_tokens_equal_tiktoken_and_decode(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.WORDS, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    pick = random.Random(1)
    signs = "ab é日本語한국어\U0001f600́ \t\n  'sll1२٣ß<|endoftext|>\x1c\x85ÿ\0"
    texts = ["", " ", "a", "\n\n  x  y ", "don't we'll", "日本語" * 3000, "a" * 5000, " " * 500 + "b", "x" + "\n " * 99]
    texts += ["".join(pick.choices(signs, k=pick.randint(1, 200))) for _ in range(400)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([None, *texts, *texts])],
                                 "doc_id long, text string, ids string").repartition(3)
    found = (byte_bpe.encode(rows, path).withColumn("back", byte_bpe.decode(F.col("ids"), path))
             .withColumn("parts", byte_bpe.token_texts(F.col("ids"), path)).collect())
    assert len(found) == 2 * len(texts) + 1
    for row in found:
        text = row["text"] or ""
        assert row["ids"] == known.encode_ordinary(text), repr(text)[:80]
        assert bytes(row["back"]) == text.encode()
        assert "".join(row["parts"]) == text
        # A token's characters are those that hold one of its bytes.
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        at = 0
        for token, start, stop in zip(row["ids"], row["starts"], row["ends"]):
            size = len(known.decode_single_token_bytes(token))
            assert (start, stop) == (character[at], character[at + size - 1] + 1)
            at += size
    assert byte_bpe.encode(rows.limit(0), path).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert bytes(nothing.select(byte_bpe.decode(F.col("ids"), path)).first()[0]) == b""


WHITE = " \t\n\x0b\x0c\r"


def brute_repair(turns):
    """All edits up to six inserted turns for turns in order; the cheapest, then the first in the alphabet."""
    seen, rows = set(), []
    faults = Counter()
    for _, role, text in turns:
        shown = text.rstrip(WHITE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role, text, fault))
    legal = re.compile(r"s?(ua)*u?\Z")

    def add(to, roles, cost, audit, out):
        if legal.match(roles):
            # Longer rows of roles that end alike go on alike.
            key = roles if len(roles) < 2 else "s" if roles == "s" else roles[-1] + "+"
            if key not in to or (cost, audit) < to[key][:2]:
                to[key] = (cost, audit, out, roles)

    def inserted(states):
        for _ in range(2):
            for cost, audit, out, roles in list(states.values()):
                for role in ("user", "assistant"):
                    add(states, roles + role[0], cost + 3, audit + "I", out + (f"{role}:",))
        return states

    states = {"": (0, "", (), "")}
    for role, text, fault in rows:
        after = {}
        for cost, audit, out, roles in inserted(states).values():
            add(after, roles, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                add(after, roles + (role[:1] or "?"), cost + more, audit + "K", out + (f"{role}:{text}",))
                for other in ("user", "assistant"):
                    add(after, roles + other[0], cost + more + 3, audit + "R", out + (f"{other}:{text}",))
        states = after
    cost, audit, out, _ = min(s for s in inserted(states).values() if re.fullmatch("(s?(ua)+)?", s[3]))
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = itertools.pairwise([role[:1] for _, role, _ in turns])
    return ((max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0), faults["blank"], faults["duplicate"],
            faults["truncated"], sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, audit), "\n".join(out)


def test_repairs_equal_brute_force(spark):
    import hashlib

    # Chat turns made up for the test.
    pick, rows = random.Random(9), []
    for conv in range(400):
        turn = pick.choice([0, -3, 1])
        for _ in range(pick.randint(1, 9)):
            turn += pick.choice([1, 1, 1, 2, 5])
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = pick.choice(["Hi.", "Why?", "cut off", "Done!\n", " \t", "", None, f"Answer {turn}.", "é…"])
            rows.append((conv, turn, role, text))
    rows += [(900, None, "user", "No number."), (None, 1, "user", "No conversation."), (None, 2, "assistant", "Right.")]
    rows += [(901, 4, "user", "Twice."), (901, 4, "user", "Twice."), (901, 5, "assistant", "Yes.")]
    turns = spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string, place int").repartition(6)
    ids = spark.createDataFrame([(i,) for i in (*range(402), 900, 901, None, 401)], "conv_id long")
    groups = {i: [] for i in (*range(402), 900, 901, None)}
    for conv, turn, role, text in rows:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: r for r in conversation_repairs(turns, ids).collect()}
    assert found.keys() == groups.keys()
    texts = {}
    for conv, own in groups.items():
        expected, texts[conv] = brute_repair(own)
        assert tuple(found[conv])[1:8] == expected, (conv, own)
        assert found[conv]["repaired_sha256"] == hashlib.sha256(texts[conv].encode()).hexdigest()
    lines = defaultdict(dict)
    for r in repaired_turns(turns, repair_plans(turns)).collect():
        lines[r["conv_id"]][r["place"]] = f"{r['role']}:{r['text']}"
    assert {c: "\n".join(own[i] for i in range(1, len(own) + 1)) for c, own in lines.items()} == {
        c: t for c, t in texts.items() if t}
    assert conversation_repairs(turns.limit(0), ids.limit(0)).count() == 0


def test_a_codec_gives_back_the_memory_of_encoded_texts():
    own = byte_bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    texts = [" ".join(f"w{i}x{j}" for j in range(10_000)).encode() for i in range(25)]
    first = own.encode(texts[:1])[0].tolist()
    tracemalloc.start()
    for text in texts:
        own.encode([text])
    assert tracemalloc.get_traced_memory()[0] < 60 << 20
    own.release()
    assert tracemalloc.get_traced_memory()[0] < 5 << 20
    tracemalloc.stop()
    assert own.encode(texts[:1])[0].tolist() == first
