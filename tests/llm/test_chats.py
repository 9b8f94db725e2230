"""Formatting and repairing conversations, against direct versions."""

import hashlib
import itertools
import random
import re

import numpy as np

from flowscope.llm import chats
from flowscope.llm.pieces import PieceTexts, default_model, read_vocabulary
from flowscope.llm.turn_repair import COSTS, repair_conversations, summarise_repairs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Chat turns made up for the test; some hold the template's own control strings.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi <|end|> there"), (1, 2, "assistant", "<\\|turn|>ok<"), (1, 3, "user", "|"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 2, "assistant", "a<\\"), (2, 3, "assistant", "|b é\U0001f600"),
    (3, None, None, "no number"), (3, 5, "assistant", "  "), (4, 0, "assistant", "x" * 3000), (4, 0, "assistant", "x" * 3000),
    (5, 0, "user", "\n\n<|says|>"), (5, 1, "assistant", "\\\\<\\\\\\|"), (None, 0, "user", "belongs to nothing"),
]


def test_formatted_conversations_read_back(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, learned string")
    formatted = chats.format_conversations(turns, default_model())
    rows = sorted(formatted.collect(), key=lambda r: (r.conv_id, r.part))
    texts = PieceTexts(read_vocabulary(default_model()))
    for r in rows:
        assert texts.join(np.frombuffer(r.tokens, "<i4")).decode() == r.text
        assert len(r.learned) * 4 == len(r.tokens)
    got = {r.conv_id: r for r in chats.summarise_conversations(formatted, default_model()).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, r in got.items():
        own = [t for t in TURNS if t[0] == conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own))
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
        assert r.formatted_chars == sum(len(p.text) for p in rows if p.conv_id == conv)


def test_long_conversation_is_formatted_in_parts(spark):
    # More text than one part holds, in turns made up for the test.
    turns = spark.range(4000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, repeat(' word', 150)) text")
    formatted = chats.format_conversations(turns, default_model())
    assert formatted.count() > 1
    got = chats.summarise_conversations(formatted, default_model()).collect()
    texts = [f"{i}{' word' * 150}" for i in range(4000)]
    assert len(got) == 1 and got[0].n_turns == 4000
    assert got[0].loss_sha256 == sha("".join(texts[1::2]))
    assert got[0].turns_sha256 == sha("".join(f"{('user', 'assistant')[i % 2]}\n{t}\n" for i, t in enumerate(texts)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chats.summarise_conversations(chats.format_conversations(none, default_model()), default_model()).count() == 0
    assert summarise_repairs(repair_conversations(none)).count() == 0


def cheapest(turns):
    """Try every list of edits by growing cost, over the states of the role grammar."""
    best = {(0, ""): (0, "")}  # turns read and last role: cost and edits
    for _ in range(3 * len(turns) + 3):
        for (i, last), (cost, edits) in list(best.items()):
            following = "a" if last == "u" else "u"
            options = [("I", i, following, COSTS["I"])]
            if i < len(turns):
                role, fault = turns[i]
                cut = 3 if fault == "truncated" else 0
                options.append(("D", i + 1, last, COSTS["D"]))
                if fault not in ("blank", "duplicate"):
                    options.append(("R", i + 1, following, COSTS["R"] + cut))
                    if role[:1] == following or (role[:1] == "s" and not last):
                        options.append(("K", i + 1, role[:1], cut))
            for edit, at, role, more in options:
                found = (cost + more, edits + edit)
                if found < best.get((at, role), (10**9, "")):
                    best[at, role] = found
    return min(best[len(turns), last] for last in ("", "a") if (len(turns), last) in best)


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    rows = []
    texts = ["Yes.", "No!", "What?", "cut off", " \t", "", "Fine. "]  # made up for the test
    for conv in range(300):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 40])):
            role = rng.choice(["user", "assistant", "system", "tool"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, f"{turn if rng.random() < 0.9 else ''}{rng.choice(texts)}"))
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv, own in itertools.groupby(rows, lambda r: r[0]):
        own, seen, turns = list(own), set(), []
        for _, _, role, text in own:
            ink = text.strip(" \t\n\v\f\r")
            turns.append((role, "blank" if not ink else "duplicate" if (role, text) in seen
                          else None if ink[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        r = got[conv]
        assert (r.cost, r.audit) == cheapest(turns), turns
        for fault in ("blank", "duplicate", "truncated"):
            assert r[fault] == sum(f == fault for _, f in turns)
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        kept, last, at = [], "", 0
        for edit in r.audit:
            if edit == "D":
                at += 1
                continue
            role = own[at][2] if edit == "K" else "assistant" if last == "user" else "user"
            kept.append(f"{role}:{own[at][3] if edit != 'I' else ''}")
            last, at = role, at + (edit != "I")
        assert r.repaired_sha256 == sha("\n".join(kept))
        assert re.fullmatch("(s?(ua)+)?", "".join(k[0] for k in kept))


def test_repair_of_odd_turns(spark):
    # A repeated row, a missing number and nulls, made up for the test.
    rows = [(1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "No"), (1, None, None, None), (2, None, "user", "A?")]
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (3, 1, 1, 1, 2)
    assert (got[1].audit, got[1].cost) == ("DKDK", 11)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "KI", 3)
