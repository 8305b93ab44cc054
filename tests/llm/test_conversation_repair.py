"""Conversation repair: edits against a trial of every edit string. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from rackhouse.llm import conversation_repair as cr

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit STRING, cost STRING"
EDITS = sorted("".join(e) for n in range(8) for e in itertools.product("DIKR", repeat=n))


def tried(turns):
    """The cheapest edit string, then the least, out of all up to seven edits."""
    best = None
    for audit in EDITS:
        if len(audit) - audit.count("I") != len(turns):
            continue
        cost, roles, rows = 0, "", iter(turns)
        for edit in audit:
            due = "a" if roles[-1:] == "u" else "u"
            turn = None if edit == "I" else next(rows)
            if edit in "KR" and turn.doomed:
                break
            cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + (3 if edit in "KR" and turn.cut_off else 0)
            roles += {"D": "", "K": turn and turn.initial}.get(edit, due)
        else:
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def random_turns(rng, n):
    return [cr.Turn(rng.choice("suuaat"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n)]


def mended(turns, block):
    repair, rest = cr.Repair(), list(turns)
    while len(rest) > block:
        repair.add(rest[:block])
        rest = rest[block:]
    repair.add(rest, last=True)
    return repair.result()


def test_edits_equal_a_trial_of_every_string():
    rng = random.Random(2)
    for _ in range(150):
        turns = [t._replace(cut_off=t.cut_off and not t.doomed) for t in random_turns(rng, rng.randrange(4))]
        assert mended(turns, 48) == tried(turns)


def test_blocks_give_the_edits_of_the_whole():
    rng = random.Random(6)
    for _ in range(150):
        turns = random_turns(rng, rng.randrange(14))
        assert mended(turns, 3) == mended(turns, 1) == mended(turns, 48)
    assert mended([cr.Turn("u", False, False)] * 5000, 48)[0] == 3 * 2500


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_hand_worked_conversations(spark):
    told = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),          # sound
        (2, None, "user", "First."), (2, 4, "user", "First."), (2, 5, "assistant", " \t"), (2, 9, "assistant", "No end "),
        (3, 5, None, None), (4, 1, "assistant", "Alone?"), (None, 1, "user", "Who?"), (None, 2, "assistant", "You.")]
    turns = spark.createDataFrame([(*t, None, "own") for t in told], SCHEMA)
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id BIGINT")
    rows = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_digests(turns, asked).collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        # the repeated and the blank turn go; the cut-off one stays, for 3
        2: (3, 1, 1, 1, 2, 11, "KDDK", sha("user:First.\nassistant:No end ")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Alone?")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?\nassistant:You.")),
    }


def test_repaired_turns_and_odd_tables(spark):
    rng = random.Random(9)
    told = [(i % 7, t, rng.choice(["user", "assistant", "tool", ""]), f"Said {rng.randrange(90)}{rng.choice('.!,')}", None, None)
            for i in range(40) for t in range(12)] + [(99, t, "user" if t % 2 == 0 else "assistant", "word " * 20_000 + f"{t}.", None, None) for t in range(120)]
    turns = spark.createDataFrame(told, SCHEMA)
    found = cr.audits(turns)
    roles = {}
    for r in cr.repaired(turns, found).collect():
        assert r["turn"] == len(roles.setdefault(r["conv_id"], []))
        roles[r["conv_id"]].append(r["role"][:1])
    assert len(roles) == 8 and all(re.fullmatch("(s?(ua)+)?", "".join(own)) for own in roles.values())
    assert {r["conv_id"]: r["audit"] for r in found.collect()}[99] == "K" * 120
    assert cr.audits(turns.limit(0)).count() == 0
    assert cr.repair_digests(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0
