"""Conversation repair against a search over all edits. The faulty conversations are made up for these tests."""

import hashlib
import itertools
import random
import re

from feedstar.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string, repeated string, audit int"
SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        found.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Try every edit of every turn, with at most one insertion before each and two at the end."""
    best = None
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "R", "IK", "IR"] for f in faults(rows)], ["", "I", "II"]):
        audit = "".join(edits)
        cost = audit.count("R") + 2 * audit.count("D") + 5 * audit.count("I")
        cost += sum(5 for e, f in zip(edits, faults(rows), strict=False) if f == "truncated" and e != "D")
        if best and (cost, audit) >= best[:2]:
            continue
        for made in itertools.product(["user", "assistant"], repeat=audit.count("R") + audit.count("I")):
            new, turns, out = iter(made), iter(rows), []
            for e in audit:
                role, text = next(turns) if e != "I" else ("", "")
                if e != "D":
                    out.append((role if e == "K" else next(new), text))
            if all(r for r, _ in out) and SOUND.fullmatch("".join(r[0] for r, _ in out)):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in out))
                break
    return best


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "So", "", " \n", None, "Why? ", "Ünd."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conv in range(60):
        for k in range(rng.randint(1, 5)):
            rows.append((conv, rng.choice([k, k, k + 3, None]), rng.choice(roles), rng.choice(texts), "x", 1))
    turns = spark.createDataFrame(rows, TURNS)
    found = cr.repair_conversations(turns)
    got = {r.conv_id: r for r in found.collect()}
    mended = {}
    for r in cr.repaired_turns(turns, found).orderBy("conv_id", "turn").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv in range(60):
        mine = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        pairs = [(r[2], r[3]) for r in mine]
        cost, audit, text = cheapest(pairs)
        r, f = got[conv], faults(pairs)
        numbers = {m[1] for m in mine} - {None}
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), pairs
        assert "\n".join(mended.get(conv, [])) == text
        assert [r.blank, r.duplicate, r.truncated] == [f.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum((a[0] or "")[:1] + (b[0] or "")[:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(pairs))


def test_giant_conversation_goes_to_a_file(spark, monkeypatch):
    monkeypatch.setattr(cr, "IN_MEMORY", 1000)
    monkeypatch.setattr(cr, "BLOCK", 400)
    repair = cr.Repair(1, {})
    for k in range(5000):
        repair.add(k, "user" if k % 2 == 0 else "assistant", f"{k}.", False)
    repair.add(5000, "user", "Last.", False)
    result = repair.result()
    assert result[8] == "K" * 5000 + "D" and result[7] == 2


def test_null_conversation_and_no_rows(spark):
    rows = [(None, 0, "user", "Hi.", "x", 1), (None, 1, "assistant", "a" * 1_000_000 + ".", "x", 1)]
    r = cr.repair_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert (r.conv_id, r.audit, r.cost) == (None, "KK", 0)
    assert cr.repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
