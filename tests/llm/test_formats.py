"""Chat windows read back, and the source mix against its targets."""

import hashlib
import random
from collections import defaultdict

from shelfmetrics.llm.chat import conversation_digest
from shelfmetrics.llm.mixing import mix
from tests.llm.corpus import documents, prose


def test_conversations_survive_formatting(spark):
    rng = random.Random(10)
    # made-up turns, some of which imitate the marks of the format
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "", None, "a\n\nb\\", "<|"]
    rows = []
    for conv in range(12):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randint(1, 12)
        rows += [(conv, turn, role, rng.choice([*odd, prose(rng, rng.randint(1, 900))])) for turn, role in enumerate(roles)]
    found = {r.conv_id: r for r in conversation_digest(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    turns = defaultdict(list)
    for conv, _, role, text in rows:
        turns[conv].append((role, text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, said in turns.items():
        loss = "".join(text for role, text in said if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    assert max(r.n_windows for r in found.values()) > 1


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(11)
    docs = documents(spark, [prose(rng, rng.randint(5, 60)) for _ in range(3000)] + [None, ""])
    rows, again = mix(docs).collect(), mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
