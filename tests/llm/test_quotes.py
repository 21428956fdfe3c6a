"""Made-up mails that quote each other; who answers whom is known from how they are built."""

import random

from tillflow.llm.quotes import link_quotes


def test_reply_trees_are_found_again(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(7))
    mails, parents, starts = {}, {}, {}
    for i in range(120):
        parent = rng.choice([None, *range(max(0, i - 30), i)]) if i else None
        own = [sentence() for _ in range(rng.choice([1, 2, 3]))]
        lines = []
        if parent is not None:
            lines = ["> " + line for line in mails[parent][0] + mails[parent][1]]
            if rng.random() < 0.3:  # only one line of the answered mail, in other case and spacing
                lines = [">  " + rng.choice(mails[parent][1]).upper()]
        mails[i] = lines, own
        parents[i], starts[i] = parent, i if parent is None else starts[parent]
    rows = [(i, i, "\n".join(lines + own), "x") for i, (lines, own) in mails.items()]
    rows += [(900, None, None, "x"), (901, 200, "", "x"), (902, 201, "> never written by anyone here", "x"), (903, 202, "long " * 200_000, "x"), rows[4]]
    frame = spark.createDataFrame(rows, "message_id long, sent long, text string, conversation_id string")
    found = link_quotes(frame).collect()
    assert {r.message_id: r.parent_id for r in found} == parents | dict.fromkeys(range(900, 904))
    assert {r.message_id: r.conversation_id for r in found} == starts | {i: i for i in range(900, 904)}
    assert len(found) == len(mails) + 4
    assert all(r.text == "\n".join(mails[r.message_id][1]) for r in found if r.message_id < 900)
    seen = set()
    for r in found:  # in reply order
        assert r.parent_id is None or r.parent_id in seen
        seen.add(r.message_id)
    assert link_quotes(frame.limit(0)).collect() == []
