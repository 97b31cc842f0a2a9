"""Small made-up texts for the tests: random words, with copies, edits and odd rows."""

import random

SCHEMA = "doc_id long, text string"
ODD = [(5000, None), (5001, ""), (5002, "a b"), (5003, "A  b"), (5004, " \n "), (5005, "xyz " * 3000)]


def documents(seed=5, n=120):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    base = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(5, 120))) for _ in range(25)]
    rows = []
    for i in range(n):
        text, kind = rnd.choice(base), rnd.random()
        if kind < 0.3:
            text = text[rnd.randrange(30):] + " " + rnd.choice(base)
        elif kind < 0.5:
            text = text + "\n é " + text
        elif kind < 0.75:
            parts = text.split()
            parts[rnd.randrange(len(parts))] = "X"
            text = " ".join(parts)
        rows.append((i * 7 % 1009, text))
    return rows + ODD + [(None, base[0]), rows[3], rows[3]]


def as_rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)
