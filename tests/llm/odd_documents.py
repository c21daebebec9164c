"""Small document tables with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, kept string, score string, block string"


def rows(seed: int = 7, count: int = 60) -> list[tuple]:
    """Short prose with copies, near copies, shared passages, and odd rows; extra columns have clashing names."""
    rnd = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "é", "ru", "漢") for b in ("n", "ter", "so", "ß", "du", "pal")]
    shared = " ".join(rnd.choice(words) for _ in range(70))
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 160))) for _ in range(count)]
    texts[5], texts[6] = texts[4], texts[4] + " end"
    texts[7] += "\n" + shared + "\n" + texts[8][:80]
    texts[9] = shared + texts[9]
    texts[10] = ("ab " * 150) + "x"
    texts += [None, "", " \n\t ", "one", "A B  c\nA B  c", "😀" * 300, "long " * 5000]
    found = [(n, t, "a", None, "b") for n, t in enumerate(texts)]
    return found + [found[3], (None, texts[2], None, None, None)]


def table(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
