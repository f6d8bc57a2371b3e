import random

import pytest

SCHEMA = "doc_id long, text string, id long, row string, score double, matches string, marks0 int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: near and exact copies, shared passages, nulls, blanks and a very long one."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 90)) + "\n" + sentence(rng, rng.randint(5, 60)) for _ in range(40)]
    passage = sentence(rng, 60)
    out: list[str | None] = [None, "", " \n\t ", "é", None, "one", "One  one", "<|endoftext|>", "ünï cödé " * 60]
    out += base + base[:6] + [b.replace(" ", "  ") for b in base[3:8]]
    out += [b + " tail" for b in base[8:12]] + [f"{b} {passage} {b[:30]}" for b in base[12:20]]
    out += [sentence(rng, 30_000), "repeat me " * 5_000, "x" * 3_000_000]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, nulls elsewhere, and columns named like the operators' own."""
    rows = [(i, t, None, "row", None, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
