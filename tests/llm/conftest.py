"""Small corpora, made up for the tests, with nulls, empty and very long texts, copies and clashing extra columns."""

from __future__ import annotations

import random

import pytest

WORDS = "stone river amber quiet lantern orchard velvet thunder pebble harvest meadow copper saddle winter marble".split()


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))

    base, shared = prose(120), prose(60)
    near = base.split()
    near[50] = "changed"
    return {
        1: base, 2: base, 3: base.replace(" ", " \t\n", 5), 4: " ".join(near), 5: None, 6: "", 7: " \t ", 8: "two words", 9: "Two  words",
        10: prose(40) + " " + shared + " " + prose(30), 11: shared + "\n" + prose(20), 12: "é" * 300, 13: "x" + "é" * 250,
        14: prose(6000), 15: prose(3), 16: "ÄB ab" + " " + "c", 17: prose(150), 18: "a" * 199,
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents; the extra columns have names that the operators use themselves."""
    rows = [(i, t, "x", 7, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, component_id int, keep_id long").repartition(3)
