import pytest

WORDS = [f"w{i}" for i in range(400)]


def passage(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 7 + i * i) % 400] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents made up for the tests: copies, near copies, shared passages and odd rows."""
    texts = [passage(i, 60 + i) for i in range(12)]
    texts += [texts[3], texts[4].upper(), texts[5] + " one more end", texts[6].replace("w9", "w8", 1)]
    texts += [None, "", " \n\t ", "a", "a b", "é" * 80, "x " + "é" * 80, "again and " * 60, "\n".join([passage(2, 50)] * 3)]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, t) for i, t in enumerate(texts)]
    # A repeated row, a row without id, and columns named like those that operators add or use inside.
    rows += [rows[7], (None, texts[1], None, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(3)
