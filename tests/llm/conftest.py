import random

import pytest

WORDS = "the of and river stone light under walking green seven market quiet paper north".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.2) for _ in range(words))


#: Names that operators use for their own columns.
CLASHING = "score string, kept string, part string, doc string, block string, others string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated values, ties, a long text and clashing column names."""
    long_text = " ".join(prose(i) for i in range(2000))
    texts = [None, "", " \n", "x", prose(1), prose(1), prose(2) + "  ", prose(2), long_text, "😀é\tÀ\x00"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(None, prose(3)), (None, None), (4, prose(1)), (4, prose(4))]
    return spark.createDataFrame(
        [(i, t, None, None, len(t or ""), *["own"] * 6) for i, t in rows],
        f"doc_id bigint, text string, lang string, source string, n_chars bigint, {CLASHING}",
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
