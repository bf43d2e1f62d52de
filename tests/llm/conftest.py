import pytest

# Made up for the tests: rows with nulls, an empty text, only white space, copies, a repeated row,
# one very long text, and columns named like those that the operators add.
ODD_TEXTS = [
    (1, "one two three four five six seven eight nine ten", "a", "web"),
    (2, "one two three four five six seven eight nine ten", None, "web"),
    (2, "one two three four five six seven eight nine ten", None, "web"),
    (3, None, "b", None),
    (4, "", "b", "web"),
    (5, " \t\n ", None, ""),
    (6, "é 日本 <|endoftext|> ünïcode\x00 end", "c", "web"),
    (7, "word " * 30_000, "a", "web"),
    (None, "a row without an id that is long enough to share a passage with the others, and does so", "a", "web"),
    (8, "a row without an id that is long enough to share a passage with the others, and does so", "a", None),
]
SCHEMA = "doc_id bigint, text string, mix string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(*row, 7, "kept") for row in ODD_TEXTS]
    return spark.createDataFrame(rows, f"{SCHEMA}, place int, repeats string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], f"{SCHEMA}, place int, repeats string")
