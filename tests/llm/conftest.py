import pytest

PARAGRAPH = ("one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
             "seventeen eighteen nineteen twenty twentyone twentytwo")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and repeated rows, ties, and a column named like an output."""
    rows = [
        (1, "alpha beta " + PARAGRAPH + " gamma", "x", 7), (2, PARAGRAPH + " delta", "x", 7), (3, None, "x", 7), (4, "", None, None),
        (5, " \n\t ", "x", 7), (6, "short text", "x", 7), (6, "short text", "x", 7), (None, "text without an id", "x", 7),
        (8, "word " * 5000, "x", 7), (9, "Short  TEXT", "x", 7), (10, PARAGRAPH + " delta", "x", 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score long")
