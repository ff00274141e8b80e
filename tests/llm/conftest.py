import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "key string, start string, bits string, rank int")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, copies, repeated words, a long text, and columns named like inner ones."""
    prose = "the quick brown fox jumps over the lazy dog while the small grey cat sleeps near the warm kitchen stove "
    texts = [None, "", "   \n\t", "Hello", "hello", "Ünïcödé wörds ünd mehr", "12345 !!! 678", prose * 3, prose * 3,
             prose * 3 + "extra", "x " + prose * 2, "word " * 400, "word " * 400, prose * 900,
             "a  b \n c   d  ", "tail space "]
    rows = [(i, t, ("en", "de", None)[i % 3], ("s1", None)[i % 5 == 4], None, "k", "s", "b", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
