import pytest

DOCUMENTS = "doc_id long, text string, score double, tokens string, keys string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: NULLs, empty and repeated texts, a long text
    and extra columns whose names the operators use themselves."""
    long_text = " ".join(f"word{i % 977}" for i in range(30000))
    texts = [None, "", "  \n ", "one", "Two words.", "a b c d e f g h i j k l m n o p q r s t u v",
             "a b c d e f g h i j k l m n o p q r s t u v", long_text, "É İ Σ 日本 <|endoftext|> x\x1cy"]
    rows = [(i, t, 0.5, "x", "y") for i, t in enumerate(texts)] + [(None, "no id here", 1.0, "", "")]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
