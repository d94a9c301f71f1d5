import pytest
import tiktoken

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from trunkline.llm.bpe import SPLIT_PATTERN, Tokenizer, read_ranks

# Names that collide with the operators' output and temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = tuple(
    "record document Place _place _salt cuts share before redraws new_text count a.b".split()
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents.

    Covers nulls in every document column, empty and very long texts, a duplicate row, a duplicate id
    and conflicting column names.
    """
    rows = [
        (doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, "twice the same row", "en", "web", 18)] * 2
    rows += [
        (20, "another text under that id", None, None, 0),
        (None, "a text without any id", "de", "books", 21),
    ]
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(
        [row + CONFLICTING_COLUMN_NAMES for row in rows],
        f"{DOCUMENTS_SCHEMA}, {extra_columns_ddl}",
    ).checkpoint()


@pytest.fixture(scope="session")
def keeps_other_columns():
    """Return a function that asserts the conflicting columns of ``odd_docs`` are unchanged in a result."""

    def assert_columns_preserved(result_df):
        values = (
            result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
            .distinct()
            .collect()
        )
        assert [tuple(row) for row in values] == [CONFLICTING_COLUMN_NAMES]

    return assert_columns_preserved


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Path to a sample corpus of 1,000 documents with labels and embeddings."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def tiktoken_encoding():
    """Independent reference encoder built from the same vocabulary."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
