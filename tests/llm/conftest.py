import pytest

from tests.llm import corpus
from tripleloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpus.documents(spark, odd_rows)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(end_id=1)
