import os

import pytest

from bazaar.llm.texts import read_ranks


@pytest.fixture(scope="session")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def ranks(ranks_file):
    return read_ranks(ranks_file)


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts; ids count from 0, ``mark`` is a column that
    operators use themselves."""
    def build(texts, **more):
        rows = [(i, text, "en", "made up", len(text or ""), 7) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mark int").repartition(3)

    return build
