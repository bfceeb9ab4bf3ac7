import os

import pytest
from tokenizers import Tokenizer

from deedflow.llm.queries import load_default_vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_folders(spark, tmp_path_factory):
    root = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "odd": corpora.write_tables(
            tmp_path_factory.mktemp("odd"), corpora.make_edge_case_tables()
        ),
        "empty": corpora.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, corpus_folders):
    """Parametrize over a sample corpus, edge-case rows (with small-data optimizations disabled) and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("as_on_a_cluster")
    return corpus_folders[request.param]


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
