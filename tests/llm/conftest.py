import os

import pyarrow.parquet as pq
import pytest
import sentencepiece

from sessionmill.llm.piece_model import DEFAULT_MODEL_FILE


@pytest.fixture(scope="session")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="session")
def corpus_texts(medium_dir):
    return pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
