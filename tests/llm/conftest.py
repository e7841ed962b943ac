from __future__ import annotations

import pytest

from trailhouse.llm.lattice import SubwordModel
from trailhouse.llm.queries import RANKS_FILE, SUBWORD_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks_file() -> str:
    return get_tokenizer_path(RANKS_FILE)


@pytest.fixture(scope="session")
def subword_model() -> SubwordModel:
    return SubwordModel.from_file(get_tokenizer_path(SUBWORD_FILE))
