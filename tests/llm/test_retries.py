"""Check that multi-stage operators return the same rows when every input task is retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from dealtrail.llm.language_model import score_texts
from dealtrail.llm.mixing import MixConfig, mix_sources
from dealtrail.llm.near_duplicates import find_near_duplicates
from dealtrail.llm.queries import build_default_weights
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose

OPERATORS = {
    "language_model": lambda docs: score_texts(docs, col("doc_id") > 9, order=2).scores,
    "near_duplicates": find_near_duplicates,
    "mixing": lambda docs: mix_sources(
        docs, build_default_weights(docs), MixConfig(block_words=8)
    ).usage(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    texts = [
        " ".join(prose(random.Random(n % 20), 40 + n // 20, 50)) for n in range(60)
    ]
    docs = documents(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)]
    ).coalesce(2)
    flaky_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert_same_rows(OPERATORS[name](flaky_df), OPERATORS[name](docs))
