"""Check that every corpus job has a scalable query plan and tolerates invalid UTF-8."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import write_corpus
from tillwake.llm.corpus import read_corpus_table
from tillwake.llm.queries import JOBS

JOBS_BY_NAME = {job.__name__: job for job in JOBS}


@pytest.fixture(scope="module")
def damaged_corpus(spark, test_data, tmp_path_factory):
    """Every text is corrupted on purpose, by bytes that are not UTF-8."""
    invalid_utf8 = F.unhex(F.lit("FFC3")).cast("string")
    tables = {}
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        df = read_corpus_table(spark, str(test_data / "sf0.001"), name)
        text_columns = {"text", "html"} & set(df.columns)
        tables[name] = df.withColumns(
            {column: F.concat(column, invalid_utf8) for column in text_columns}
        )
    return write_corpus(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.mark.parametrize("name", JOBS_BY_NAME)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(
    side_by_side, damaged_corpus, name
):
    def run_and_get_plan(spark, job):
        result = JOBS_BY_NAME[job](spark, damaged_corpus)
        result.write.format("noop").mode("append").save()
        return result._jdf.queryExecution().executedPlan().toString()

    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        side_by_side(run_and_get_plan),
    )
