"""Check that results and row counts are unchanged when tasks fail after emitting rows and retry."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows, rows
from tradeassay.operators import distribution, scoring, transfers
from tradeassay.scaling.staging import materialize
from tradeassay.sources.files import read_table


def inject_task_failures(df):
    """Return the same rows, failing each task's first attempt after it has emitted all of them."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


def test_row_count_excludes_failed_task_attempts(spark):
    staged = materialize(inject_task_failures(spark.range(30_000, numPartitions=2)))
    assert staged.rows == staged.frame.count() == 30_000


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("ledger", scoring.score),
        ("ledger", distribution.low_value_shares),
        ("transfers", transfers.daily_assessments),
    ],
)
def test_retries_with_hot_keys_do_not_drop_or_duplicate_rows(
    spark, odd_data, as_if_huge, table, operator
):
    source_df = read_table(spark, odd_data, table)
    assert_same_rows(
        rows(operator(inject_task_failures(source_df))), rows(operator(source_df))
    )
