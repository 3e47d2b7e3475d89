import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendwright import schemas
from lendwright.features import sql as features_sql
from lendwright.model.forest import ForestSettings
from lendwright.plans.feature_store import build_feature_table
from lendwright.plans.queries import new_applicant_scores
from lendwright.plans.training import train_on_split
from lendwright.portfolio import sql as portfolio_sql
from lendwright.session import map_concurrently
from lendwright.sources.quarantine import get_quarantine_table_name
from lendwright.sources.sql import CSV_REJECTED_LINES
from lendwright.sources.tables import ParquetFolder
from lendwright.sources.warehouse import Warehouse
from lendwright.streaming import features, queries, scoring, sql
from lendwright.streaming.feeds import FEEDS, STAGED_PAYMENTS
from lendwright.streaming.queries import run_available_now
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    query_name,
    run_sql,
)

SMALL_FOREST = ForestSettings(trees=8, max_depth=4)

# Maps each sink table to its streaming source and the SQL for its expected final contents.
STREAMS = {
    STAGED_PAYMENTS: (schemas.ARCHIVED_LINES, sql.STAGED_PAYMENT_LINES),
    features.INSTALLMENT_FEATURES: (
        schemas.PAYMENTS,
        features_sql.INSTALLMENT_FEATURES,
    ),
    features.BUREAU_BALANCE_FEATURES: (
        schemas.BUREAU_MONTHS,
        features_sql.BUREAU_BALANCE_FEATURES,
    ),
    features.POS_LOAN_FEATURES: (schemas.POS_MONTHS, features_sql.POS_LOAN_FEATURES),
    scoring.RISK_BUCKET_TOTALS: (schemas.SCORECARD, portfolio_sql.RISK_BUCKET_TOTALS),
}


class StreamingSourceFixture:
    """A folder of edge-case tables, one of which arrives as three files with rows out of event-time order."""

    def __init__(self, folder: Path, source_table: str) -> None:
        self.folder = str(folder)
        self.streamed = source_table
        tables = build_edge_case_tables()
        rows = tables.pop(source_table)
        self.pending = [rows[start::3] for start in range(3)]
        (folder / f"{source_table}.parquet").mkdir(parents=True)
        for name, static_rows in tables.items():
            pq.write_table(
                build_arrow_table(name, static_rows), folder / f"{name}.parquet"
            )

    def deliver_next(self) -> None:
        path = f"{self.folder}/{self.streamed}.parquet/part-{len(self.pending)}.parquet"
        pq.write_table(build_arrow_table(self.streamed, self.pending.pop()), path)


def delete_last_checkpoint_commit(warehouse: Warehouse, table: str) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so the last batch is replayed."""
    commits_dir = Path(warehouse.path(f"{table}/checkpoint/commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stream_stage_payments, sql.STAGED_PAYMENT_LINES),
        (queries.stream_installment_features, features_sql.INSTALLMENT_FEATURES),
        (queries.stream_bureau_balance_features, features_sql.BUREAU_BALANCE_FEATURES),
        (queries.stream_pos_loan_features, features_sql.POS_LOAN_FEATURES),
        (queries.stream_risk_bucket_totals, portfolio_sql.RISK_BUCKET_TOTALS),
    ],
    ids=query_name,
)
def test_matches_sql(spark, sample_folder, query, statement):
    assert_matches_sql(query, statement, spark, sample_folder)


@pytest.mark.parametrize("table", STREAMS)
def test_output_is_exactly_once_across_restarts_and_batch_replay(
    odd_folder, warehouse, tmp_path, table
):
    source_table, statement = STREAMS[table]
    source = StreamingSourceFixture(tmp_path / "input", source_table)
    assert (
        run_available_now(table, source.folder, warehouse).columns
        == run_sql(statement, odd_folder).column_names
    )
    for batch_index in range(3):
        source.deliver_next()
        result_df = run_available_now(table, source.folder, warehouse)
        if batch_index == 1:
            delete_last_checkpoint_commit(warehouse, table)
    assert_same_rows(result_df, run_sql(statement, odd_folder))


def test_recovers_from_failure_between_loan_totals_and_applicant_upsert(
    odd_folder, warehouse, tmp_path, monkeypatch
):
    table = features.INSTALLMENT_FEATURES
    original_upsert = Warehouse.upsert

    def fail_applicant_upsert(self, name, changes, key):
        if name == table:
            raise InterruptedError
        return original_upsert(self, name, changes, key)

    source = StreamingSourceFixture(tmp_path / "input", schemas.PAYMENTS)
    source.deliver_next()
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Warehouse, "upsert", fail_applicant_upsert)
        run_available_now(table, source.folder, warehouse)
    source.deliver_next()
    source.deliver_next()
    result_df = run_available_now(table, source.folder, warehouse)
    assert_same_rows(result_df, run_sql(features_sql.INSTALLMENT_FEATURES, odd_folder))


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, odd_folder, warehouse, tmp_path
):
    table = features.BUREAU_BALANCE_FEATURES
    source = StreamingSourceFixture(tmp_path / "input", schemas.BUREAU_MONTHS)
    while source.pending:
        source.deliver_next()
    stream = FEEDS[table](
        ParquetFolder(spark, source.folder, bytes_per_batch=1), warehouse, None
    )
    stream.awaitTermination()
    assert len(stream.recentProgress) == 3
    assert_same_rows(
        warehouse.read(table), run_sql(features_sql.BUREAU_BALANCE_FEATURES, odd_folder)
    )


def count_shuffle_records_written(spark) -> int:
    """Return the cumulative number of shuffle records written by all tasks in this session."""
    context = spark.sparkContext._jsc.sc()
    (executor_metrics,) = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        context.env().metricsSystem().getSourcesByName("executor")
    )
    return executor_metrics.metricRegistry().counter("shuffleRecordsWritten").getCount()


@pytest.mark.parametrize(
    "table",
    [
        features.INSTALLMENT_FEATURES,
        scoring.RISK_BUCKET_TOTALS,
        scoring.STREAMED_SCORES,
    ],
)
def test_subsequent_batch_does_not_sample_or_shuffle_static_tables(
    spark, warehouse, tmp_path, table, request
):
    source = StreamingSourceFixture(
        tmp_path / "input", STREAMS.get(table, [schemas.NEW_APPLICATIONS])[0]
    )
    for name in (schemas.PREVIOUS_APPLICATIONS, schemas.LABELLED_APPLICATIONS):
        unmatched_rows = [(key, key) for key in range(1000, 21_000)]
        pq.write_table(
            build_arrow_table(name, build_edge_case_tables()[name] + unmatched_rows),
            f"{source.folder}/{name}.parquet",
        )
    tables = ParquetFolder(spark, source.folder)
    if table == scoring.STREAMED_SCORES:
        train_on_split(build_feature_table(tables, warehouse), SMALL_FOREST)[0].save(
            warehouse
        )

    # From here on, broadcast joins are disabled and hot key detection would shuffle every key.
    request.getfixturevalue("as_if_large")
    stream = FEEDS[table](tables, warehouse, "100 milliseconds")
    try:
        for _ in range(2):
            shuffle_records_before = count_shuffle_records_written(spark)
            source.deliver_next()
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert 0 < count_shuffle_records_written(spark) - shuffle_records_before < 2000


def test_concurrent_streams_all_use_rocksdb_state_store(spark, odd_folder, tmp_path):
    def run_stream(index: int) -> str:
        time.sleep(index / 20)
        warehouse = Warehouse(spark, str(tmp_path / str(index)))
        stream = FEEDS[features.POS_LOAN_FEATURES](
            ParquetFolder(spark, odd_folder), warehouse, None
        )
        stream.awaitTermination()
        return stream.lastProgress.json

    assert all(
        "rocksdb" in progress
        for progress in map_concurrently(spark, run_stream, range(4))
    )


def test_running_stream_keeps_sink_table_up_to_date(
    spark, odd_folder, warehouse, tmp_path
):
    table = features.POS_LOAN_FEATURES
    source = StreamingSourceFixture(tmp_path / "input", schemas.POS_MONTHS)
    original_conf = spark.conf.getAll
    stream = FEEDS[table](
        ParquetFolder(spark, source.folder), warehouse, "100 milliseconds"
    )
    try:
        while source.pending:
            source.deliver_next()
            stream.processAllAvailable()
        assert_same_rows(
            warehouse.read(table), run_sql(features_sql.POS_LOAN_FEATURES, odd_folder)
        )
    finally:
        stream.stop()
    assert spark.conf.getAll == original_conf


def test_stream_quarantines_malformed_lines(odd_folder, warehouse):
    run_available_now(STAGED_PAYMENTS, odd_folder, warehouse)
    rejected_sql = f"SELECT * EXCLUDE (file_name) FROM ({CSV_REJECTED_LINES}) WHERE file_name = 'installments_payments.csv'"
    assert_same_rows(
        warehouse.read(get_quarantine_table_name(STAGED_PAYMENTS)),
        run_sql(rejected_sql, odd_folder),
    )


def test_streaming_scores_match_batch_scores(spark, odd_folder, warehouse, tmp_path):
    model, _ = train_on_split(
        build_feature_table(ParquetFolder(spark, odd_folder), warehouse), SMALL_FOREST
    )
    model.save(warehouse)
    source = StreamingSourceFixture(tmp_path / "input", schemas.NEW_APPLICATIONS)
    while source.pending:
        source.deliver_next()
        result_df = run_available_now(scoring.STREAMED_SCORES, source.folder, warehouse)
        delete_last_checkpoint_commit(warehouse, scoring.STREAMED_SCORES)
    assert_same_rows(
        result_df.drop("amt_credit"),
        new_applicant_scores(spark, odd_folder, SMALL_FOREST),
    )
    assert_same_rows(
        result_df, queries.stream_score_applications(spark, odd_folder, SMALL_FOREST)
    )
