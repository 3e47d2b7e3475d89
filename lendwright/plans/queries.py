"""The stored jobs, each run from a folder of tables into a fresh warehouse under ``spark.checkpoint.dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lendwright.features.master import build_features_from_staging
from lendwright.functions.aggregates import named, total
from lendwright.model.forest import (
    DEFAULT_FOREST_SETTINGS,
    DefaultModel,
    ForestSettings,
)
from lendwright.operators.frames import create_small_dataframe, union_all
from lendwright.plans import scoring, training
from lendwright.plans.export import SUBMISSION_FILE, export_outputs
from lendwright.plans.feature_store import (
    LABELLED_FEATURES,
    build_feature_table,
    build_new_applicant_features,
)
from lendwright.plans.full_run import FullRun
from lendwright.plans.scoring import SCORE_TABLES
from lendwright.plans.staging import (
    FILE_LOAD_SCHEMA,
    UNDECLARED_AS_STRING,
    Typing,
    stage_delivery,
    stage_file,
)
from lendwright.portfolio.queries import risk_bucket_and_expected_loss
from lendwright.quality.staged import profile_staged_columns
from lendwright.schemas import (
    APPLICANT_ID,
    BUREAU_LOANS,
    CORE_COLUMNS,
    DELIVERY_FILES,
    EXPOSURE,
    LABEL,
    LABELLED_APPLICATIONS,
    NEW_APPLICATIONS,
    PD,
    SCORECARD,
    TABLE_COLUMNS,
)
from lendwright.scratch import checkpoint, new_scratch_path
from lendwright.session import run_concurrently
from lendwright.sources.archive import Archive
from lendwright.sources.folders import open_tables, read_tables
from lendwright.sources.scorecard import (
    read_scorecard_portfolio,
    scorecard_scores,
    with_scores,
)
from lendwright.sources.submission import (
    read_submission,
    read_submission_at,
    write_submission,
)
from lendwright.sources.tables import DataFrameTables
from lendwright.sources.warehouse import Warehouse

# Returned with the scores of a full run: the most predictive external rating and a count for each history source.
RUN_REVIEW_COLUMNS = (
    "ext_rating_2",
    "bureau_num_loans",
    "bb_months_on_books",
    "prev_num_applications",
    "inst_total_installments",
    "pos_total_loans",
    "cc_total_cards",
)


def stage_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived deliveries in order, and report on each expected file and its resulting table."""
    warehouse = Warehouse.scratch(spark)
    return _stage_archive(spark, folder, lambda: warehouse)


def stage_each_delivery_alone(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery into its own empty warehouse to show which tables it cannot populate in isolation."""
    return _stage_archive(spark, folder, lambda: Warehouse.scratch(spark))


def stage_open_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery with only the core columns declared, and profile each staged column."""
    warehouse = Warehouse.scratch(spark)
    _stage_archive(spark, folder, lambda: warehouse, Typing(CORE_COLUMNS))
    return profile_staged_columns(warehouse)


def staged_bureau_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the bureau loans table with each delivery's file in order, and return its declared columns."""
    file_name = "bureau.csv"
    warehouse = Warehouse.scratch(spark)
    archive = Archive.open(open_tables(spark, folder)).named(file_name)
    for delivery_path in archive.restore(new_scratch_path(spark)).values():
        stage_file(
            f"{delivery_path}/{file_name}",
            DELIVERY_FILES[file_name],
            warehouse,
            UNDECLARED_AS_STRING,
        )
    return warehouse.read(BUREAU_LOANS).select(*TABLE_COLUMNS[BUREAU_LOANS])


def stored_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored feature table of the labelled applicants, and read it back."""
    return build_feature_table(open_tables(spark, folder), Warehouse.scratch(spark))


def train_default_model(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train and save the model; return every labelled applicant's score with the validation AUC and recall."""
    warehouse = Warehouse.scratch(spark)
    model, split_df = training.train_on_split(
        build_feature_table(open_tables(spark, folder), warehouse), settings
    )
    predictions_df = model.decide(model.score(split_df)).select(
        APPLICANT_ID, LABEL, "held_out", PD, "predicted"
    )

    def add_validation_metrics() -> DataFrame:
        scored_df = checkpoint(predictions_df)
        metrics = training.compute_validation_metrics(scored_df).asDict()
        return scored_df.withColumns(
            {name: lit(value).cast("double") for name, value in metrics.items()}
        )

    return run_concurrently(
        spark, add_validation_metrics, lambda: model.save(warehouse)
    )[0]


def train_and_submit(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train, validate and save the model, and write all scores and the submission; return every applicant's score."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    build_feature_table(tables, warehouse)
    scored_df = training.train_and_submit(tables, warehouse, settings)
    return scored_df.select(
        "dataset", APPLICANT_ID, LABEL, EXPOSURE, "held_out", *scoring.RISK_COLUMNS
    )


def labelled_scores(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Store and return the PD, risk bucket and expected loss of all labelled applicants, including the training set."""
    warehouse = Warehouse.scratch(spark)
    features_df = build_feature_table(open_tables(spark, folder), warehouse)
    model, _ = training.train_on_split(features_df, settings)
    return warehouse.replace(
        scoring.LABELLED_SCORES, scoring.build_score_table(model, features_df)
    )


def new_applicant_scores(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train and save the model, then score the new applicants with the saved model; return the stored scores."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    model, _ = training.train_on_split(build_feature_table(tables, warehouse), settings)
    model.save(warehouse)
    return scoring.score_new_applicants(tables, warehouse)


def saved_model_check(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Return each new applicant's PD before and after a save/load round trip of the model."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    model, _ = training.train_on_split(build_feature_table(tables, warehouse), settings)
    features_df, _ = run_concurrently(
        spark,
        lambda: build_new_applicant_features(tables, warehouse),
        lambda: model.save(warehouse),
    )
    baseline_df = model.score(features_df).withColumnRenamed(PD, "pd_before_saving")
    return (
        DefaultModel.load(warehouse)
        .score(baseline_df)
        .select(APPLICANT_ID, "pd_before_saving", PD)
    )


def files_to_scores_run(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Run all three stages over the archived deliveries; return the new applicants' scores and history counts."""
    deliveries = Archive.open(open_tables(spark, folder)).restore(
        new_scratch_path(spark)
    )
    warehouse = Warehouse.scratch(spark)
    FullRun(
        "archive", list(deliveries.values()), settings, typing=UNDECLARED_AS_STRING
    ).execute(warehouse)
    new_applicants_df = warehouse.read(training.SCORED_APPLICANTS).filter(
        col("dataset") == "test"
    )
    return new_applicants_df.select(
        APPLICANT_ID, EXPOSURE, *RUN_REVIEW_COLUMNS, *scoring.RISK_COLUMNS
    )


def scorecard_submission(
    spark: SparkSession, folder: str, single_file: bool = False
) -> DataFrame:
    """Export every new applicant's scorecard PD as a submission, and read the export back."""
    warehouse = Warehouse.scratch(spark)
    write_submission(_get_submission_scores(spark, folder), warehouse, single_file)
    return read_submission(warehouse)


def publish_named_outputs(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Publish the features and scorecard scores under fixed names; return control totals for each output."""
    output_folder = output_folder or new_scratch_path(spark)
    risk_df = risk_bucket_and_expected_loss(spark, folder)
    outputs = {
        name: risk_df.filter(col("dataset") == dataset).drop("dataset")
        for dataset, name in SCORE_TABLES.items()
    }
    outputs[LABELLED_FEATURES] = build_features_from_staging(
        open_tables(spark, folder), LABELLED_APPLICATIONS
    )
    export_outputs(
        DataFrameTables(spark, outputs),
        output_folder,
        submitted=_get_submission_scores(spark, folder),
    )
    control_totals = [
        _compute_control_totals(
            LABELLED_FEATURES, spark.table(LABELLED_FEATURES), EXPOSURE
        ),
        *(
            _compute_control_totals(name, spark.table(name), "expected_loss")
            for name in SCORE_TABLES.values()
        ),
        _compute_control_totals(
            SUBMISSION_FILE,
            read_submission_at(spark, f"{output_folder}/{SUBMISSION_FILE}"),
            LABEL,
        ),
    ]
    return union_all(control_totals)


def _get_submission_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the scorecard, since a submission must list every new applicant. Unmatched applicants get a NULL PD."""
    applications_df, scorecard_df = read_tables(
        spark, folder, NEW_APPLICATIONS, SCORECARD
    )
    return with_scores(applications_df, scorecard_scores(scorecard_df), "left")


def _compute_control_totals(name: str, df: DataFrame, control_column: str) -> DataFrame:
    agg_exprs = named(
        output_name=lit(name),
        output_rows=count("*"),
        output_columns=lit(len(df.columns)).cast("bigint"),
        control_values=count(control_column),
        control_total=total(control_column),
    )
    return df.agg(*agg_exprs)


def _stage_archive(
    spark: SparkSession,
    folder: str,
    get_warehouse: Callable[[], Warehouse],
    schema_policy: Typing = UNDECLARED_AS_STRING,
) -> DataFrame:
    load_results = [
        (delivery, *result)
        for delivery, path in Archive.open(open_tables(spark, folder))
        .restore(new_scratch_path(spark))
        .items()
        for result in stage_delivery(path, get_warehouse(), schema_policy)
    ]
    return create_small_dataframe(
        spark, load_results, f"delivery bigint, {FILE_LOAD_SCHEMA}"
    )
