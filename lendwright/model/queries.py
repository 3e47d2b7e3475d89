"""Model-building steps, model variants and explanations, run on a folder of staged tables."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwright.features.master import (
    build_features_from_staging,
    build_combined_feature_table,
)
from lendwright.functions.risk import BASE_POLICY
from lendwright.model import encoding
from lendwright.model.encoding import Encoding, categorical_inputs, numeric_inputs
from lendwright.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from lendwright.model.one_hot import one_hot_slots
from lendwright.operators import splits
from lendwright.operators.columnwise import columns_to_array
from lendwright.operators.frames import align_to_schema
from lendwright.plans.feature_store import (
    LABELLED_FEATURES,
    build_feature_table,
    build_new_applicant_features,
)
from lendwright.plans.training import train_on_split
from lendwright.schemas import (
    APPLICANT_ID,
    EXPOSURE,
    LABEL,
    LABELLED_APPLICATIONS,
    NEW_APPLICATIONS,
    PD,
)
from lendwright.scratch import stored
from lendwright.sources.folders import open_tables, read_table, read_tables
from lendwright.sources.tables import union_datasets
from lendwright.sources.warehouse import Warehouse

# Experiments that train five or six forests use a third of the trees, which is enough to compare them.
EXPERIMENT_FOREST_SETTINGS = ForestSettings(trees=100)


def label_and_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled applications as an integer label followed by the feature columns, without the ID."""
    applications = read_table(spark, folder, LABELLED_APPLICATIONS)
    return applications.select(col(LABEL).cast("int").alias("label"), "*").drop(
        *encoding.NON_FEATURE_COLUMNS
    )


def inputs_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Split each labelled application's features into a numeric array to impute and a categorical array to encode."""
    applications = read_table(spark, folder, LABELLED_APPLICATIONS)
    return applications.select(
        APPLICANT_ID,
        columns_to_array(numeric_inputs(applications), "double").alias(
            "numeric_inputs"
        ),
        columns_to_array(categorical_inputs(applications), "string").alias(
            "categorical_inputs"
        ),
    )


def aligned_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Align the new applications to the schema of the labelled ones, filling missing columns with NULL."""
    labelled_df, new_df = read_tables(
        spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS
    )
    return align_to_schema(new_df, dict(labelled_df.dtypes))


def stratified_split(
    spark: SparkSession, folder: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign a stratified 20% of the labelled applicants to the validation set."""
    applications = read_table(spark, folder, LABELLED_APPLICATIONS)
    return splits.assign_holdout(applications.select(APPLICANT_ID, LABEL), seed=seed)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class weights that give defaults, the minority class, the same total weight as non-defaults."""
    applicants = read_table(spark, folder, LABELLED_APPLICATIONS).select(
        APPLICANT_ID, LABEL
    )
    return applicants.withColumn(
        "class_weight", splits.balanced_class_weight(splits.count_by_class(applicants))
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the numeric columns of all applications with the exact medians of the labelled data."""
    labelled_df, new_df = read_tables(
        spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS
    )
    columns = numeric_inputs(labelled_df)
    imputed_cols = encoding.impute_columns(
        columns, encoding.compute_medians(labelled_df, columns), "double"
    )
    return union_datasets(labelled_df, new_df).select(
        "dataset", APPLICANT_ID, *imputed_cols
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the categorical columns of all applications with the modes of the labelled data."""
    labelled_df, new_df = read_tables(
        spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS
    )
    columns = categorical_inputs(labelled_df)
    imputed_cols = encoding.impute_columns(
        columns, encoding.compute_modes(labelled_df, columns), "string"
    )
    return union_datasets(labelled_df, new_df).select(
        "dataset", APPLICANT_ID, *imputed_cols
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode all applications using the categories in the labelled data, treating NULL as a category."""
    labelled_df, new_df = read_tables(
        spark, folder, LABELLED_APPLICATIONS, NEW_APPLICATIONS
    )
    return one_hot_slots(
        labelled_df, union_datasets(labelled_df, new_df), ["dataset", APPLICANT_ID]
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build each applicant's feature vector, with imputation and encoding fitted on all labelled applicants."""
    features = stored(build_combined_feature_table(open_tables(spark, folder)))
    encoder = Encoding.learn(features.filter(col("dataset") == "train"))
    return encoder.encode(features).select(
        "dataset", APPLICANT_ID, vector_to_array("features").alias("features")
    )


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the median used to impute each numeric feature, in a single pass."""
    features = build_features_from_staging(
        open_tables(spark, folder), LABELLED_APPLICATIONS
    )
    return encoding.approx_medians(features, numeric_inputs(features))


def new_applicant_pd(
    spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Train the model and predict each new applicant's probability of default."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    model, _ = train_on_split(build_feature_table(tables, warehouse), settings)
    return model.score(build_new_applicant_features(tables, warehouse)).select(
        APPLICANT_ID, PD
    )


def _build_feature_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    build_feature_table(open_tables(spark, folder), warehouse)
    return warehouse


def _load_labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return _build_feature_warehouse(spark, folder).read(LABELLED_FEATURES)
