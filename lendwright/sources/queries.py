"""Queries that read and validate a folder's input tables and archived deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendwright import schemas
from lendwright.operators.frames import (
    align_to_schema,
    create_small_dataframe,
    union_all,
)
from lendwright.scratch import new_scratch_path
from lendwright.session import map_concurrently
from lendwright.sources.archive import Archive
from lendwright.sources.csv_files import CsvFile, read_csv
from lendwright.sources.files import SharedPath
from lendwright.sources.folders import open_tables, read_table
from lendwright.sources.warehouse import Warehouse

APPLICATION_FILES = ("application_train.csv", "application_test.csv")
ARCHIVE_QUARANTINE = "csv_rejected_lines"


def labelled_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all labelled applications, validated against the declared schema."""
    return read_table(spark, folder, schemas.LABELLED_APPLICATIONS)


def loan_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan ID and applicant ID of each previous application. Only these two columns are read."""
    return read_table(spark, folder, schemas.PREVIOUS_APPLICATIONS).select(
        schemas.LOAN_ID, schemas.APPLICANT_ID
    )


def delivered_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the delivered payment files, inferring types across all files instead of using declared ones.

    A line with more fields than its header is marked as rejected, and its full text is included.
    """
    file_name = "installments_payments.csv"
    delivery_paths = (
        Archive.open(open_tables(spark, folder))
        .named(file_name)
        .restore(new_scratch_path(spark))
    )
    payments_df = create_small_dataframe(spark, [], "delivery bigint")
    for delivery, df in zip(
        delivery_paths,
        read_csv(spark, *(f"{path}/{file_name}" for path in delivery_paths.values())),
    ):
        payments_df = payments_df.unionByName(
            df.withColumn("delivery", lit(delivery)), allowMissingColumns=True
        )
    return payments_df


def delivered_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Union the accepted rows of all delivered application files under one schema, even if their headers differ."""
    archive = Archive.open(open_tables(spark, folder)).named(*APPLICATION_FILES)
    delivery_paths = archive.restore(new_scratch_path(spark))
    schema = f"delivery bigint, file_name string, {schemas.get_table_schema(schemas.LABELLED_APPLICATIONS)}"
    empty_df = create_small_dataframe(spark, [], schema)

    def read_accepted_rows(source: tuple[int, str]) -> DataFrame:
        delivery, file_name = source
        csv_file = CsvFile.open(spark, f"{delivery_paths[delivery]}/{file_name}")
        df = csv_file.read(
            csv_file.declared_types(
                schemas.TABLE_COLUMNS[schemas.DELIVERY_FILES[file_name]]
            )
        )
        lineage_columns = {"delivery": lit(delivery), "file_name": lit(file_name)}
        return align_to_schema(
            df.filter("rejected_reason IS NULL").withColumns(lineage_columns),
            dict(empty_df.dtypes),
        )

    sources = [
        (delivery, name)
        for delivery, path in delivery_paths.items()
        for name in SharedPath(spark, path).names()
    ]
    return union_all([empty_df, *map_concurrently(spark, read_accepted_rows, sources)])


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type of each column in each archived file, with the field counts used to infer it."""
    return Archive.open(open_tables(spark, folder)).column_types()


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the quarantine table with all archived lines that fail load validation, and read it back."""
    rejected_df = Archive.open(open_tables(spark, folder)).rejected_lines()
    return Warehouse.scratch(spark).replace(ARCHIVE_QUARANTINE, rejected_df)
