"""Read and write the submission, a two-column CSV export of each new applicant's probability of default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwright.schemas import APPLICANT_ID, LABEL, PD
from lendwright.sources.files import SharedPath
from lendwright.sources.warehouse import Version, Warehouse

SUBMISSION = "submission"


def write_submission(
    scores: DataFrame, warehouse: Warehouse, single_file: bool = False
) -> str:
    """Replace the export, with the header ``SK_ID_CURR,TARGET``, and return its path.

    The export is a folder of headered parts written in parallel. With ``single_file`` one task writes one
    ``submission.csv`` instead, for recipients that take nothing else.
    """
    version = Version(warehouse.new_folder(SUBMISSION))
    path = warehouse.path(version.folder)
    write_submission_parts(scores, path, single_file)
    if single_file:
        SharedPath(warehouse.spark, path).only_part().move_to(f"{path}/submission.csv")
    warehouse.commit(SUBMISSION, version)
    return f"{path}/submission.csv" if single_file else path


def write_submission_parts(scores: DataFrame, path: str, single_part: bool) -> None:
    submission_df = scores.select(
        col(APPLICANT_ID).alias("SK_ID_CURR"), col(PD).alias("TARGET")
    )
    (submission_df.repartition(1) if single_part else submission_df).write.csv(
        path, header=True
    )


def read_submission(warehouse: Warehouse) -> DataFrame:
    """Read the current submission export from the warehouse."""
    return read_submission_at(warehouse.spark, warehouse.location(SUBMISSION))


def read_submission_at(spark: SparkSession, path: str) -> DataFrame:
    """Read the submission export at ``path``, failing on a mismatched header or a malformed value."""
    reader = spark.read.schema(f"{APPLICANT_ID} bigint, {LABEL} double")
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
