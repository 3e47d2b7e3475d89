"""Monthly arrears reports for the years before application."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from lendwright import schemas
from lendwright.features.bureau import ARREARS_STATUSES, arrears_flag
from lendwright.features.pos import is_past_due
from lendwright.functions.aggregates import named
from lendwright.functions.scalar import clip
from lendwright.operators.joins import join_many_to_many
from lendwright.schemas import APPLICANT_ID
from lendwright.sources.tables import Tables, read_all

# 2**14 registers give a standard error of 0.8% at 16 kB per HyperLogLog sketch.
SKETCH_BITS = 14
DAYS_PER_STAGE = 30


def approx_monthly_arrears(tables: Tables) -> DataFrame:
    """Count balance records and estimate distinct applicants, overall and in arrears, by history source and month."""
    bureau_balances, bureau_loans, pos_balances, previous_applications = read_all(
        tables,
        schemas.BUREAU_MONTHS,
        schemas.BUREAU_LOANS,
        schemas.POS_MONTHS,
        schemas.PREVIOUS_APPLICATIONS,
    )
    bureau_df = _join_reports_to_applicants(
        "bureau",
        bureau_balances,
        arrears_flag() == 1,
        bureau_loans,
        schemas.BUREAU_LOAN_ID,
    )
    pos_df = _join_reports_to_applicants(
        "pos", pos_balances, is_past_due(), previous_applications, schemas.LOAN_ID
    )

    def estimate_distinct_count(applicant_id: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(applicant_id, SKETCH_BITS))

    counts = named(
        reports=count("*"),
        approx_applicants=estimate_distinct_count(col(APPLICANT_ID)),
        approx_in_arrears=estimate_distinct_count(
            when(col("in_arrears"), col(APPLICANT_ID))
        ),
    )
    monthly_counts = [
        df.groupBy("history", "months_balance").agg(*counts)
        for df in (bureau_df, pos_df)
    ]
    return monthly_counts[0].unionByName(monthly_counts[1])


def compute_roll_rates(tables: Tables) -> DataFrame:
    """Compute month-over-month transition rates between arrears stages for each history source.

    Stages range from 0 (current) to 5 (most delinquent). Bureau records provide the stage directly; point-of-sale
    and cash loans use 30-day past-due buckets. ``roll_rate`` is the share of transitions from ``from_stage`` that
    end in ``to_stage``.
    """
    bureau_balances, pos_balances = read_all(
        tables, schemas.BUREAU_MONTHS, schemas.POS_MONTHS
    )
    bureau_stage = when(col("status").isin("0", *ARREARS_STATUSES), col("status")).cast(
        "bigint"
    )
    pos_stage = clip(ceil(col("sk_dpd") / DAYS_PER_STAGE), 0, len(ARREARS_STATUSES))
    transitions = _count_stage_transitions(
        "bureau", bureau_balances, schemas.BUREAU_LOAN_ID, bureau_stage
    ).unionByName(
        _count_stage_transitions("pos", pos_balances, schemas.LOAN_ID, pos_stage)
    )
    from_stage_total = F.sum("moves").over(Window.partitionBy("history", "from_stage"))
    return transitions.withColumn("roll_rate", col("moves") / from_stage_total)


def _count_stage_transitions(
    source_name: str, balances: DataFrame, loan_key: str, stage: Column
) -> DataFrame:
    """Count stage transitions between consecutive months, using the worst stage per loan and month.

    Each record is exploded into its own month's ``from_stage`` and the previous month's ``to_stage``, so a single
    aggregation pairs consecutive months.
    """
    month = col("months_balance")
    null_stage = lit(None).cast("bigint")
    endpoints = array(
        struct(*named(month=month, from_stage=stage, to_stage=null_stage)),
        struct(*named(month=month - 1, from_stage=null_stage, to_stage=stage)),
    )
    exploded_df = balances.filter(
        col(loan_key).isNotNull() & month.isNotNull() & stage.isNotNull()
    ).select(loan_key, inline(endpoints))
    transitions = exploded_df.groupBy(loan_key, "month").agg(
        *named(from_stage=F.max("from_stage"), to_stage=F.max("to_stage"))
    )
    counts = (
        transitions.dropna()
        .groupBy("from_stage", "to_stage")
        .agg(count("*").alias("moves"))
    )
    return counts.select(lit(source_name).alias("history"), "*")


def _join_reports_to_applicants(
    source_name: str,
    balances: DataFrame,
    in_arrears: Column,
    loans: DataFrame,
    loan_key: str,
) -> DataFrame:
    valid_balances = balances.filter(
        col(loan_key).isNotNull() & col("months_balance").isNotNull()
    )
    loan_applicants = loans.filter(col(APPLICANT_ID).isNotNull()).select(
        loan_key, APPLICANT_ID
    )
    joined_df = join_many_to_many(
        valid_balances.select(
            loan_key, "months_balance", in_arrears.alias("in_arrears")
        ),
        loan_applicants,
        loan_key,
    )
    return joined_df.withColumn("history", lit(source_name))
