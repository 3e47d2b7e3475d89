"""Application-level features: affordability, age and employment."""

from pyspark.sql import Column, DataFrame

from lendwright.functions.scalar import (
    clip,
    days_to_years,
    non_finite_to_null,
    safe_ratio,
    zero_to_null,
)
from lendwright.operators.frames import ensure_columns
from lendwright.schemas import APPLICATION_TERMS

MONTHS_PER_YEAR = 12


def stated_income() -> Column:
    """Return annual income, converting zero (not stated) to NULL."""
    return zero_to_null("amt_income_total")


def days_in_job() -> Column:
    """Return the employment start as a day offset. Positive offsets mean not employed and are clipped to 0."""
    return clip("days_employed", upper=0)


def application_feature_columns() -> dict[str, Column]:
    """Return the seven feature expressions that depend only on the application row."""
    income = stated_income()
    return {
        "income_to_credit_ratio": non_finite_to_null(safe_ratio(income, "amt_credit")),
        "annuity_to_income_ratio": non_finite_to_null(
            safe_ratio("amt_annuity", income / MONTHS_PER_YEAR)
        ),
        "credit_to_goods_ratio": non_finite_to_null(
            safe_ratio("amt_credit", "amt_goods_price")
        ),
        "age_years": days_to_years("days_birth"),
        "employment_duration_years": days_to_years(days_in_job()),
        "days_employed_ratio": safe_ratio("days_employed", "days_birth"),
        "income_per_family_member": non_finite_to_null(
            safe_ratio(income, "cnt_fam_members")
        ),
    }


def application_features(applications: DataFrame) -> DataFrame:
    """Append the seven application features and replace zero income with NULL."""
    conformed_df = ensure_columns(applications, APPLICATION_TERMS)
    return conformed_df.withColumns(
        {"amt_income_total": stated_income(), **application_feature_columns()}
    )
