"""Credit history aggregated to loan grain, the finest grain that applicant features need."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lendwright import schemas
from lendwright.features.bureau import bureau_month_totals
from lendwright.features.cards import card_totals
from lendwright.features.installments import payment_totals
from lendwright.features.pos import pos_totals
from lendwright.operators.rollup import aggregate_by_applicant
from lendwright.session import map_concurrently
from lendwright.sources.tables import Tables, read_or_empty

# Keyed by table name: rows for the two loan tables and per-loan totals for the four detail tables.
LoanHistory = dict[str, DataFrame]

LOAN_TOTALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    schemas.BUREAU_MONTHS: bureau_month_totals,
    schemas.PAYMENTS: payment_totals,
    schemas.POS_MONTHS: pos_totals,
    schemas.CARD_MONTHS: card_totals,
}


@dataclass(frozen=True)
class LoanTableGroup:
    """A parent table mapping loans to applicants, with its monthly snapshot or payment detail tables."""

    loans: str
    key: str
    details: tuple[str, ...]

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.loans, *self.details)

    def per_applicant(
        self, history: LoanHistory, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Join the loan table to its per-loan totals and aggregate to one row per applicant."""
        return aggregate_by_applicant(
            history[self.loans],
            self.key,
            [history[name] for name in self.details],
            agg_exprs,
        )


BUREAU_TABLE_GROUP = LoanTableGroup(
    schemas.BUREAU_LOANS, schemas.BUREAU_LOAN_ID, (schemas.BUREAU_MONTHS,)
)
LENDER_TABLE_GROUP = LoanTableGroup(
    schemas.PREVIOUS_APPLICATIONS,
    schemas.LOAN_ID,
    (schemas.PAYMENTS, schemas.POS_MONTHS, schemas.CARD_MONTHS),
)
LOAN_TABLE_GROUPS = (BUREAU_TABLE_GROUP, LENDER_TABLE_GROUP)
HISTORY_TABLES = (*BUREAU_TABLE_GROUP.tables, *LENDER_TABLE_GROUP.tables)


def summarise_history(
    tables: Tables, table_groups: Sequence[LoanTableGroup] = LOAN_TABLE_GROUPS
) -> LoanHistory:
    """Pre-aggregate the history to loan grain, so skewed loan keys are reduced to one row before any join.

    Missing tables are treated as empty, since a lender may not have that type of history.
    """

    def summarise_table(name: str) -> DataFrame:
        df = read_or_empty(tables, name)
        return (
            LOAN_TOTALS[name](df)
            if name in LOAN_TOTALS
            else df.select(schemas.get_required_columns(name))
        )

    table_names = [name for group in table_groups for name in group.tables]
    return dict(
        zip(table_names, map_concurrently(tables.spark, summarise_table, table_names))
    )
