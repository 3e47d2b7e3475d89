"""Names and declared column types of the input tables.

Day and month columns are offsets from the application date, negative for past dates. Missing values are NULL.
"""

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL = "target"
EXPOSURE = "amt_credit"
PD = "pd_default"

LABELLED_APPLICATIONS = "stg_application_train"
NEW_APPLICATIONS = "stg_application_test"
BUREAU_LOANS = "stg_bureau"
BUREAU_MONTHS = "stg_bureau_balance"
PREVIOUS_APPLICATIONS = "stg_previous_application"
PAYMENTS = "stg_installments_payments"
POS_MONTHS = "stg_pos_cash_balance"
CARD_MONTHS = "stg_credit_card_balance"
SCORECARD = "legacy_scorecard"
ARCHIVED_FILES = "csv_files"
ARCHIVED_LINES = "csv_lines"

APPLICATION_TERMS = {
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "cnt_fam_members": "double",
}
_APPLICANT_ATTRIBUTES = {
    "segment": "string",
    "branch": "string",
    "gender": "string",
    "education": "string",
    "occupation": "string",
    "ext_rating_1": "double",
    "ext_rating_2": "double",
    "car_age": "double",
    "guarantor_income": "double",
}

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    LABELLED_APPLICATIONS: {
        APPLICANT_ID: "bigint",
        LABEL: "bigint",
        **APPLICATION_TERMS,
        **_APPLICANT_ATTRIBUTES,
    },
    NEW_APPLICATIONS: {
        APPLICANT_ID: "bigint",
        **APPLICATION_TERMS,
        **_APPLICANT_ATTRIBUTES,
    },
    BUREAU_LOANS: {
        BUREAU_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "credit_active": "string",
        "credit_type": "string",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_sum_limit": "double",
        "credit_day_overdue": "bigint",
        "days_credit": "bigint",
    },
    BUREAU_MONTHS: {
        BUREAU_LOAN_ID: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    PREVIOUS_APPLICATIONS: {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_status": "string",
        "name_contract_type": "string",
        "amt_credit": "double",
        "days_decision": "bigint",
        "decision_note": "string",
    },
    PAYMENTS: {
        LOAN_ID: "bigint",
        "num_instalment_number": "bigint",
        "days_instalment": "bigint",
        "days_entry_payment": "bigint",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    POS_MONTHS: {
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "sk_dpd": "bigint",
        "name_contract_status": "string",
    },
    CARD_MONTHS: {
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "amt_drawings_current": "double",
        "amt_drawings_atm_current": "double",
        "amt_payment_total_current": "double",
    },
    SCORECARD: {APPLICANT_ID: "bigint", "legacy_pd": "double"},
    ARCHIVED_FILES: {
        "file_id": "bigint",
        "delivery": "bigint",
        "file_name": "string",
        "header_line": "string",
    },
    ARCHIVED_LINES: {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
}

# TABLE_COLUMNS without the applicant attributes, which are model inputs whose types can vary by lender.
CORE_COLUMNS = {
    table: {
        name: dtype
        for name, dtype in columns.items()
        if name not in _APPLICANT_ATTRIBUTES
    }
    for table, columns in TABLE_COLUMNS.items()
}

# Maps each file in a complete delivery to its target staging table.
DELIVERY_FILES = {
    "application_train.csv": LABELLED_APPLICATIONS,
    "application_test.csv": NEW_APPLICATIONS,
    "bureau.csv": BUREAU_LOANS,
    "bureau_balance.csv": BUREAU_MONTHS,
    "POS_CASH_balance.csv": POS_MONTHS,
    "credit_card_balance.csv": CARD_MONTHS,
    "previous_application.csv": PREVIOUS_APPLICATIONS,
    "installments_payments.csv": PAYMENTS,
}


def get_table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_COLUMNS[table].items())


def get_required_columns(table: str) -> list[str]:
    """Return an input table's required columns: its keys and the columns used to compute features.

    New applications require only the ID, since the model imputes any other missing input.
    """
    if table == NEW_APPLICATIONS:
        return [APPLICANT_ID]
    return [name for name in CORE_COLUMNS[table] if name != "decision_note"]
