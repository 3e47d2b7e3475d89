"""DuckDB reference SQL for the staging stream. The other streams produce the same tables as their batch equivalents."""

from lendwright.schemas import PAYMENTS
from lendwright.sources.sql import build_accepted_rows_sql

STAGED_PAYMENT_LINES = f"""
SELECT * EXCLUDE (file_name) FROM ({build_accepted_rows_sql(PAYMENTS, "file_name = 'installments_payments.csv'")})
"""
