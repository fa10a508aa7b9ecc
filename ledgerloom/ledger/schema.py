"""The ledger schema, column groups and domain constants."""

AMOUNT_COLUMNS = ("budget_amount", "actual_amount", "cost", "revenue", "claim_amount")
# A negative claim is a recovery; any other negative amount is a data entry error.
UNSIGNED_AMOUNT_COLUMNS = ("budget_amount", "actual_amount", "cost", "revenue")
LABEL_COLUMNS = ("segment", "product_category", "country")
FLAG_COLUMNS = ("claim_flag", "churn_flag")

LEDGER_COLUMNS = (
    "transaction_id",
    "date",
    "customer_id",
    "segment",
    "product_category",
    "region",
    "country",
    "budget_amount",
    "actual_amount",
    "cost",
    "revenue",
    "claim_flag",
    "claim_amount",
    "churn_flag",
    "orders_count",
)
RAW_COLUMNS = (*LEDGER_COLUMNS, "notes")
# Raw amounts and medians may have more than two decimal places, so a cleaned ledger stores doubles.
TYPED_SCHEMA = """
    line_no bigint, transaction_id string, date date, customer_id string, segment string,
    product_category string, region string, country string, budget_amount double, actual_amount double,
    cost double, revenue double, claim_flag int, claim_amount double, churn_flag int, orders_count int"""

ANONYMOUS = "ANONYMOUS"
INSURANCE = "Insurance"
RISK_CATEGORIES = (INSURANCE, "Loans")
# Known misspellings inside region names, with their corrections.
REGION_CORRECTIONS = (("Westrn Cape", "Western Cape"),)
