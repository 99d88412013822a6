"""Schema and column roles of the census income dataset."""

from tabgrove.roles import ColumnRoles

LOW_INCOME = "<=50K"
HIGH_INCOME = ">50K"

# Census columns used by the models, in feature order.
CENSUS_ROLES = ColumnRoles(
    categorical=(
        "workclass",
        "education",
        "occupation",
        "relationship",
        "sex",
        "marital_status",
        "native_country",
    ),
    continuous=("year_education", "capital_gain", "capital_loss", "hours_per_week"),
    target="income",
    negative=LOW_INCOME,
    renamed={"education.num": "year_education"},
    dropped=("fnlwgt",),
)

# Columns of a census CSV file, in file order.
CSV_HEADER = (
    "district_id",
    "fnlwgt",
    "education.num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "workclass",
    "education",
    "relationship",
    "sex",
    "marital_status",
    "native_country",
    "occupation",
    "income",
)

# Data types of the non-string columns. Continuous columns may contain fractional values.
CSV_TYPES = {
    "district_id": "bigint",
    "fnlwgt": "bigint",
    "education.num": "double",
    "capital_gain": "double",
    "capital_loss": "double",
    "hours_per_week": "double",
}
