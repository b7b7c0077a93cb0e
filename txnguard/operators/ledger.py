"""Mobile-money ledger features: balance changes, their discrepancies and the type code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Transfer types the fraud model covers, with their codes.
LEDGER_TYPE_CODES = {"TRANSFER": 1, "CASH_OUT": 2}


def balance_features(df: DataFrame) -> DataFrame:
    """Add balance_diff_orig/dest and error_orig/dest; nulls propagate."""
    diff_orig = F.col("oldbalanceOrg") - F.col("newbalanceOrig")
    diff_dest = F.col("newbalanceDest") - F.col("oldbalanceDest")
    return df.withColumns({
        "balance_diff_orig": diff_orig,
        "balance_diff_dest": diff_dest,
        "error_orig": F.col("amount") - diff_orig,
        "error_dest": F.col("amount") - diff_dest,
    })


def type_code(col) -> "F.Column":
    """1 for exactly TRANSFER, 2 for exactly CASH_OUT, else null."""
    expr = None
    for name, code in LEDGER_TYPE_CODES.items():
        expr = F.when(col == name, code) if expr is None else expr.when(col == name, code)
    return expr


def keep_modelled_types(df: DataFrame) -> DataFrame:
    """Keep rows whose type is exactly one of the modelled transfer types."""
    return df.filter(F.col("type").isin(list(LEDGER_TYPE_CODES)))
