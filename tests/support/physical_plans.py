"""Helpers for inspecting a DataFrame's physical plan."""

from pyspark.sql import DataFrame


def final_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After an action, this is the final adaptive query execution (AQE) plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan
