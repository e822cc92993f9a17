"""Count rows during a write, avoiding a separate pass over the data."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


class RowCounter:
    """Observe the row count of the first action run on `self.rows`. Use one counter per action."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = _move_to_cloned_session(rows).observe(
            self._observation, count("*").alias("rows")
        )

    def total(self) -> int:
        """Return the row count, blocking until the action completes."""
        return self._observation.get["rows"]


def _move_to_cloned_session(rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a clone of its session.

    In Spark 4.1, a session is no longer serialisable once it has registered an observation. The
    caller's newly fitted MLlib models reference their session and would then fail to score.
    """
    spark = rows.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_jdf = dataset_class.ofRows(
        spark._jsparkSession.cloneSession(), rows._jdf.logicalPlan()
    )
    return DataFrame(cloned_jdf, spark)
