"""Size thresholds for choosing between a fast path and a fallback that scales to any size.

Both paths always produce the same result. Each limit can be overridden in the Spark session config.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A numeric Spark config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum JSON-serialized size of a lookup table that is broadcast instead of shuffled.
BROADCAST_BYTES = Limit("spark.moodmill.maxBroadcastBytes", 64 * 2**20)

# Number of salt buckets per hot key in a shuffle join. Its lookup rows are replicated to each one.
JOIN_SALTS = Limit("spark.moodmill.joinSalts", 128)

# Maximum vocabulary size for fitting coefficients as a single vector instead of a table.
VECTOR_TERMS = Limit("spark.moodmill.maxVectorTerms", 2**20)

# Maximum gradient size, at 8 bytes per term, collected from the executors per training iteration.
GRADIENT_BYTES = Limit("spark.moodmill.maxGradientBytes", 2 * 2**20)

# Retain a superseded version for this many more merges or models, so in-flight readers can finish.
GRACE_VERSIONS = Limit("spark.moodmill.graceVersions", 60)
