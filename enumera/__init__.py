"""enumera: Spark-native analytics over population-registry activity.

Enrolments, demographic updates and biometric updates are counted by date,
state, district and postal code (pincode).  The package cleans the raw
exports, canonicalises place names, builds calendar and geographic rollups,
derives migration and dependency indicators, flags anomalous localities and
forecasts load for capacity planning.  Every operator is a plain
``DataFrame -> DataFrame`` function, so Catalyst plans whole chains at once.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
