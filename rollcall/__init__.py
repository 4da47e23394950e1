"""rollcall: attendance analytics on Spark.

Rosters, scheduled check-in activities, admission of check-in attempts,
member records, reports, period statistics, validation, change requests and
streaming jobs, all as DataFrame plans over whole tables.
"""

__version__ = "0.1.0"
