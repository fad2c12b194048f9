"""Jobs: each reads the inbox and warehouse tables from a folder and composes
operators into one result.  Every job takes ``(spark, folder)`` plus keyword
parameters with defaults."""
