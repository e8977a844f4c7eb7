"""streamflat: Spark-native jobs for nested JSON telemetry streams.

The package decodes telemetry records against a declared schema, flattens and
routes them, writes them to file sinks from Structured Streaming queries, and
analyses the pipeline's own metrics, producer ramp logs and engine event logs.
Every function builds DataFrame plans; no rows are processed on the driver.
"""

__version__ = "0.1.0"
