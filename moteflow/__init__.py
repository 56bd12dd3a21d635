"""moteflow: building-sensor telemetry analytics on Spark DataFrames and Structured Streaming.

Readings of temperature, humidity, light and movement motes are parsed and
cleaned, placed in the sensor -> space -> municipality -> city hierarchy,
and reported as trailing-period statistics, daytime/nighttime slot labels
and frequent values over sliding windows, in batch and as streams.
"""

__version__ = "0.1.0"
