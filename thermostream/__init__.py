"""thermostream: a Spark-native sensor telemetry pipeline.

Hub messages carrying JSON temperature readings are decoded, split into
valid readings (bronze) and rejects (quarantine), enriched with the sensor
and site registries (silver), and summarised as alarm counts over
event-time windows (gold).  Every transformation is a plain
``DataFrame -> DataFrame`` function, so the same code runs in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
