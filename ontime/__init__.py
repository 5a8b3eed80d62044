"""ontime: a Spark-native ELT for flight punctuality data.

Raw CSV files of flight records are loaded once into a bronze layer, typed
into silver, and aggregated into two gold marts (monthly carrier
performance and yearly route reliability) that are refreshed incrementally:
only the groups touched by new rows are recomputed. File-arrival events
drive the same pipeline through Structured Streaming.
"""

__version__ = "0.1.0"
