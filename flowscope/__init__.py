"""flowscope: network-flow cleaning, profiling and intrusion detection on Spark."""

__version__ = "0.1.0"
