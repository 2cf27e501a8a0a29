"""Wildlife radio-telemetry analytics on Apache Spark.

A *tag* on an animal transmits pings. Fixed receivers (*nodes*) log each ping with its signal
strength (*rssi*, higher is stronger), and each site's *station* collects the logs into daily files.
This package ingests those files, locates the receivers and reports the status of each tag.
"""

from radiotrace.study import Limits, Study

__all__ = ["Limits", "Study"]
