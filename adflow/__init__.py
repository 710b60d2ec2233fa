"""adflow: ad-auction analytics on Spark.

Decides OpenRTB banner auctions over tables and streams of bid requests, keeps per-user
frequency state from impression events in batch or with Structured Streaming, and reports on
fill rates, auction funnels and latency. Every operator takes and returns DataFrames.
"""

from adflow.config import Policy

__all__ = ["Policy"]
