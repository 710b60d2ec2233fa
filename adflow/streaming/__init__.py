"""Structured Streaming jobs: impression windows and frequency state, live outcome counts, and
auctions over a request stream. Every sink is written per micro-batch under the batch id, so a
replayed batch overwrites its own output instead of counting twice."""
