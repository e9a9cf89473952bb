"""Streaming jobs that incrementally update tables as input files arrive.

Each job processes everything that has arrived since its last run and then stops, so it can be scheduled at any
interval. Checkpoints are stored under the warehouse location. Late data is never dropped, and the final tables do not
depend on arrival order, batch size or restarts.
"""
