"""Streaming jobs that update warehouse tables as landing files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state from Spark's state
store. The jobs keep their state in warehouse tables instead: each micro-batch is pre-aggregated
to reduce skew from frequently polled tickers, then merged in a single commit.
"""
