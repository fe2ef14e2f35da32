"""Models trained on the typed rentals with Spark ML.

Models that take a ``cutoff`` train only on rentals that start before that UTC date, and return
predictions alongside the actual outcomes, so every run is also a backtest.
"""
