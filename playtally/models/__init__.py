"""Machine learning models for listeners and tracks.

Models that predict future behaviour train only on plays before a cutoff date, so that their
predictions can be backtested against actual outcomes.
"""
