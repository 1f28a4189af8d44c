"""Machine learning models trained on search data.

Models evaluated on a holdout set write their metrics alongside their output.
"""
