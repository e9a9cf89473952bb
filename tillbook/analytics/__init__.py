"""Sales analytics beyond the standard reports.

Fact rows are not deduplicated, sums ignore nulls, and strings are compared without normalization.
"""
