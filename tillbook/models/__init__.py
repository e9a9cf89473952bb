"""Predictive models on stored sales data. Ground truth, where available, is held out and returned with predictions."""
