"""Flower-species classifier: LIBSVM export, training, saving, batch and stream scoring."""
