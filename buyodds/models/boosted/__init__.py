"""Gradient-boosted trees with logistic loss: MLlib's ``GBTClassifier`` with early stopping, learning curves and tuning.

Boosting is strictly sequential: each tree is fitted to the residuals of all earlier trees. Following MLlib, the first
tree is the initial estimate and has weight 1, and the learning rate applies to all subsequent trees.
"""
