"""Classifiers with distributed training and partition-local scoring."""
