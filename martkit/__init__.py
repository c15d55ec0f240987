"""martkit: contract-driven product marts, k-means segmentation, run history
and pod utilisation analytics, built on Spark DataFrames and MLlib."""

from martkit.contract import NUTRITION, Contract, Feature

__all__ = ["NUTRITION", "Contract", "Feature"]
