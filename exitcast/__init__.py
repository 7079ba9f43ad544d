"""Predict on Spark whether start-up companies get acquired or close."""

from exitcast.errors import MissingClassError, MissingColumnsError
from exitcast.spec import FEATURES, ModelSpec

__all__ = ["FEATURES", "MissingClassError", "MissingColumnsError", "ModelSpec"]
