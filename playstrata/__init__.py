"""Player segmentation on Spark: from purchase and play logs to named marketing personas."""

from playstrata.model import SegmentationModel, UnusableModelError
from playstrata.session import build_session
from playstrata.sources.models import load_model, save_model
from playstrata.sources.tables import Inputs

__all__ = [
    "Inputs",
    "SegmentationModel",
    "UnusableModelError",
    "build_session",
    "load_model",
    "save_model",
]
