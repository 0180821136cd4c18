"""Clinical research cohorts from hospital, intensive-care and death registers, on Spark."""

from wardlink.session import build_session
from wardlink.study import NEURO_STUDY, Study, TiePolicy

__all__ = ["NEURO_STUDY", "Study", "TiePolicy", "build_session"]
