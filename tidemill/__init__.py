"""Tidemill: streaming jobs and operators for PySpark."""

from tidemill.session import build_session
from tidemill.streaming.job import Job
from tidemill.streaming.options import RunOptions

__all__ = ["Job", "RunOptions", "build_session"]
