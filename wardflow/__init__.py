"""Hospital network metrics, loads, reconciliation and reports on Apache Spark."""

from wardflow.scope import Scope
from wardflow.session import build_session

__all__ = ["Scope", "build_session"]
