"""PySpark analytics jobs for a typed biomedical knowledge graph."""

from theragraph.graph import Graph
from theragraph.session import build_session

__all__ = ["Graph", "build_session"]
__version__ = "0.1.0"
