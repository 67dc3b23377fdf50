"""Catalogue scientific articles and laws with Spark, and audit how open their licences are."""

from clearshelf.session import build_session
from clearshelf.sources.tables import Tables
from clearshelf.sources.versions import Versions

__all__ = ["Tables", "Versions", "build_session"]
