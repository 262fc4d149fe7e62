"""A Spark lakehouse of taxi and weather data for analysing bad-weather surge pricing by neighbourhood."""

from rainfare.session import build_session
from rainfare.sources.lake import Lake

__all__ = ["Lake", "build_session"]
