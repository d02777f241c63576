"""Spark jobs that turn stored boat-race web pages into analysis-ready race tables."""
