"""Load, validate and analyse music-listening history with Apache Spark."""
