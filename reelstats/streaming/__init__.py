"""Structured Streaming versions of the feed ingestion and the keyed log
summaries; see ``reelstats.streaming.jobs``."""

from reelstats.streaming.jobs import (current_ratings_stream, film_rating_stats_stream,
                                      ingest_rating_feed, user_daily_counts_stream)

__all__ = ["current_ratings_stream", "film_rating_stats_stream", "ingest_rating_feed",
           "user_daily_counts_stream"]
