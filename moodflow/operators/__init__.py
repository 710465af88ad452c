"""DataFrame -> DataFrame operators; each works on batch and streaming frames alike
(except where a docstring says it needs a batch frame)."""

from moodflow.operators import (
    feed,
    indexing,
    messages,
    model,
    scores,
    sketches,
    watchlist,
    windows,
)

__all__ = ["feed", "indexing", "messages", "model", "scores", "sketches", "watchlist", "windows"]
