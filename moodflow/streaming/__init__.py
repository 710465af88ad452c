"""The long-running Structured Streaming jobs: ingest, analyze, index, the fused
feed-to-series job and the watermarked variant."""
