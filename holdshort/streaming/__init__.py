"""Streaming jobs that incrementally update tables from the live position and flight-plan feeds.

Reports can arrive months late and must still be processed, so no job uses a watermark. Each job takes a streaming
DataFrame and an ``OutputStore``, writes its checkpoint to that store, and produces the same table regardless of
micro-batch boundaries or restarts.
"""
