"""Streaming loads: rental snapshot and rental fact fed from source files as they land."""

from reelstar.streaming.rentals import change_stream, stream_fact_load, stream_rental_snapshot

__all__ = ["change_stream", "stream_fact_load", "stream_rental_snapshot"]
