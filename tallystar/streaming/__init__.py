"""Streaming and incremental maintenance of the sales fact and its reports."""
