"""Structured Streaming jobs: landed tables read as file streams, results kept current
per micro-batch, progress in a checkpoint so a restarted query neither loses nor repeats
input."""
