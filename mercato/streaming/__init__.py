"""Structured Streaming jobs over the invoice feed, the card feed and the order/return
feeds. Each reads a folder of arriving Parquet files, keeps its checkpoint beside its
output and resumes from it; without a trigger interval it processes what has arrived
and returns its tables, with one it keeps running."""
