"""Inputs: schema-checked table readers, Kafka readers and the feed-line decoder."""
