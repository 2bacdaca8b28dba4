"""Preparing text for language-model training: deduplication, filtering, extraction,
counting, packing and sharding of document tables, each as a Spark job."""
