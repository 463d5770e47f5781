"""Preparing text corpora for language-model training: filtering, deduplication,
tokenising, packing, sharding and vector search, each as a Spark job."""
