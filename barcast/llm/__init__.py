"""Preparing text corpora for language-model training: filtering, deduplication,
masking, sharding, tokenising and packing, each as Spark jobs over whole tables."""
