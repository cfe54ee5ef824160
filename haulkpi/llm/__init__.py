"""Operators that clean, judge, order and shard text corpora for model training."""
